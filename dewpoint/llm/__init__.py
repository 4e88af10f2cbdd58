"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer `doc_id` and a `text` column, and normalizes it as
described in `corpus.documents`. Intermediate results are materialized under `spark.checkpoint.dir`,
so losing an executor only requires rerunning tasks from the current step.
"""
