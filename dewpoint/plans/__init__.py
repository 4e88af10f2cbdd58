"""Predefined queries and job runs over a directory of fleet tables.

Every public function takes `(spark, data_dir)` and returns a DataFrame. Functions that run a job
write its tables and checkpoints to a new directory under `spark.checkpoint.dir` and return the
stored output. Each module has a companion `<module>_sql` with DuckDB reference queries; the tests
compare the results of the two.
"""
