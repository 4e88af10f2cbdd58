"""Match withdrawals (delete requests) one-to-one with the readings they delete."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, zeroifnull

from dewpoint.operators import ordered
from dewpoint.operators.lookup import lookup, sparse_lookup
from dewpoint.schemas import READING_FIELDS
from dewpoint.sources.scratch import checkpoint_and_count


class DeletionResult(NamedTuple):
    """The remaining readings and the withdrawals that had no matching reading left to delete."""

    kept: DataFrame
    unmatched: DataFrame


def delete_withdrawn(readings: DataFrame, withdrawals: DataFrame) -> DeletionResult:
    """Delete one reading per withdrawal, matching on all four fields with null-safe equality.

    Duplicate readings are deleted in ascending ID order, and duplicate withdrawals are applied
    earliest first. Identical unmatched withdrawals are grouped into one row, with their count in
    the `withdrawals` column.
    """
    join_keys = list(READING_FIELDS)
    requests, request_count = checkpoint_and_count(
        withdrawals.groupBy(*join_keys, "withdrawn_at").agg(
            count("*").alias("withdrawals")
        )
    )
    lookup_kwargs = {"keys": join_keys, "table_rows": request_count, "null_safe": True}

    requested_counts = requests.groupBy(join_keys).agg(
        F.sum("withdrawals").alias("wanted")
    )
    matches, match_count = checkpoint_and_count(
        sparse_lookup(
            readings.select("reading_id", *join_keys), requested_counts, **lookup_kwargs
        )
    )
    match_aggs = {"ahead": ordered.running_sum(lit(1))}
    ranked_matches = ordered.with_running_aggregates(
        matches, join_keys, ["reading_id"], match_aggs, row_count=match_count
    )
    deleted_ids = ranked_matches.filter(col("ahead") < col("wanted")).select(
        "reading_id"
    )
    remaining = sparse_lookup(
        readings, deleted_ids, ["reading_id"], "left_anti", table_rows=match_count
    )

    request_aggs = {"ahead": ordered.running_sum(col("withdrawals"))}
    ranked_requests = ordered.with_running_aggregates(
        requests, join_keys, ["withdrawn_at"], request_aggs, row_count=request_count
    )
    available_counts = matches.groupBy(join_keys).agg(count("*").alias("available"))
    surplus = col("ahead") + col("withdrawals") - zeroifnull("available")
    unmatched = (
        lookup(ranked_requests, available_counts, how="left", **lookup_kwargs)
        .filter(surplus > 0)
        .select(
            *join_keys,
            "withdrawn_at",
            least(surplus, "withdrawals").alias("withdrawals")
        )
    )
    return DeletionResult(remaining, unmatched)
