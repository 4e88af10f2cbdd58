"""Incrementally maintain a complete, exact minute summary as batches of readings arrive."""

import datetime
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, lit, zeroifnull

from dewpoint import schemas
from dewpoint.functions import clock
from dewpoint.operators import summary
from dewpoint.operators.lookup import lookup
from dewpoint.operators.summary import WINDOW_KEYS
from dewpoint.sources.files import Folder
from dewpoint.sources.keyed import KeyedTable
from dewpoint.sources.scratch import checkpoint_and_count
from dewpoint.sources.stored import BatchTable, list_committed_batches

_PARTIAL_AGGREGATES_SCHEMA = f"{schemas.WINDOW_PARTIAL_AGGREGATES}, event_date date"
_SUMMARY_SCHEMA = f"{schemas.WINDOW_SUMMARY}, loads bigint, last_load date"


@dataclass(frozen=True)
class IncrementalSummary:
    """A summary table and the per-load partial aggregates used to update it, under `folder`.

    A load never rescans earlier readings. It reads previous partial aggregates only for the
    affected event dates, and rewrites only the affected groups.
    """

    folder: Folder

    def load(self, enriched_readings: DataFrame, day: datetime.date) -> None:
        """Merge the readings received on `day`. Days must be loaded in chronological order.

        Loads are idempotent. An interrupted load must be retried before the next one.
        """
        batch_id = clock.to_epoch_day(day)
        keys = list(WINDOW_KEYS)
        started_ids = list_committed_batches(self._tallies.folder)
        latest_id = max(
            list_committed_batches(self._summaries.folder), default=-math.inf
        )
        completed_ids = [
            started_id for started_id in started_ids if started_id <= latest_id
        ]
        if batch_id in completed_ids:
            return
        if batch_id < latest_id:
            raise ValueError(f"the load of {day} comes after a later one")
        if set(started_ids) - {*completed_ids, batch_id}:
            raise ValueError(
                f"an interrupted load must be repeated before that of {day}"
            )

        partials = summary.compute_partial_aggregates(
            summary.with_window_start(enriched_readings, clock.MINUTE_MS), keys
        )
        self._tallies.append(
            partials.withColumn(
                "event_date", clock.utc_date_from_timestamp("window_start")
            ),
            batch_id,
        )
        new_partials = self._tallies.read_numbered([batch_id])
        date_filter = (
            col("event_date")
            .cast("string")
            .isin(self._tallies.partition_values(batch_id))
        )
        candidates = self._tallies.read_numbered(completed_ids).filter(date_filter)
        affected_keys, key_count = checkpoint_and_count(
            new_partials.select(keys).distinct()
        )
        prior_partials, prior_count = checkpoint_and_count(
            lookup(candidates, affected_keys, keys, "left_semi", table_rows=key_count)
        )
        merged = summary.finalize_partial_aggregates(
            new_partials.unionByName(prior_partials),
            row_count=new_partials.count() + prior_count,
        )
        prior_loads = prior_partials.groupBy(keys).agg(
            count_distinct("batch").alias("loads")
        )
        updates = lookup(
            merged, prior_loads, keys, "left", table_rows=key_count
        ).withColumns({"loads": zeroifnull("loads") + 1, "last_load": lit(day)})
        self._summaries.upsert(updates, batch_id)

    def read(self) -> DataFrame:
        """Read the summary, with each row's load count (`loads`) and latest load (`last_load`)."""
        return self._summaries.read()

    @property
    def _tallies(self) -> BatchTable:
        return BatchTable(
            self.folder / "tallies", _PARTIAL_AGGREGATES_SCHEMA, ["event_date"]
        )

    @property
    def _summaries(self) -> KeyedTable:
        return KeyedTable(self.folder / "summaries", _SUMMARY_SCHEMA, WINDOW_KEYS)
