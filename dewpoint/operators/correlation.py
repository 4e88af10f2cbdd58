"""Pairwise correlation between the hourly mean temperatures of type names.

The result has one row per pair of names, but needs no self-join of readings or hours. Names are
hash-partitioned into tiles, and each task correlates the series of two tiles as matrices. Task
input is bounded by the tile size and the time range, and each task emits only final rows.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, explode, greatest, least, lit, pmod, sequence

from dewpoint.functions import clock
from dewpoint.sources.scratch import checkpoint

NAMES_PER_TILE = 32

# A series with a range below this is treated as constant, so its correlation is undefined.
_MIN_VALUE_RANGE = 1e-9
_CORRELATION_SCHEMA = (
    "name_a string, name_b string, shared_hours bigint, correlation double"
)


def temperature_correlations(
    named_readings: DataFrame, min_shared_hours: int = 12
) -> DataFrame:
    """Compute the Pearson correlation of each pair of type names over their shared hours."""
    hour = clock.period_index("event_time", clock.HOUR_MS).alias("hour")
    hourly_means = checkpoint(
        named_readings.groupBy("type_name", hour).agg(avg("temperature").alias("mean"))
    )
    tile_count = max(
        1,
        math.ceil(hourly_means.select("type_name").distinct().count() / NAMES_PER_TILE),
    )
    tiled = hourly_means.withColumn(
        "tile", pmod(F.hash("type_name"), lit(tile_count))
    ).withColumn("partner", explode(sequence(lit(0), lit(tile_count - 1))))
    pairs = tiled.groupBy(
        least("tile", "partner").alias("left"),
        greatest("tile", "partner").alias("right"),
    ).applyInPandas(
        lambda key, pdf: _correlate_tiles(key, pdf, min_shared_hours),
        _CORRELATION_SCHEMA,
    )
    return pairs.withColumns(
        {"name_a": least("name_a", "name_b"), "name_b": greatest("name_a", "name_b")}
    )


def _correlate_tiles(
    tile_pair: tuple, pdf: pd.DataFrame, min_shared_hours: int
) -> pd.DataFrame:
    series = pdf.pivot(index=["tile", "type_name"], columns="hour", values="mean")
    tiles, names = (series.index.get_level_values(level).to_numpy() for level in (0, 1))
    values = series.to_numpy()
    index = np.arange(len(series))
    present = ~np.isnan(values)
    results = []
    for i in index[tiles == tile_pair[0]]:
        shared_mask = present & present[i]
        shared_hours = shared_mask.sum(axis=1)
        eligible = (
            (tiles == tile_pair[1])
            & (index > i)
            & (shared_hours >= max(min_shared_hours, 1))
        )
        left, right = (
            _standardize_rows(x, shared_mask[eligible])
            for x in (values[i], values[eligible])
        )
        correlations = (left * right).sum(axis=1).clip(-1, 1)
        results += [
            (names[i], *pair)
            for pair in zip(names[eligible], shared_hours[eligible], correlations)
        ]
    return pd.DataFrame(
        results, columns=["name_a", "name_b", "shared_hours", "correlation"]
    )


def _standardize_rows(values: np.ndarray, shared_mask: np.ndarray) -> np.ndarray:
    """Centre and L2-normalize each row over its shared hours. Constant rows become NaN."""
    masked = np.where(shared_mask, values, np.nan)
    centred = np.where(
        shared_mask, masked - np.nanmean(masked, axis=1, keepdims=True), 0
    )
    non_constant = (
        np.nanmax(masked, axis=1) - np.nanmin(masked, axis=1) >= _MIN_VALUE_RANGE
    )
    return (
        centred
        / np.where(non_constant, np.linalg.norm(centred, axis=1), np.nan)[:, None]
    )
