"""Deterministic k-means over (temperature, humidity) that needs few passes over the data.

One pass bins the readings on a fixed grid, and k-means on that small histogram gives initial
centres close to the final ones. Lloyd iterations over all readings then refine them to convergence.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    element_at,
    floor,
    lit,
    struct,
)

from dewpoint.functions.numbers import clamp
from dewpoint.schemas import MEASURES
from dewpoint.sources.scratch import checkpoint

Point = tuple[float, float]

# Cells are one unit wide, and out-of-range values fall in the edge cells: 257 by 257 at most.
_GRID_RADIUS = 128
_NUM_INITS = 4
_MAX_PASSES = 300

# Round the centres so that floating-point summation order cannot change results between runs.
_CENTRE_DECIMALS = 4


def cluster_climates(
    readings: DataFrame, num_clusters: int = 8, tolerance: float = 0.2, seed: int = 0
) -> DataFrame:
    """Return one row per cluster, numbered by ascending centre, with its size and squared error.

    Every centre is within `tolerance` of the mean of its readings. Fewer than `num_clusters` rows
    are returned only if there are fewer distinct points.
    """
    points = readings.select(*MEASURES)
    centres = _init_centres(points, num_clusters, seed)
    for _ in range(_MAX_PASSES):
        cluster_stats = checkpoint(_assign_clusters(points, centres))
        new_centres = _update_centres(cluster_stats.collect(), num_clusters, tolerance)
        if new_centres == centres or not new_centres:
            return cluster_stats.drop("mean", "farthest")
        centres = new_centres
    raise RuntimeError(f"the clusters did not settle in {_MAX_PASSES} passes")


def _assign_clusters(points: DataFrame, centres: list[Point]) -> DataFrame:
    """Assign points to the nearest centre (the first on ties) and aggregate non-empty clusters."""
    x, y = (col(name) for name in MEASURES)
    squared_distances = array(
        *((x - cx) * (x - cx) + (y - cy) * (y - cy) for cx, cy in centres)
    )

    def get_centre_coordinate(axis: int) -> Column:
        return element_at(lit([point[axis] for point in centres]), col("cluster_no"))

    return (
        points.withColumn("errors", squared_distances)
        .withColumn("error", array_min("errors"))
        .groupBy(array_position("errors", col("error")).cast("int").alias("cluster_no"))
        .agg(
            count("*").alias("readings"),
            F.sum("error").alias("squared_error"),
            array(avg(x), avg(y)).alias("mean"),
            F.max(struct("error", x, y)).alias("farthest"),
        )
        .select(
            "cluster_no",
            *(
                get_centre_coordinate(axis).alias(f"centre_{name}")
                for axis, name in enumerate(MEASURES)
            ),
            "readings",
            "squared_error",
            "mean",
            "farthest",
        )
    )


def _update_centres(
    cluster_stats: list[Row], num_clusters: int, tolerance: float
) -> list[Point]:
    """Move unconverged centres to their means, and reseed missing ones from the farthest points."""
    centres = set()
    for row in cluster_stats:
        centre = (row.centre_temperature, row.centre_humidity)
        converged = np.hypot(*np.subtract(row.mean, centre)) <= tolerance
        centres.add(centre if converged else _round_point(row.mean))
    farthest = sorted(
        (row.farthest for row in cluster_stats if row.farthest.error > 0), reverse=True
    )
    return sorted(
        centres
        | {tuple(point)[1:] for point in farthest[: num_clusters - len(centres)]}
    )


def _init_centres(points: DataFrame, num_clusters: int, seed: int) -> list[Point]:
    cell = (floor(clamp(name, -_GRID_RADIUS, _GRID_RADIUS)) for name in MEASURES)
    histogram = points.groupBy(*cell).agg(
        *(avg(name).alias(name) for name in MEASURES), count("*").alias("weight")
    )
    cells = histogram.toArrow().sort_by(
        [(name, "ascending") for name in histogram.columns[:2]]
    )
    if cells.num_rows == 0:
        return [(0.0, 0.0)]
    # Clip to avoid overflow when squaring; the passes over the readings use unclipped values.
    means = np.column_stack([cells[name].to_numpy() for name in MEASURES]).clip(
        -1e100, 1e100
    )
    rng = np.random.default_rng(seed)
    runs = (
        _weighted_kmeans(means, cells["weight"].to_numpy(), num_clusters, rng)
        for _ in range(_NUM_INITS)
    )
    _, best_centres = min(runs, key=lambda result: result[0])
    return sorted({_round_point(centre) for centre in best_centres})


def _weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ and Lloyd's algorithm on the histogram; return (squared error, centres)."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return sum((cells[:, axis, None] - centres[:, axis]) ** 2 for axis in (0, 1))

    centres, sampling_weights = np.empty((0, 2)), weights.astype(float)
    while len(centres) < num_clusters and sampling_weights.sum() > 0:
        centres = np.vstack(
            [centres, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centres).min(axis=1)
    for _ in range(_MAX_PASSES):
        nearest = squared_distances(centres).argmin(axis=1)
        sizes = np.bincount(nearest, weights)
        sums = np.column_stack(
            [np.bincount(nearest, weights * cells[:, axis]) for axis in (0, 1)]
        )
        previous, centres = centres, sums[sizes > 0] / sizes[sizes > 0, None]
        if np.array_equal(previous, centres):
            break
    return weights @ squared_distances(centres).min(axis=1), centres


def _round_point(point) -> Point:
    return tuple(round(float(coordinate), _CENTRE_DECIMALS) for coordinate in point)
