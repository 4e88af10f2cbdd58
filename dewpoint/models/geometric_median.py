"""Geometric median of (temperature, humidity) per type name, with a guaranteed error bound.

Each pass bins the readings into a polar grid of rings and sectors around the current centre. It
computes the centre's exact mean distance and solves a reduced problem in which each cell is
replaced by its weighted centroid. This never increases the mean distance, so the solution gives
both an improved centre and a lower bound on the optimum. A type name converges when its mean
distance is within tolerance of the bound, which usually takes two passes where plain Weiszfeld
iteration takes dozens.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    count,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

from dewpoint.functions.numbers import clamp
from dewpoint.operators.lookup import lookup
from dewpoint.schemas import MEASURES
from dewpoint.sources.scratch import checkpoint_and_count

RELATIVE_TOLERANCE = 8e-5
ABSOLUTE_TOLERANCE = 8e-10

# At most about 512 x 161 cells per type name. Ring radii grow by 10%, scaled to the mean distance.
_SECTORS = 512
_RINGS_PER_DIRECTION = 80
_RING_GROWTH = 1.1

_MAX_PASSES = 60
_MAX_STEPS = 200
_GRADIENT_TOLERANCE = 1e-6

_CENTRE_COLUMNS = [f"centre_{name}" for name in MEASURES]
_RESULT_COLUMNS = ["type_name", "readings", *_CENTRE_COLUMNS, "mean_distance"]
_EVALUATION_SCHEMA = (
    "type_name string, readings bigint, centre_temperature double, centre_humidity double, "
    "mean_distance double, better array<double>"
)


def geometric_medians(named_readings: DataFrame) -> DataFrame:
    """Return a centre per type name with `mean_distance` within either tolerance of the optimum."""
    points = named_readings.select("type_name", *MEASURES)
    centres, unconverged_count = checkpoint_and_count(
        points.groupBy("type_name").agg(
            # Clamp to the value range so that the mean of identical values has no rounding error.
            *(clamp(avg(x), F.min(x), F.max(x)).alias(f"centre_{x}") for x in MEASURES),
            hypot(*(stddev_pop(x) for x in MEASURES)).alias("scale"),
        )
    )
    next_centre, converged_dfs = col("better"), []
    for _ in range(_MAX_PASSES):
        cells = _aggregate_polar_cells(
            lookup(points, centres, ["type_name"], table_rows=unconverged_count)
        )
        evaluated, unconverged_count = checkpoint_and_count(
            cells.groupBy("type_name", *_CENTRE_COLUMNS).applyInArrow(
                _evaluate_centre, _EVALUATION_SCHEMA
            ),
            where=next_centre.isNotNull(),
        )
        converged_dfs.append(
            evaluated.filter(next_centre.isNull()).select(_RESULT_COLUMNS)
        )
        if not unconverged_count:
            return reduce(DataFrame.unionByName, converged_dfs)
        centres = evaluated.filter(next_centre.isNotNull()).select(
            "type_name",
            *(
                next_centre[axis].alias(name)
                for axis, name in enumerate(_CENTRE_COLUMNS)
            ),
            col("mean_distance").alias("scale"),
        )
    raise RuntimeError(
        f"{unconverged_count} centres did not settle in {_MAX_PASSES} passes"
    )


def _aggregate_polar_cells(points: DataFrame) -> DataFrame:
    x, y = (col(name) - col(f"centre_{name}") for name in MEASURES)
    distance = hypot(x, y)
    ring = floor(log(_RING_GROWTH, try_divide(distance, "scale")))
    bounded_ring = least(
        greatest(ring, lit(-_RINGS_PER_DIRECTION)), lit(_RINGS_PER_DIRECTION)
    )
    return points.groupBy(
        "type_name",
        *_CENTRE_COLUMNS,
        when(distance > 0, bounded_ring).alias("ring"),
        floor(atan2(y, x) * (_SECTORS / (2 * np.pi))).alias("sector"),
    ).agg(
        count("*").alias("readings"),
        avg(x).alias("x"),
        avg(y).alias("y"),
        F.sum(distance).alias("distance"),
    )


def _evaluate_centre(key: tuple, cells: pa.Table) -> pa.Table:
    """Compute the centre's mean distance and the next centre, `better` (null once converged)."""
    type_name, *centre = (part.as_py() for part in key)
    counts = cells["readings"].to_numpy()
    mean_distance = cells["distance"].to_numpy().sum() / counts.sum()
    offsets = np.column_stack([cells["x"].to_numpy(), cells["y"].to_numpy()])
    shift, lower_bound = _weighted_median(offsets, counts / counts.sum())
    next_centre = (centre + shift).tolist()
    converged = mean_distance - lower_bound <= max(
        RELATIVE_TOLERANCE * lower_bound, ABSOLUTE_TOLERANCE
    )
    row = dict(zip(_RESULT_COLUMNS, (type_name, counts.sum(), *centre, mean_distance)))
    return pa.Table.from_pylist([row]).append_column(
        "better",
        pa.array(
            [None if converged or next_centre == centre else next_centre],
            pa.list_(pa.float64()),
        ),
    )


def _weighted_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return an approximate weighted geometric median and a lower bound on the mean distance."""

    def cost(centre: np.ndarray) -> float:
        return weights @ np.hypot(*(points - centre).T)

    centre, lower_bound = np.zeros(2), 0.0
    for _ in range(_MAX_STEPS):
        distances = np.hypot(*(points - centre).T)
        nonzero = distances > 0
        directions = (points[nonzero] - centre) / distances[nonzero, None]
        neg_gradient = weights[nonzero] @ directions
        # Points exactly at the centre reduce the descent slope in any direction by their weight.
        slope = max(np.hypot(*neg_gradient) - weights[~nonzero].sum(), 0.0)
        # The optimum is at most two mean distances away, and the cost is convex.
        lower_bound = max(lower_bound, weights @ distances * (1 - 2 * slope))
        if slope <= _GRADIENT_TOLERANCE:
            break
        scaled_weights = weights[nonzero] / distances[nonzero]
        hessian = (
            scaled_weights.sum() * np.eye(2)
            - (directions.T * scaled_weights) @ directions
        )
        newton = np.linalg.lstsq(hessian, neg_gradient, rcond=None)[0]
        weiszfeld = (
            neg_gradient / np.hypot(*neg_gradient) * slope / scaled_weights.sum()
        )
        steps = (newton, newton / 4, weiszfeld, 16 * weiszfeld, 1024 * weiszfeld)
        centre = min(
            (points[distances.argmin()], *(centre + step for step in steps)), key=cost
        )
    return centre, lower_bound
