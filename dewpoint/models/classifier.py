"""Predict a reading's type name from its temperature, humidity and time of day.

The model is a lookup table of the most frequent name per grid cell, at several resolutions. A
reading gets the name of the finest enclosing cell with enough training examples. Training is an
aggregation and prediction is a join, so neither depends on the number of distinct names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    floor,
    lit,
    shiftright,
    struct,
)

from dewpoint.functions import clock
from dewpoint.functions.numbers import clamp
from dewpoint.operators.lookup import lookup
from dewpoint.sources.scratch import checkpoint_and_count

# The finest cells are 1 degree by 2 percent by 3 hours; level n halves the resolution n times.
_CELL_COLUMNS = ("warmth", "wetness", "daytime")
_COARSENING_SHIFTS = (0, 1, 2, 3, 5)
_GLOBAL_SHIFT = 62
_OFFSET = 2**30


def fit_classifier(named_readings: DataFrame, min_examples: int = 6) -> DataFrame:
    """Build the model table. Frequency ties go to the first name in code point order."""
    cell_counts = (
        _with_grid_cells(named_readings).groupBy(*_CELL_COLUMNS, "type_name").count()
    )
    level = col("level")
    votes = (
        cell_counts.withColumn(
            "level", explode(lit([*_COARSENING_SHIFTS, _GLOBAL_SHIFT]))
        )
        .withColumns(
            {
                axis: call_function("shiftright", col(axis), level)
                for axis in _CELL_COLUMNS
            }
        )
        .groupBy(level, *_CELL_COLUMNS, "type_name")
        .agg(F.sum("count").alias("votes"))
    )
    most_frequent_name = F.min(struct(-col("votes"), "type_name"))["type_name"]
    return (
        votes.groupBy(level, *_CELL_COLUMNS)
        .agg(F.sum("votes").alias("examples"), most_frequent_name.alias("name"))
        .filter((col("examples") >= min_examples) | (level == _GLOBAL_SHIFT))
        .drop("examples")
    )


def predict_names(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_name`, which is null only if the training data was empty."""
    model, model_rows = checkpoint_and_count(model)
    df, prediction_cols, previous_level = _with_grid_cells(readings), [], 0
    for level in _COARSENING_SHIFTS:
        prediction_cols.append(f"_guess_{level}")
        prediction = col("name").alias(prediction_cols[-1])
        cells = model.filter(col("level") == level).select(*_CELL_COLUMNS, prediction)
        coarsened = df.withColumns(
            {axis: shiftright(axis, level - previous_level) for axis in _CELL_COLUMNS}
        )
        df, previous_level = (
            lookup(coarsened, cells, _CELL_COLUMNS, "left", table_rows=model_rows),
            level,
        )
    fallback_name = (
        model.filter(col("level") == _GLOBAL_SHIFT).agg(F.min("name")).scalar()
    )
    return df.select(
        *readings.columns,
        coalesce(*prediction_cols, fallback_name).alias("predicted_name"),
    )


def _with_grid_cells(readings: DataFrame) -> DataFrame:
    def to_cell_index(position: Column) -> Column:
        """Return a non-negative index, so that a large enough right shift always gives zero."""
        return floor(clamp(position, -_OFFSET, _OFFSET)) + _OFFSET

    time_bucket = clock.period_index(
        col("event_time") % clock.DAY_MS, 3 * clock.HOUR_MS
    )
    cell = (
        to_cell_index(col("temperature")),
        to_cell_index(col("humidity") / 2),
        time_bucket,
    )
    return readings.withColumns(dict(zip(_CELL_COLUMNS, cell)))
