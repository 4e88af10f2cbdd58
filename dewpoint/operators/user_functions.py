"""Apply a user-defined row function and predicate to a DataFrame."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType


def map_rows(
    rows: DataFrame,
    function: Callable[..., Sequence],
    schema: str,
    *,
    inputs: Sequence[str],
    carry: Sequence[str] = (),
    predicate: Callable[[Row], bool] = lambda row: True,
    on_error: Sequence | None = None,
) -> DataFrame:
    """Apply `function` to the `inputs` columns of each row in a batch or streaming DataFrame.

    The result contains the `carry` passthrough columns, the function's output as declared by
    `schema`, and a boolean `kept` column holding the result of `predicate` on that output. If the
    function raises, `on_error` is used as the row's output; without `on_error` the job fails. Rows
    are transferred to Python in Arrow batches.
    """
    declared_schema = StructType.fromDDL(schema)
    result_schema = StructType([*declared_schema, StructField("kept", BooleanType())])
    arrow_type = pa.struct(to_arrow_schema(result_schema))
    make_row = Row(*declared_schema.names)

    def process_row(*values: Any) -> tuple:
        try:
            result = function(*values)
        except Exception:
            if on_error is None:
                raise
            result = on_error
        return (*result, bool(predicate(make_row(*result))))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(
                map(process_row, *(batch[name].to_pylist() for name in inputs))
            )
            columns = [batch[name] for name in carry] + pa.array(
                results, arrow_type
            ).flatten()
            yield pa.RecordBatch.from_arrays(
                columns, names=[*carry, *result_schema.names]
            )

    input_df = rows.select(*dict.fromkeys([*carry, *inputs]))
    passthrough_fields = [input_df.schema[name] for name in carry]
    return input_df.mapInArrow(
        process_batches, StructType([*passthrough_fields, *result_schema])
    )
