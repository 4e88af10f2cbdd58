"""User-defined aggregates, computed in parts of bounded size and callable by name from SQL."""

import math
import pickle
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from dewpoint.operators.lookup import lookup, split_join
from dewpoint.sources.scratch import checkpoint, checkpoint_and_count

# Approximate number of distinct values per partial state, and the fan-in of each merge step.
VALUES_PER_PART = 50_000
STATES_PER_MERGE = 64

_KEYS = ["_group", "_call"]
_GROUPED_SELECT = re.compile(
    r"\s*SELECT\s(?P<items>.+?)\sFROM\s(?P<source>.+)\sGROUP\s+BY\s+(?P<keys>\w+(\s*,\s*\w+)*)\s*",
    re.IGNORECASE | re.DOTALL,
)
_ARGUMENT = r"(?:[^()]|\((?:[^()]|\([^()]*\))*\))+"


@dataclass(frozen=True)
class NextPass:
    """Returned by `finish` to request another pass, with each part initialized to `state`."""

    state: Any


@dataclass(frozen=True)
class CustomAggregate:
    """A user-defined aggregate over a numeric column.

    Spark counts a group's non-null values and splits them into parts. Each part initializes its
    state with `empty()` and accumulates values with `add(state, value, count)`.
    `merge(left, right)` combines partial states in any order, and `finish(state)` returns a result
    of `result_type`. `add` and `merge` return the new state and may mutate the old one. States
    must be plain Python data. To keep them small, an aggregate can narrow its search over several
    passes by returning `NextPass`.
    """

    empty: Callable[[], Any]
    add: Callable[[Any, float, int], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], Any]
    result_type: str = "double"


class AggregateRegistry:
    """A registry of named custom aggregates that can run SQL queries calling them."""

    def __init__(self, **aggregates: CustomAggregate) -> None:
        self._aggregates: dict[str, CustomAggregate] = {}
        for name, aggregate in aggregates.items():
            self.register(name, aggregate)

    def register(self, name: str, aggregate: CustomAggregate) -> None:
        """Register `aggregate` as the case-insensitive SQL function `name(value)`."""
        if not name.isidentifier():
            raise ValueError(f"not a function name: {name!r}")
        self._aggregates[name.lower()] = aggregate

    def is_called_in(self, text: str) -> bool:
        """Return whether the SQL in `text` calls any registered aggregate."""
        return any(
            name in self._aggregates for name in re.findall(r"(\w+)\s*\(", text.lower())
        )

    def sql(self, spark: SparkSession, text: str) -> DataFrame:
        """Run a SQL query over batch views.

        Spark cannot mix Python aggregates with built-in ones or split their groups. A query that
        calls a custom aggregate must therefore have the form
        `SELECT ... FROM ... GROUP BY column, ...`, with each call as its own select item,
        `name(value) AS column`. A single scan computes the other select items and the value
        counts for each call.
        """
        if not self.is_called_in(text):
            return spark.sql(text)
        clauses = _GROUPED_SELECT.fullmatch(text)
        name_pattern = "|".join(self._aggregates)
        call_pattern = re.compile(
            rf"(?i)(?:^|(?<=,))\s*({name_pattern})\s*\(({_ARGUMENT})\)\s+AS\s+(\w+)"
        )
        items = call_pattern.sub(r" NULL AS \3", clauses["items"]) if clauses else text
        if self.is_called_in(items) or self.is_called_in(clauses["source"]):
            raise ValueError(
                "expected SELECT ..., name(value) AS column FROM ... GROUP BY columns"
            )

        functions, arguments, columns = zip(*call_pattern.findall(clauses["items"]))
        values = "".join(f"double({argument}), " for argument in arguments)
        count_query = f"""
            SELECT {items}, struct({clauses["keys"]}) AS _group, _call, _value, count(*) AS _times
            FROM (SELECT *, posexplode(array({values}NULL)) AS (_call, _value)
                  FROM {clauses["source"]}
            ) GROUP BY {clauses["keys"]}, _call, _value"""
        counts = checkpoint(spark.sql(count_query))
        is_custom_call = col("_call") < len(columns)
        aggregates = [self._aggregates[name.lower()] for name in functions]
        custom_results = aggregate_counts(
            counts.where(is_custom_call), aggregates, columns
        )
        builtin_results = counts.where(~is_custom_call).drop(*columns)
        return builtin_results.join(custom_results, "_group").select(
            counts.columns[:-4]
        )


def aggregate_counts(
    counts: DataFrame, aggregates: Sequence[CustomAggregate], columns: Sequence[str]
) -> DataFrame:
    """Evaluate `aggregates` per `_group` and return the results as `columns`.

    `counts` must be materialized or cached. It holds the frequency (`_times`) of each `_value`
    per `_group` and aggregate index (`_call`).
    """
    result_fields = "".join(
        f", result{n} {agg.result_type}" for n, agg in enumerate(aggregates)
    )

    def accumulate(
        call_index: int, initial_state: bytes | None, values: list, frequencies: list
    ) -> bytes:
        state = (
            aggregates[call_index].empty()
            if initial_state is None
            else pickle.loads(initial_state)
        )
        for entry in zip(values, frequencies):
            state = aggregates[call_index].add(state, *entry)
        return pickle.dumps(state)

    def merge(call_index: int, states: list[bytes]) -> bytes:
        return pickle.dumps(
            reduce(aggregates[call_index].merge, map(pickle.loads, states))
        )

    def finish(call_index: int, state: bytes) -> dict:
        result = aggregates[call_index].finish(pickle.loads(state))
        if isinstance(result, NextPass):
            return {"start": pickle.dumps(result.state)}
        return {f"result{call_index}": result}

    accumulate_expr = _make_row_wise_udf(accumulate, "binary")(
        "_call", "start", "values", "times"
    )
    merge_expr = _make_row_wise_udf(merge, "binary")("_call", collect_list("state"))
    finish_expr = _make_row_wise_udf(finish, f"start binary{result_fields}")(
        "_call", "state"
    )

    parts, max_parts = _split_into_parts(counts)
    pending = parts.withColumn("start", lit(None).cast("binary"))
    pass_results = []
    while pending is not None:
        states = pending.select(*_KEYS, "part", accumulate_expr.alias("state"))
        for _ in range(math.ceil(math.log2(max_parts) / math.log2(STATES_PER_MERGE))):
            parent_part = expr(f"part DIV {STATES_PER_MERGE}").alias("part")
            states = states.groupBy(*_KEYS, parent_part).agg(merge_expr.alias("state"))
        outcomes, pending_count = checkpoint_and_count(
            states.select(*_KEYS, finish_expr.alias("outcome")).select(
                *_KEYS, "outcome.*"
            ),
            where=isnotnull("start"),
        )
        pass_results.append(outcomes)
        initial_states = outcomes.where(isnotnull("start")).select(*_KEYS, "start")
        pending = split_join(parts, initial_states, _KEYS) if pending_count else None
    result_exprs = (
        first(f"result{n}", True).alias(name) for n, name in enumerate(columns)
    )
    return reduce(DataFrame.union, pass_results).groupBy("_group").agg(*result_exprs)


def _split_into_parts(counts: DataFrame) -> tuple[DataFrame, int]:
    """Return the `values` and `times` arrays per group and `part`, and the maximum part count."""
    part_counts = counts.groupBy(*_KEYS).agg(
        ceil(count("*") / VALUES_PER_PART).alias("parts")
    )
    large_groups, large_group_count = checkpoint_and_count(
        part_counts.where("parts > 1")
    )
    part = pmod(xxhash64("_value"), coalesce("parts", lit(1)))
    entries = collect_list(when(isnotnull("_value"), struct("_value", "_times")))
    # Repartition first, as map-side aggregation would build lists of about one value each. Spark
    # sorts by the grouping keys after the shuffle, which is much faster with a numeric first key.
    parts = (
        lookup(counts, large_groups, _KEYS, "left", table_rows=large_group_count)
        .select(*_KEYS, part.alias("part"), "_value", "_times")
        .repartition(*_KEYS, "part")
        .groupBy(xxhash64(*_KEYS, "part"), *_KEYS, "part")
        .agg(entries.alias("entries"))
        .selectExpr(
            *_KEYS, "part", "entries._value AS values", "entries._times AS times"
        )
    )
    return parts, (
        large_groups.agg(F.max("parts")).first()[0] if large_group_count else 1
    )


def _make_row_wise_udf(function: Callable[..., Any], result_type: str) -> Callable:
    """Wrap `function` in an Arrow UDF that converts one row at a time to Python objects."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [function(*row) for row in zip(*map(_iter_column_values, columns))],
            arrow_type,
        )

    return arrow_udf(apply, spark_type)


def _iter_column_values(column: pa.Array) -> Iterator[Any]:
    """Iterate over a column's values. NumPy converts numeric lists much faster than Arrow does."""
    if pa.types.is_list(column.type) and column.type.value_type in (
        pa.int64(),
        pa.float64(),
    ):
        values = column.values.to_numpy()
        offsets = column.offsets.to_numpy().tolist()
        return (values[start:end].tolist() for start, end in pairwise(offsets))
    return (scalar.as_py() for scalar in column)
