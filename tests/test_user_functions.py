import math
import random
import statistics
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PythonException

from dewpoint.operators import custom_aggregates, middle_means
from dewpoint.operators.custom_aggregates import AggregateRegistry, CustomAggregate
from dewpoint.operators.middle_means import EXACT_MEDIAN, TRIMMED_MEAN
from dewpoint.operators.user_functions import map_rows
from tests.comparing import assert_rows_equal
from tests.samples import NAN, create_df

CENTRAL_TENDENCY_REGISTRY = AggregateRegistry(middle=EXACT_MEDIAN, trimmed=TRIMMED_MEAN)


def test_map_rows_applies_predicate_and_error_fallback(spark):
    input_df = create_df(
        spark, "id bigint, text string", [(1, "68"), (2, "14"), (3, "warm"), (4, None)]
    )

    def convert_to_celsius(**options):
        return map_rows(
            input_df,
            lambda text: ((float(text) - 32) / 1.8,),
            "celsius double",
            inputs=["text"],
            carry=["id"],
            predicate=lambda row: row.celsius > 0,
            **options,
        )

    expected = [
        (1, 20.0, True),
        (2, -10.0, False),
        (3, -273.0, False),
        (4, -273.0, False),
    ]
    assert_rows_equal(convert_to_celsius(on_error=(-273.0,)), expected)
    with pytest.raises(PythonException):
        convert_to_celsius().collect()


def test_aggregate_with_custom_result_type_is_callable_from_sql(spark):
    mode = CustomAggregate(
        empty=Counter,
        add=lambda counts, value, frequency: counts + Counter({value: frequency}),
        merge=lambda left, right: left + right,
        finish=lambda counts: f"mostly {max(counts, key=counts.get, default='nothing')}",
        result_type="string",
    )
    rows = [("a", 1.0), ("a", -2.0), ("a", 1.0), ("a", None), (None, None)]
    create_df(spark, "name string, value double", rows).createOrReplaceTempView(
        "sample"
    )
    sql = "SELECT name, Described(abs(value) * 2) AS mode, count(*) AS n FROM sample GROUP BY name"
    result_df = AggregateRegistry(described=mode).sql(spark, sql)
    assert result_df.columns == ["name", "mode", "n"]
    assert_rows_equal(result_df, [("a", "mostly 2.0", 4), (None, "mostly nothing", 1)])


def test_median_and_trimmed_mean_of_small_groups(spark):
    groups = {
        "pair": ([1.0, 2.0], 1.5, 1.5),
        "spiked": ([0.0, 1.0, 1.0, 4.0, 90.0], 1.0, 2.0),
        "not finite": ([NAN, NAN, -math.inf, 3.0, math.inf], math.inf, 3.0),
        "only NaN": ([NAN], NAN, None),
        "empty": ([None], None, None),
    }
    rows = [(name, value) for name, (values, *_) in groups.items() for value in values]
    create_df(spark, "name string, value double", rows).createOrReplaceTempView(
        "sample"
    )
    sql = (
        "SELECT name, middle(value) AS a, trimmed(value) AS b FROM sample GROUP BY name"
    )
    assert_rows_equal(
        CENTRAL_TENDENCY_REGISTRY.sql(spark, sql),
        [(name, *expected) for name, (_, *expected) in groups.items()],
    )


def test_partial_aggregates_merge_over_multiple_levels_and_passes(spark, monkeypatch):
    monkeypatch.setattr(custom_aggregates, "VALUES_PER_PART", 50)
    monkeypatch.setattr(custom_aggregates, "STATES_PER_MERGE", 4)
    monkeypatch.setattr(middle_means, "MAX_BANDS", 128)
    rng = random.Random(1)
    values = sorted(rng.lognormvariate(0, 1) for _ in range(1000))
    create_df(spark, "value double", zip(values)).createOrReplaceTempView("sample")
    sql = "SELECT 1 AS one, middle(value) AS a, trimmed(value) AS b FROM sample GROUP BY one"
    expected = (1, statistics.median(values), statistics.fmean(values[250:750]))
    assert_rows_equal(CENTRAL_TENDENCY_REGISTRY.sql(spark, sql), [expected])


def test_median_of_million_distinct_values_is_exact_with_bounded_state(spark):
    def merge_with_size_check(left, right):
        assert max(len(left["bands"]), len(right["bands"])) <= 4096
        return EXACT_MEDIAN.merge(left, right)

    sqrt_df = spark.range(1_000_000).selectExpr("'busy' AS name", "sqrt(id) AS value")
    sqrt_df.createOrReplaceTempView("sample")
    registry = AggregateRegistry(
        middle=replace(EXACT_MEDIAN, merge=merge_with_size_check)
    )
    result_df = registry.sql(
        spark, "SELECT name, middle(value) AS middle FROM sample GROUP BY name"
    )
    assert result_df.first().middle == (math.sqrt(499_999) + math.sqrt(500_000)) / 2


@pytest.mark.parametrize(
    "text",
    [
        "SELECT middle(value) AS a FROM sample",
        "SELECT name, 1 + middle(value) AS a FROM sample GROUP BY name",
        "SELECT name, middle(value) * (2) AS a FROM sample GROUP BY name",
        "SELECT name, middle(value) AS a FROM sample GROUP BY name HAVING a > 1",
    ],
)
def test_rejects_unsupported_custom_aggregate_queries(spark, text):
    with pytest.raises(ValueError, match="expected SELECT"):
        CENTRAL_TENDENCY_REGISTRY.sql(spark, text)
