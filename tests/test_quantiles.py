import random
import statistics

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, sinh

from dewpoint.operators import medians, quantiles, summary
from tests.comparing import assert_rows_equal, instant
from tests.samples import INF, NAN, create_df

VALUES_SCHEMA = "name string, value double"


def create_df_from_groups(spark, groups):
    return create_df(
        spark,
        VALUES_SCHEMA,
        [(name, value) for name in groups for value in groups[name]],
    )


def test_median_handles_edge_cases(spark, both_forms):
    cases = {
        "odd count": ([3.0, 1.0, 2.0], 2.0),
        "even count": ([1.0, 2.0], 1.5),
        "repeats": ([1.0, 1.0, 1.0, 9.0], 1.0),
        "some nulls": ([None, 4.0], 4.0),
        "only nulls": ([None], None),
        "nan is highest": ([NAN, INF, 1.0], INF),
        "nan in the middle": ([1.0, NAN], NAN),
        "opposite infinities": ([-INF, INF], NAN),
        "both zeros": ([-0.0, 0.0, 5.0], 0.0),
        "huge": ([1.7e308, 1.7e308], 1.7e308),
        None: ([1.0001, 1.0004, 1.0002, 1.0003, 1.0005], 1.0003),
    }
    df = create_df_from_groups(
        spark, {name: values for name, (values, _) in cases.items()}
    )
    result_df = quantiles.exact_median(
        df, ["name"], "value", "median", row_count=df.count()
    )
    assert_rows_equal(
        result_df.select("name", "median"), [(name, cases[name][1]) for name in cases]
    )


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.floats(-1e12, 1e12, width=64), min_size=1), min_size=30, max_size=30
    )
)
def test_median_matches_statistics_module(spark, value_lists):
    groups = {str(index): values for index, values in enumerate(value_lists)}
    result_df = quantiles.exact_median(
        create_df_from_groups(spark, groups), ["name"], "value", "median"
    )
    assert_rows_equal(
        result_df,
        [(name, len(xs), statistics.median(xs)) for name, xs in groups.items()],
    )


def test_percentiles_are_exact_with_thousands_of_values_in_one_bin(spark):
    rng = random.Random(1)
    groups = {
        "dense": [50 + rng.random() * 1e-3 for _ in range(4000)],
        "nested": [1e6 + 10.0 ** rng.uniform(-6, 4) for _ in range(4000)],
        "single": [7.0],
    }
    percentiles = {"least": 0.0, "low": 0.05, "middle": 0.5, "greatest": 1.0}
    result_df = quantiles.compute_exact_percentiles(
        create_df_from_groups(spark, groups), ["name"], "value", percentiles
    )
    for name, count, *values in result_df.collect():
        assert count == len(groups[name])
        np.testing.assert_allclose(
            values, np.quantile(groups[name], [*percentiles.values()]), 1e-15
        )


def test_bin_count_is_bounded_for_extreme_values(spark):
    values_df = spark.range(-400_000, 400_000).select(
        sinh(col("id") / 600).alias("value")
    )
    bin_count = (
        values_df.select(quantiles.assign_grid_bin(col("value"))).distinct().count()
    )
    assert bin_count < 2 * quantiles.NUM_BINS + 2 * 1024


def test_merged_partial_aggregates_give_median_of_union(spark):
    schema = "name string, part bigint, temperature double, humidity double"
    rows = [
        ("a", 0, 1.0, 1.0),
        ("a", 0, 1.0, 2.0),
        ("a", 0, 1.0, 3.0),
        ("a", 1, 5.0, 100.0),
    ]
    partials_df = summary.compute_partial_aggregates(
        create_df(spark, schema, rows), ["name", "part"]
    )
    merged_df = summary.finalize_partial_aggregates(
        summary.merge_partial_aggregates(partials_df, ["name"]), ["name"]
    )
    assert_rows_equal(merged_df, [("a", 4, 2.0, 2.5)])


def test_withdrawal_removes_at_most_one_matching_value(spark):
    cases = {
        "one of two": ([1.0, 1.0, 9.0], [1.0], (1, 2, 5.0)),
        "absent": ([1.0, 9.0], [7.0], (0, 2, 5.0)),
        "emptied": ([4.0], [4.0, 4.0], (1, 0, None)),
    }
    rows = [("no readings", 0, 1.0, False)]
    for name, (added, withdrawn, _) in cases.items():
        rows += [(name, 0, x, True) for x in added] + [
            (name, 0, x, False) for x in withdrawn
        ]
    schema = "type_name string, event_time bigint, humidity double, is_reading boolean"
    result_df = medians.median_after_changes(create_df(spark, schema, rows))
    assert_rows_equal(
        result_df,
        [(instant(0), name, *expected) for name, (*_, expected) in cases.items()],
    )
