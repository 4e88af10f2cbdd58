"""Test skew-handling operators against simple reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from dewpoint.operators import components, ordered, sizing
from dewpoint.operators.components import connected_components
from dewpoint.operators.lookup import lookup, sparse_lookup
from dewpoint.operators.withdrawals import delete_withdrawn
from dewpoint.session import defaulted
from tests import samples
from tests.comparing import assert_rows_equal, collect_rows
from tests.samples import create_df

EVENTS_SCHEMA = "key string, at timestamp, id bigint, value bigint"
FIXED_PARTITIONS_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def events():
    """Return time-ordered events. Most share one key, and most of those share one timestamp."""
    rng = random.Random(2)
    keys = rng.choices(["hot", "cold", None], weights=[20, 1, 1], k=1500)
    timestamps = sorted(rng.choice([500, 500, rng.randrange(1000)]) for _ in keys)
    value_runs = (
        [rng.choice([None, 1, 2, 3])] * rng.choice([1, 2, 5, 200]) for _ in keys
    )
    return list(zip(keys, timestamps, itertools.count(), itertools.chain(*value_runs)))


def largest_task_share(df):
    partition_sizes = Counter(
        row[-1] for row in collect_rows(df.withColumn("task", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_aggregates_include_all_preceding_rows_per_key(
    spark, events, both_forms
):
    value_col = col("value")
    aggregates = {
        "sum": ordered.running_sum(value_col),
        "max": ordered.running_max(value_col),
        "min": ordered.running_min(value_col),
        "last": ordered.running_last(value_col),
    }
    df = create_df(spark, EVENTS_SCHEMA, reversed(events))
    result_df = ordered.with_running_aggregates(
        df, ["key"], ["at", "id"], aggregates, row_count=len(events)
    )
    expected, values_by_key = [], {}
    for key, _, event_id, value in events:
        preceding = values_by_key.setdefault(key, [])
        max_min_last = (
            (max(preceding), min(preceding), preceding[-1])
            if preceding
            else (None, None, None)
        )
        expected.append((event_id, sum(preceding), *max_min_last))
        preceding += [] if value is None else [value]
    assert_rows_equal(result_df.select("id", *aggregates), expected)


@pytest.mark.parametrize("min_length", [1, 6])
def test_runs_are_merged_across_partitions(spark, events, min_length):
    expected = []
    sorted_events = sorted(events, key=lambda row: str(row[0]))
    for (key, value), run_rows in itertools.groupby(
        sorted_events, lambda row: (row[0], row[3])
    ):
        ids = [row[2] for row in run_rows]
        expected += [(key, value, len(ids), ids[0], ids[-1])] * (len(ids) >= min_length)
    result_df = ordered.runs(
        create_df(spark, EVENTS_SCHEMA, events),
        ["key"],
        ["at", "id"],
        ["value"],
        min_length,
    )
    assert_rows_equal(
        result_df.selectExpr("key", "value", "length", "first.id a", "last.id b"),
        expected,
    )


def test_running_aggregates_split_hot_key_across_partitions(spark, events):
    aggregates = {"earlier": ordered.running_sum(lit(1))}
    with defaulted(spark, FIXED_PARTITIONS_CONF):
        df = ordered.with_running_aggregates(
            create_df(spark, EVENTS_SCHEMA, events), ["key"], ["at", "id"], aggregates
        )
        assert largest_task_share(df.filter("key = 'hot'")) < 0.8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, events, monkeypatch, how):
    samples.force_large_input_path(monkeypatch)
    facts_df = create_df(
        spark, EVENTS_SCHEMA, events + [("hot", 0, 0, 0)] * 5000
    ).repartition(16)
    lookup_df = create_df(
        spark, "key string, label string", [("hot", "a"), (None, "b"), ("unused", "c")]
    )
    with defaulted(spark, FIXED_PARTITIONS_CONF):
        joined_df = lookup(facts_df, lookup_df, ["key"], how)
        assert_rows_equal(joined_df, collect_rows(facts_df.join(lookup_df, "key", how)))
        assert largest_task_share(joined_df) < 0.8


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_prefiltered_lookup_matches_plain_join(spark, monkeypatch, how):
    samples.force_large_input_path(monkeypatch)
    values = [None, -0.0, samples.NAN, 1.5]
    facts_df = create_df(
        spark, "id bigint, value double", itertools.product([None, *range(400)], values)
    )
    lookup_keys = itertools.product([None, *range(0, 400, 3)], [None, 0.0, samples.NAN])
    lookup_df = create_df(spark, "id bigint, value double", lookup_keys).selectExpr(
        "int(id) AS id", "value"
    )
    # The lower row count saturates the prefilter, so most unmatched rows pass as false positives.
    for table_rows in (405, 1):
        joined_df = sparse_lookup(
            facts_df, lookup_df, ["id", "value"], how, table_rows=table_rows
        )
        assert_rows_equal(
            joined_df, collect_rows(facts_df.join(lookup_df, ["id", "value"], how))
        )


def test_readings_without_withdrawals_are_not_shuffled(spark, monkeypatch):
    def get_shuffle_write_bytes():
        sc = spark._jsc.sc()
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorList(True).head().totalShuffleWrite()

    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 0)
    fields = [
        "1L AS type_id",
        "id AS event_time",
        "sin(id) AS temperature",
        "cos(id) AS humidity",
    ]
    readings_df = spark.range(200_000).selectExpr("id AS reading_id", *fields)
    withdrawals_df = spark.range(0, 200_000, 1000).selectExpr(
        *fields, "now() AS withdrawn_at"
    )
    bytes_before = get_shuffle_write_bytes()
    with defaulted(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        remaining_ids = (
            delete_withdrawn(readings_df, withdrawals_df)
            .kept.toArrow()["reading_id"]
            .to_pylist()
        )
    assert sorted(remaining_ids) == [
        reading_id for reading_id in range(200_000) if reading_id % 1000
    ]
    assert 0 < get_shuffle_write_bytes() - bytes_before < 500_000


def test_lookup_between_aggregations_uses_skew_join(spark, monkeypatch, capsys):
    samples.force_large_input_path(monkeypatch)
    low_skew_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    session = spark.newSession()
    for setting, value in low_skew_threshold_conf.items():
        session.conf.set(setting, value)
    facts_df = session.range(0, 50_000, numPartitions=8).selectExpr(
        "least(id, 99) AS key", "id"
    )
    min_ids_df = facts_df.groupBy("key").agg(F.min("id").alias("first"))
    spans_df = (
        lookup(facts_df, min_ids_df, ["key"])
        .groupBy("key")
        .agg(expr("max(id - first)"))
    )
    assert max(spans_df.collect()) == (99, 49_900)
    spans_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_size_checks_use_row_counts(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    assert sizing.fits_broadcast(spark.range(100))
    assert not sizing.fits_broadcast(spark.range(101))
    df = spark.range(300).selectExpr("id % 10 AS even", "least(id, 199) AS skewed")
    assert sizing.groups_fit_task_limit(df, ["even"], 300)
    assert not sizing.groups_fit_task_limit(df, ["skewed"], 300)
    assert not sizing.groups_fit_task_limit(df, ["even"], None)


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *itertools.pairwise(chain),
        *((-1, leaf) for leaf in range(-200, -1)),
        (999, 999),
    ]
    nodes_by_component = {}
    for node, component in collect_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(-200, 0)],
        [*range(300)],
        [999],
    ]


def test_size_estimates_do_not_compound_across_iterations(spark, monkeypatch):
    estimates = []
    merge_targets = components._merge_targets

    def spy_merge_targets(edges, attempt):
        estimates.append(
            edges._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return merge_targets(edges, attempt)

    monkeypatch.setattr(components, "_merge_targets", spy_merge_targets)
    labels_df = connected_components(
        spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    )
    assert_rows_equal(labels_df.groupBy("component").count().select("count"), [(41,)])
    assert len(estimates) > 2 and max(estimates) < 1 << 20
