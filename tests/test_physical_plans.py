"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from dewpoint.operators import sizing
from dewpoint.plans import lateness, lateness_sql, messages, quality, summaries
from tests import samples
from tests.comparing import assert_matches_sql


@pytest.fixture
def explained(spark, fleets, capsys):
    def explain(plan):
        plan(spark, fleets["small"]).explain()
        return capsys.readouterr().out

    return explain


def test_lookup_uses_broadcast_join_column_pruning_and_predicate_pushdown(explained):
    plan = explained(summaries.enrich_readings)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert "PushedFilters: [IsNotNull(type_id)" in plan and "received_at" not in plan


def test_decoding_avoids_python_udfs_and_parses_json_once(explained):
    plan = explained(messages.decode_messages)
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("from_json(") == 1


def test_arrival_order_window_is_partitioned(explained):
    plan = explained(lateness.late_reading_audit)
    assert re.search(r"Window .*\], \[_slice#\d+\], \[received_at", plan)


def test_stratified_sample_applies_group_limit_before_shuffle(explained):
    assert re.search(
        "WindowGroupLimit.*Partial", explained(quality.stratified_reading_sample)
    )


def test_duplicates_are_partially_aggregated_before_shuffle(explained):
    plan = explained(quality.resent_readings)
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_corrections_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    readings = [(n, 1, n % 100 * 60_000, 1.0, n / 100, n) for n in range(1900)]
    data_dir = samples.write_tables(
        tmp_path, sensor_readings=readings, device_types=[(1, "a")]
    )
    corrections_df = lateness.late_data_corrections(spark, data_dir)
    plan = corrections_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(window_start.*, corrected#\d+, 20\)", plan)
    assert_matches_sql(corrections_df, lateness_sql.LATE_DATA_CORRECTIONS, data_dir)
