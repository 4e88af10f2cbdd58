"""Tests for streaming state across micro-batches and recovery after a failure."""

import pytest
from pyspark.errors import StreamingQueryException

from dewpoint import schemas
from dewpoint.functions.clock import HOUR_MS, MINUTE_MS
from dewpoint.operators import views
from dewpoint.operators.custom_aggregates import AggregateRegistry
from dewpoint.operators.middle_means import EXACT_MEDIAN
from dewpoint.operators.summary import WINDOW_KEYS
from dewpoint.sources.keyed import KeyedTable
from dewpoint.sources.stored import BatchTable
from dewpoint.streaming import (
    alerts,
    intake,
    layered_windows,
    runner,
    sessions,
    windows,
    withdrawals,
)
from dewpoint.streaming.dashboard import Dashboard
from dewpoint.streaming.sql_job import publish_streaming_sql
from tests.comparing import assert_rows_equal, instant
from tests.samples import MIDNIGHT_MS, NAN, deliveries, create_df


def at(minutes):
    return MIDNIGHT_MS + round(minutes * MINUTE_MS)


@pytest.fixture
def device_types(spark):
    return create_df(spark, schemas.DEVICE_TYPES, [(1, "a"), (2, "b")])


def replay_with_batch_failure(replay, make_job, write_batch, folder, failing_batch=1):
    """Replay all input, failing one micro-batch after its output is written and then retrying it."""

    def write_and_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == failing_batch:
            raise OSError("executor lost")

    with pytest.raises(StreamingQueryException, match="executor lost"):
        replay.play(make_job(write_and_fail), folder / "checkpoint")
    runner.run_available(make_job(write_batch), folder / "checkpoint")
    replay.play(make_job(write_batch), folder / "checkpoint")


def test_sessions_extend_and_merge_across_batches(folder):
    replay = deliveries(
        folder,
        schemas.READING_MESSAGE,
        [(1, at(0), 1.0, 1.0), (1, at(2), 2.0, 2.0), (2, at(-20), 7.0, 7.0)],
        [(1, at(1), 6.0, 9.0), (2, at(-19.5), 99.0, 99.0), (2, at(30), 0.0, 0.0)],
    )
    closed_sessions = BatchTable(folder / "sessions", sessions.SESSIONS_SCHEMA)

    def make_job(publish):
        state_folder = folder / "state"
        return sessions.publish_activity_sessions(
            replay.stream(), publish, state_folder, delay_ms=5 * MINUTE_MS
        )

    replay_with_batch_failure(replay, make_job, closed_sessions.append, folder)
    assert_rows_equal(
        closed_sessions.read_numbered(),
        [
            (2, instant(at(-20)), instant(at(-19)), 1, 7.0, 7.0, 0),
            (1, instant(at(0)), instant(at(3)), 3, 3.0, 2.0, 1),
        ],
    )


def test_open_session_accepts_readings_older_than_watermark(folder):
    def make_readings(type_id, *minutes):
        return [(type_id, at(minute), 1.0, 1.0) for minute in minutes]

    within_session = 1.5
    before_session = 1.25
    between_sessions = 0.5
    isolated = -9
    replay = deliveries(
        folder,
        schemas.READING_MESSAGE,
        make_readings(1, 0, 1.4, 2, 3),
        make_readings(1, within_session, before_session, between_sessions)
        + make_readings(2, isolated),
        make_readings(3, 10),
    )
    closed_sessions = BatchTable(folder / "sessions", sessions.SESSIONS_SCHEMA)
    job = sessions.publish_activity_sessions(
        replay.stream(), closed_sessions.append, folder / "state"
    )
    replay.play(job, folder / "checkpoint")
    assert_rows_equal(
        closed_sessions.read().select(
            "type_id", "session_start", "session_end", "readings"
        ),
        [
            (1, instant(at(0)), instant(at(1)), 1),
            (1, instant(at(1.25)), instant(at(4)), 5),
        ],
    )


def test_reading_within_watermark_delay_removes_or_shortens_silence(
    folder, device_types
):
    replay = deliveries(
        folder,
        "type_id bigint, event_time bigint",
        [(1, at(0)), (1, at(15) + 2000), (2, at(-5)), (2, at(15) + 2000)],
        [(1, at(15) - 1000), (2, at(15) - 1000), (2, at(5))],
    )
    silence_alerts = KeyedTable(
        folder / "alerts", alerts.SILENCES_SCHEMA, alerts.SILENCE_KEYS
    )
    job = alerts.upsert_silence_alerts(
        replay.stream(), device_types, silence_alerts.upsert, folder / "state"
    )
    replay.play(job, folder / "checkpoint")
    assert_rows_equal(
        silence_alerts.read(), [(2, instant(at(-5)), instant(at(15) - 1000))]
    )


def test_silence_alert_opens_during_gap_and_closes_when_readings_resume(
    folder, device_types
):
    replay = deliveries(
        folder,
        "type_id bigint, event_time bigint",
        [(1, at(0)), (2, at(0))],
        [(2, at(15)), (9, at(16))],
        [(1, at(20))],
    )
    silence_alerts = KeyedTable(
        folder / "alerts", alerts.SILENCES_SCHEMA, alerts.SILENCE_KEYS
    )

    def make_job(upsert):
        return alerts.upsert_silence_alerts(
            replay.stream(), device_types, upsert, folder / "state"
        )

    replay_with_batch_failure(replay, make_job, silence_alerts.upsert, folder)
    assert_rows_equal(silence_alerts.read(before=1), [])
    assert_rows_equal(silence_alerts.read(before=2), [(1, instant(at(0)), None)])
    assert_rows_equal(silence_alerts.read(), [(1, instant(at(0)), instant(at(20)))])


def test_alarms_change_state_only_at_hysteresis_thresholds(folder, both_forms):
    humidities = [[85.0, 90.0, 95.0], [99.0, 80.01, 80.0, 10.0, 89.99, 91.0]]
    input_batches = (
        [
            (10 * batch_index + row_index, 1, at(batch_index), value)
            for row_index, value in enumerate(values)
        ]
        for batch_index, values in enumerate(humidities)
    )
    schema = "reading_id bigint, type_id bigint, received_at timestamp, humidity double"
    replay = deliveries(folder, schema, *input_batches)
    alarm_changes = BatchTable(folder / "changes", alerts.ALARM_CHANGES_SCHEMA)

    def make_job(publish):
        return alerts.publish_humidity_alarms(
            replay.stream(), publish, folder / "state"
        )

    replay_with_batch_failure(replay, make_job, alarm_changes.append, folder)
    transitions_df = alarm_changes.read().select("reading_id", "alarm_on")
    assert_rows_equal(transitions_df, [(1, True), (12, False), (15, True)])


def test_withdrawal_retracts_only_readings_already_received(folder, both_forms):
    def make_change(humidity, arrived_ms, is_reading):
        return "a", MIDNIGHT_MS, humidity, arrived_ms, is_reading

    schema = (
        "type_name string, event_time bigint, humidity double, "
        "arrived_at timestamp, is_reading boolean"
    )
    early_withdrawal = [make_change(1.0, 100, False), make_change(1.0, 101, True)]
    tied_arrivals = [make_change(2.0, 2000, False), make_change(2.0, 2000, True)]
    excess_withdrawal = [
        make_change(3.0, 5000, False),
        make_change(3.0, 6000, False),
        make_change(3.0, 6001, True),
    ]
    replay = deliveries(
        folder,
        schema,
        [*early_withdrawal, *tied_arrivals, make_change(3.0, 0, True)],
        excess_withdrawal,
    )
    medians = KeyedTable(
        folder / "medians", withdrawals.RUNNING_MEDIANS_SCHEMA, WINDOW_KEYS
    )

    def make_job(upsert):
        return withdrawals.upsert_medians_with_retractions(
            replay.stream(), upsert, folder / "state"
        )

    replay_with_batch_failure(replay, make_job, medians.upsert, folder)
    assert_rows_equal(medians.read(), [(instant(MIDNIGHT_MS), "a", 2, 2, 2.0)])


def test_withdrawal_matches_readings_across_batches_within_one_hour(folder):
    def make_row(reading_id, arrived_ms):
        return reading_id, 1, 5, -0.0 if reading_id else 0.0, NAN, arrived_ms

    replay = deliveries(
        folder,
        schemas.SENSOR_READINGS,
        [make_row(1, at(30) - 1), make_row(2, at(30))],
        [make_row(None, at(90)), make_row(3, at(90)), make_row(4, at(90) + 1)],
    )
    readings_df = replay.stream().filter("reading_id IS NOT NULL")
    withdrawals_df = replay.stream().filter("reading_id IS NULL").drop("reading_id")
    withdrawals_df = withdrawals_df.withColumnRenamed("received_at", "withdrawn_at")
    matches_df = withdrawals.match_withdrawals(readings_df, withdrawals_df)
    results = BatchTable(folder / "matches", "reading_id bigint")
    replay.play(
        matches_df.writeStream.foreachBatch(results.append), folder / "checkpoint"
    )
    assert_rows_equal(results.read(), [(2,), (3,)])


def count_state_rows(writer, folder):
    """Process a backlog and return the total state rows updated and the final state row count."""
    query = runner.start(writer.trigger(availableNow=True), folder / "checkpoint")
    query.awaitTermination()
    state_metrics = [progress.stateOperators[0] for progress in query.recentProgress]
    return (
        sum(metrics.numRowsUpdated for metrics in state_metrics),
        state_metrics[-1].numRowsTotal,
    )


def create_backlog_stream(folder, schema, rows):
    replay = deliveries(folder, schema, rows)
    replay.deliver(0)
    return replay.stream()


def test_backlog_matching_keeps_state_small_and_evicts_expired_rows(folder):
    readings = [(n, 1, n % 2000, 1.0, 2.0, at(n / 10)) for n in range(6000)]
    requests = [
        (*row[1:-1], row[-1] + row[0] % 90 * MINUTE_MS) for row in readings[::37]
    ] * 2
    matches_df = withdrawals.match_withdrawals(
        create_backlog_stream(folder / "readings", schemas.SENSOR_READINGS, readings),
        create_backlog_stream(
            folder / "requests", schemas.READING_WITHDRAWALS, requests
        ),
        lanes=4,
    )
    results = BatchTable(
        folder / "matches", "reading_id bigint, withdrawn_at timestamp"
    )
    rows_updated, rows_remaining = count_state_rows(
        matches_df.writeStream.foreachBatch(results.append), folder
    )
    expected = [
        (reading_id, instant(withdrawn_ms))
        for *withdrawal_key, withdrawn_ms in requests
        for reading_id, *reading_key, received_ms in readings
        if reading_key == withdrawal_key and 0 <= withdrawn_ms - received_ms <= HOUR_MS
    ]
    assert_rows_equal(results.read(), expected)
    assert 2 * rows_remaining < rows_updated < len(readings) / 20


def test_backlog_aggregation_keeps_state_small(folder, device_types):
    readings = [(1, at(n % 2), float(n), n / 100) for n in range(10_000)] + [
        (9, at(5), 0.0, 0.0)
    ]
    stream_df = windows.watermark_and_enrich(
        create_backlog_stream(folder, schemas.READING_MESSAGE, readings), device_types
    )
    results = BatchTable(folder / "results", schemas.WINDOW_SUMMARY)
    rows_updated, rows_remaining = count_state_rows(
        windows.publish_closed_windows(stream_df, results.append), folder
    )
    expected = [
        (instant(at(n)), "a", 5000, 4999.0 + n, (4999 + n) / 100) for n in range(2)
    ]
    assert_rows_equal(results.read(), expected)
    assert rows_updated < 20 and rows_remaining == 0


def test_registered_aggregate_buffers_readings_in_few_state_rows(folder, device_types):
    distinct_readings = [(1, at(0) + n, 1.0, n / 100) for n in range(5001)]
    readings = [
        *distinct_readings,
        *[(2, at(0), NAN, 7.0)] * 20_000,
        (8, at(0), 1.0, 3.0),
        (9, at(5), 0, 0),
    ]
    stream_df = windows.with_watermark(
        create_backlog_stream(folder, schemas.READING_MESSAGE, readings)
    )
    sql = "SELECT type_name, count(*) AS n, middle(humidity) AS m FROM enriched GROUP BY type_name"
    results = BatchTable(folder / "results", "type_name string, n bigint, m double")
    registry = AggregateRegistry(middle=EXACT_MEDIAN)
    job = publish_streaming_sql(stream_df, device_types, sql, results.append, registry)
    rows_updated, rows_remaining = count_state_rows(job, folder)
    assert_rows_equal(
        results.read(), [("a", 5001, 25.0), ("b", 20_000, 7.0), (None, 1, 3.0)]
    )
    assert rows_updated < 20 and rows_remaining == 1


def test_late_reading_counts_only_in_open_sliding_windows(folder, device_types):
    def make_reading(minutes, value, type_id=1):
        return type_id, at(minutes), value, value

    replay = deliveries(
        folder,
        schemas.READING_MESSAGE,
        [make_reading(0, 1.0), make_reading(1.5, 2.0)],
        [make_reading(0.5, 9.0), make_reading(-4.5, 99.0)],
        [make_reading(60, 0.0, type_id=9)],
    )
    results = BatchTable(folder / "results", schemas.WINDOW_SUMMARY)

    def make_job(publish):
        state_folder = folder / "state"
        return layered_windows.publish_closed_sliding_windows(
            replay.stream(), device_types, publish, state_folder
        )

    replay_with_batch_failure(replay, make_job, results.append, folder)
    expected = [(1, 1.0, 1.0), *[(3, 4.0, 2.0)] * 4, (1, 2.0, 2.0)]
    assert_rows_equal(
        results.read(),
        [(instant(at(n)), "a", *row) for n, row in enumerate(expected, -4)],
    )


def test_hourly_peaks_keep_one_state_row_per_open_hour_and_type_name(
    folder, device_types
):
    replay = deliveries(
        folder,
        schemas.READING_MESSAGE,
        [
            (1, at(0), 1.0, 10.0),
            (1, at(0), 3.0, 30.0),
            (1, at(1), 5.0, 5.0),
            (1, at(3), 0.0, 0.0),
        ],
        [(1, at(0), 99.0, 99.0), (1, at(3.5), 2.0, 2.0)],
        [(9, at(61), 0.0, 0.0)],
    )
    results = BatchTable(folder / "results", layered_windows.HOURLY_PEAKS_SCHEMA)

    def make_job(publish):
        state_folder = folder / "state"
        return layered_windows.publish_hourly_peaks(
            replay.stream(), device_types, publish, state_folder
        )

    replay_with_batch_failure(replay, make_job, results.append, folder, failing_batch=2)
    hourly_state = BatchTable(
        folder / "state" / "hours", layered_windows.HOURLY_PEAKS_SCHEMA
    )
    assert_rows_equal(
        hourly_state.read([1]), [(instant(MIDNIGHT_MS), "a", 2, 2.0, 5.0, 20.0)]
    )
    assert_rows_equal(results.read(), [(instant(MIDNIGHT_MS), "a", 3, 1.0, 5.0, 20.0)])


def test_deduplicates_readings_within_and_across_batches(folder, device_types):
    duplicates = [(1, at(0), 0.0, NAN), (1, at(0), -0.0, -NAN)]
    distinct_readings = [
        (1, at(0), 3.0, 1.0),
        (1, at(0.5), 3.0, 1.0),
        (9, at(2), 0.0, 0.0),
    ]
    replay = deliveries(
        folder, schemas.READING_MESSAGE, duplicates, duplicates + distinct_readings
    )
    results = BatchTable(folder / "results", schemas.WINDOW_SUMMARY)
    stream_df = windows.watermark_and_enrich(replay.stream(), device_types)
    replay.play(
        windows.publish_deduplicated_windows(stream_df, results.append),
        folder / "progress",
    )
    assert_rows_equal(results.read(), [(instant(MIDNIGHT_MS), "a", 3, 2.0, 1.0)])


def test_early_results_do_not_double_count_retried_batch(folder, device_types):
    replay = deliveries(
        folder,
        schemas.READING_MESSAGE,
        [
            (1, at(0), 1.0, 0.0),
            (1, at(1), 2.0, NAN),
            (1, at(2), 3.0, 6.0),
            (2, at(3), 9.0, 9.0),
        ],
        [(1, at(4), 4.0, -0.0), (1, at(5), 5.0, NAN), (1, at(-1), 99.0, 99.0)],
    )
    dashboard = Dashboard(folder / "dashboard", HOUR_MS)

    def make_job(update):
        stream_df = windows.watermark_and_enrich(replay.stream(), device_types)
        partials_df = windows.compute_streaming_partial_aggregates(stream_df, HOUR_MS)
        return runner.foreach_batch(
            partials_df,
            lambda batch_df, _, batch_id: update(batch_df, batch_id),
            "update",
        )

    # Micro-batch 1 only advances the watermark, so the second input arrives in micro-batch 2.
    replay_with_batch_failure(
        replay, make_job, dashboard.update, folder, failing_batch=2
    )
    unchanged_row = (instant(MIDNIGHT_MS), "b", 1, 9.0, 9.0, 1)
    assert_rows_equal(
        dashboard.read(before=1),
        [(instant(MIDNIGHT_MS), "a", 3, 2.0, 6.0, 3), unchanged_row],
    )
    assert_rows_equal(
        dashboard.read(), [(instant(MIDNIGHT_MS), "a", 5, 3.0, 6.0, 5), unchanged_row]
    )


def test_table_rejects_batches_from_different_checkpoint(folder):
    replay = deliveries(folder, "id bigint", [(1,)])
    table = BatchTable(folder / "table", "id bigint")
    replay.play(
        replay.stream().writeStream.foreachBatch(table.append), folder / "first"
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        runner.run_available(
            replay.stream().writeStream.foreachBatch(table.append), folder / "new"
        )


def test_late_or_retried_batch_does_not_overwrite_latest_reading(folder, device_types):
    input_batches = (
        [(1, 1, at(5), 1.0, 1.0)],
        [(2, 1, at(5), 2.0, 2.0)],
        [(3, 1, at(4), 3.0, 3.0)],
    )
    replay = deliveries(
        folder, f"reading_id bigint, {schemas.READING_MESSAGE}", *input_batches
    )
    latest_readings = KeyedTable(
        folder / "newest", intake.LATEST_READINGS_SCHEMA, ["type_id"]
    )

    def make_job(upsert):
        return intake.upsert_latest_readings(replay.stream(), device_types, upsert)

    replay_with_batch_failure(replay, make_job, latest_readings.upsert, folder)
    assert_rows_equal(latest_readings.read(), [(1, "a", 2, at(5), 2.0, 2.0, 3)])


def test_streaming_sql_computes_minute_summary(folder, device_types):
    rows = [(1, at(0), 1.0, 10.0), (1, at(0.5), 2.0, 30.0), (9, at(0), 0.0, 0.0)]
    replay = deliveries(folder, schemas.READING_MESSAGE, [*rows, (9, at(2), 0.0, 0.0)])
    replay.deliver(0)
    sql = """
        SELECT window.start, type_name, avg(temperature) AS mean, median(humidity) AS median
        FROM enriched WHERE type_name IS NOT NULL
        GROUP BY window(ts_event, '1 minute'), type_name"""
    summaries_df = views.query_views(
        windows.with_watermark(replay.stream()), device_types, sql
    )
    assert_rows_equal(
        runner.run_available_to_table(summaries_df, folder),
        [(instant(MIDNIGHT_MS), "a", 1.5, 20.0)],
    )
