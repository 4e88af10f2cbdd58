"""Test the output and idempotency of the batch jobs."""

import datetime
import shutil

import pytest

from dewpoint import schemas
from dewpoint.functions.clock import DAY_MS
from dewpoint.functions.validity import is_complete
from dewpoint.jobs import archives
from dewpoint.jobs.incremental import IncrementalSummary
from dewpoint.jobs.maintenance import maintain
from dewpoint.plans.inputs import Fleet
from dewpoint.plans.messages import maintain_reading_table
from dewpoint.sources import stored
from dewpoint.sources.channels import MessageFolder
from dewpoint.sources.keyed import KeyedTable
from dewpoint.streaming.landing import ReadingTable
from tests.comparing import assert_rows_equal, instant
from tests.samples import NAN, T0, create_df, message

NAMED_READINGS_SCHEMA = (
    "type_name string, event_time bigint, temperature double, humidity double"
)


def test_publish_is_idempotent_only_with_batch_id(spark, folder):
    sink = MessageFolder(folder.path)
    for batch_id in (7, 7, None, None):
        archives.publish(
            create_df(spark, schemas.READING_MESSAGE, [(1, 2, 3.0, None)]),
            sink,
            batch_id,
        )
    payload = '{"type_id":1,"event_time":2,"temperature":3.0,"humidity":null}'
    assert_rows_equal(sink.read(spark).select("payload"), [(payload,)] * 3)


def test_every_message_is_either_accepted_or_quarantined(spark, folder):
    # The second payload is corrupted on purpose.
    rows = [(1, 10, message(4, 5, 6.0, 7.0)), (2, 20, "{oops")]
    rejected_df = archives.split_messages(
        create_df(spark, schemas.SENSOR_MESSAGES, rows), folder / "out"
    )
    assert_rows_equal(rejected_df, [(2, instant(20), "{oops", "not_object")])
    accepted_df = spark.read.parquet((folder / "out" / "accepted").path)
    assert_rows_equal(accepted_df, [(1, instant(10), 4, 5, 6.0, 7.0)])


def test_remove_withdrawn_deletes_lowest_ids_and_stores_unmatched(
    spark, folder, both_forms
):
    duplicated = (1, None, NAN, 0.0)
    unique = (2, 5, 1.0, 1.0)
    missing = (3, 5, 1.0, 1.0)
    readings = [(key, *duplicated, 0) for key in (30, 10, 20)] + [(40, *unique, 0)]
    withdrawals = (
        [(*duplicated, 1)] * 2 + [(*unique, 1)] * 2 + [(*unique, 2), (*missing, 3)]
    )
    readings_df = create_df(spark, schemas.SENSOR_READINGS, readings)
    withdrawals_df = create_df(spark, schemas.READING_WITHDRAWALS, withdrawals)
    for _ in range(2):
        remaining_df = archives.remove_withdrawn(
            readings_df, withdrawals_df, folder / "out"
        )
        assert_rows_equal(remaining_df, [(30, *duplicated, instant(0))])
    with pytest.raises(ValueError, match="other input"):
        archives.remove_withdrawn(remaining_df, withdrawals_df, folder / "out")
    assert_rows_equal(
        spark.read.parquet((folder / "out" / "unmatched_withdrawals").path),
        [(*unique, instant(1), 1), (*unique, instant(2), 1), (*missing, instant(3), 1)],
    )


def test_rerun_accepts_same_input_and_rejects_different_input(spark, folder):
    readings = [(i, 1, i, 1.0, 1.0, 0) for i in range(3)]

    def apply_withdrawals(withdrawn_rows):
        withdrawals_df = create_df(
            spark, schemas.READING_WITHDRAWALS, [row[1:] for row in withdrawn_rows]
        )
        readings_df = create_df(spark, schemas.SENSOR_READINGS, readings)
        return archives.remove_withdrawn(readings_df, withdrawals_df, folder).select(
            "reading_id"
        )

    assert folder.exists()
    assert_rows_equal(apply_withdrawals(readings[:2]), [(2,)])
    assert_rows_equal(apply_withdrawals(readings[1::-1]), [(2,)])
    with pytest.raises(ValueError, match="other input"):
        apply_withdrawals(readings)


def test_interrupted_or_repeated_load_is_applied_exactly_once(
    spark, folder, monkeypatch
):
    table = IncrementalSummary(folder)
    first_day, skipped_day, last_day = (
        datetime.date(2026, 6, day) for day in (19, 20, 21)
    )
    initial_df = create_df(
        spark, NAMED_READINGS_SCHEMA, [("a", T0, 1.0, 10.0), ("b", T0, 5.0, 5.0)]
    )
    late_df = create_df(
        spark, NAMED_READINGS_SCHEMA, [("a", T0, 2.0, 20.0), ("a", T0, 6.0, 90.0)]
    )
    table.load(initial_df, first_day)

    def fail_upsert(*args):
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(KeyedTable, "upsert", fail_upsert)
        table.load(late_df, last_day)
    with pytest.raises(ValueError, match="must be repeated"):
        table.load(late_df, last_day + datetime.timedelta(days=1))
    for readings_df, day in (
        (late_df, last_day),
        (late_df, last_day),
        (initial_df, first_day),
    ):
        table.load(readings_df, day)
    assert_rows_equal(
        table.read(),
        [
            (instant(T0), "a", 3, 3.0, 20.0, 2, last_day),
            (instant(T0), "b", 1, 5.0, 5.0, 1, first_day),
        ],
    )
    with pytest.raises(ValueError, match="after a later one"):
        table.load(late_df, skipped_day)


def test_expiring_old_snapshots_preserves_earlier_loads(spark, folder, tmp_path):
    table = IncrementalSummary(folder)
    for year in (2027, 2028, 2029):
        table.load(
            create_df(spark, NAMED_READINGS_SCHEMA, [("a", T0, 1.0, 1.0)]),
            datetime.date(year, 1, 1),
        )
    shutil.rmtree(tmp_path / "summaries" / (folder / "summaries").children()[0])
    table.load(
        create_df(spark, NAMED_READINGS_SCHEMA, [("a", T0, 5.0, 5.0)]),
        datetime.date(2030, 1, 1),
    )
    assert_rows_equal(
        table.read().drop("last_load"), [(instant(T0), "a", 4, 2.0, 1.0, 4)]
    )


def test_maintenance_retains_unexpired_readings_exactly_once(
    spark, folder, monkeypatch
):
    source, target = (
        ReadingTable(folder / name, schemas.READING_MESSAGE) for name in "ab"
    )
    readings = [(1, day * DAY_MS, NAN, 1.0) for day in (7, 8, 8, 11)]
    for batch_id in range(3):
        source.append(create_df(spark, source.schema, readings).coalesce(1), batch_id)
    today = datetime.date(1970, 1, 11)
    original_adopt_batch = stored.adopt_batch

    def adopt_batch_then_fail(files, day, batch):
        original_adopt_batch(files, day, batch)
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(stored, "adopt_batch", adopt_batch_then_fail)
        maintain(source, target, today, retention_days=2)
    for _ in range(2):
        report_df = maintain(source, target, today, retention_days=2).drop("event_date")
        assert_rows_equal(
            report_df, [(True, 3, 0, 3, 0), (False, 6, 6, 3, 1), (False, 3, 3, 3, 1)]
        )
    assert_rows_equal(target.read().drop("event_date"), readings[1:] * 3)
    with pytest.raises(ValueError, match="other input"):
        maintain(source, target, today, retention_days=1)


@pytest.mark.parametrize("fleet", ["awkward", "empty"])
def test_maintenance_plan_row_counts_reconcile(spark, fleets, fleet):
    report = maintain_reading_table(spark, fleets[fleet]).collect()
    valid_count = Fleet(spark, fleets[fleet]).readings(is_complete()).count()
    assert sum(row.readings_before for row in report) == valid_count
    for row in report:
        expected = (0, 0) if row.expired else (row.readings_before, 1)
        assert (row.readings_after, row.files_after) == expected
