import shlex

import pytest

from dewpoint import cli
from dewpoint.jobs.incremental import IncrementalSummary
from tests import samples
from tests.comparing import assert_rows_equal, instant
from tests.samples import T0

READINGS = [
    (1, 3, T0, 20.0, 40.0, T0),
    (2, 3, T0 + 1, 22.0, 50.0, T0),
    (3, 3, T0 + 2, None, 50.0, T0),
    (4, 9, T0 + 62_000, 0.0, 0.0, T0),
]
EXPECTED_MINUTE_AGGREGATE = ("thermostat", 2, 21.0, 45.0)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner. `@` expands to a directory with the tables, a dimension and messages."""

    def run_command(command):
        cli.main(
            [arg.replace("@", str(tmp_path)) for arg in shlex.split(command)], spark
        )

    samples.write_tables(
        tmp_path,
        sensor_readings=READINGS,
        reading_withdrawals=[READINGS[2][1:]],
        device_types=[(3, "thermostat")],
    )
    run_command("bootstrap --dimension @/types")
    run_command("publish --readings @/sensor_readings.parquet --sink @/events")
    return run_command


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_summarize_and_consume(run, stored):
    run(
        "summarize --source @/events --sink @/summaries --dimension @/types --checkpoint @/progress"
        " --watermark-delay 2 --start-position earliest --until caught-up"
    )
    run("consume --sink @/summaries --output @/out")
    assert_rows_equal(stored("out"), [("13:32", "thermostat", 21.0, 45.0)])


def test_backfill_and_quarantine(run, stored):
    run("backfill --source @/events --dimension @/device_types.parquet --target @/out")
    assert_rows_equal(
        stored("out").drop("event_date", "window_time"),
        [(instant(T0), *EXPECTED_MINUTE_AGGREGATE)],
    )
    run("quarantine --source @/events --target @/split")
    assert_rows_equal(stored("split/quarantine").select("reason"), [("missing_field",)])


def test_ingest_resumes_without_data_loss_or_duplicates(run, stored):
    ingest_cmd = "ingest --source @/events --checkpoint @/progress --until caught-up"
    publish_cmd = "publish --readings @/sensor_readings.parquet --sink @/events"
    temperatures = [20.0, 22.0, 0.0]
    run(f"{ingest_cmd} --target @/out --start-position earliest")
    run(publish_cmd)
    run(f"{ingest_cmd} --target @/out")
    assert_rows_equal(stored("out").select("temperature"), zip(temperatures * 2))

    run(
        "maintain --readings @/out --target @/merged --today 2026-06-20 --retention-days 1"
    )
    run(publish_cmd)
    run(f"{ingest_cmd} --target @/merged")
    assert_rows_equal(stored("merged").select("temperature"), zip(temperatures * 3))


def test_dashboard_shows_open_windows_and_rejects_different_checkpoint(run, stored):
    dashboard_cmd = (
        "dashboard --source @/events --dimension @/types --target @/table --window 240"
        " --watermark-delay 3600 --start-position earliest --until caught-up"
    )
    run(f"{dashboard_cmd} --checkpoint @/progress")
    run("show-dashboard --target @/table --output @/out")
    assert_rows_equal(stored("out"), [(instant(T0), *EXPECTED_MINUTE_AGGREGATE, 2)])
    with pytest.raises(ValueError, match="another checkpoint"):
        run(f"{dashboard_cmd} --checkpoint @/elsewhere")


def test_streams_resume_after_history_load_without_gap_or_overlap(run, stored):
    load_cmd = "load-history --source @/events --dimension @/types --readings @/rows --dashboard @/table"
    common_args = "--source @/events --until caught-up"
    stream_cmds = [
        f"ingest {common_args} --target @/rows --checkpoint @/landing",
        f"dashboard {common_args} --dimension @/types --target @/table --checkpoint @/hourly",
    ]
    publish_cmd = "publish --readings @/sensor_readings.parquet --sink @/events"
    for command in (load_cmd, load_cmd, *stream_cmds, publish_cmd, *stream_cmds):
        run(command)
    run("show-dashboard --target @/table --output @/out")
    assert_rows_equal(
        stored("rows").select("temperature"), [(20.0,), (22.0,), (0.0,)] * 2
    )
    assert_rows_equal(
        stored("out").drop("window_start"), [("thermostat", 4, 21.0, 45.0, 2)]
    )
    with pytest.raises(ValueError, match="other input"):
        run(load_cmd)


def test_stream_sql_uses_custom_aggregate_from_cli_option(run, spark, tmp_path):
    run(
        "stream-sql --source @/events --sink @/out --dimension @/types --checkpoint @/progress"
        " --watermark-delay 2 --start-position earliest --until caught-up"
        " --aggregate middle=dewpoint.operators.middle_means:EXACT_MEDIAN"
        " 'SELECT middle(humidity) AS humidity FROM enriched GROUP BY window_start'"
    )
    assert_rows_equal(
        spark.read.text(str(tmp_path / "out")).select("value"), [('{"humidity":45.0}',)]
    )


def test_merge_and_withdraw(run, stored, folder):
    readings_arg = "--readings @/sensor_readings.parquet"
    for day in ("2026-06-18", "2026-06-19"):
        run(f"merge {readings_arg} --dimension @/types --target @/summary --day {day}")
    summary_df = IncrementalSummary(folder / "summary").read()
    assert_rows_equal(
        summary_df.drop("last_load"), [(instant(T0), *EXPECTED_MINUTE_AGGREGATE, 1)]
    )
    run(
        f"withdraw {readings_arg} --withdrawals @/reading_withdrawals.parquet --target @/out"
    )
    assert_rows_equal(stored("out/readings").select("reading_id"), [(1,), (2,), (4,)])


@pytest.mark.parametrize(
    "line", ["", "report unknown --tables x", "summarize --source x"]
)
def test_invalid_arguments_exit_before_spark_starts(line):
    with pytest.raises(SystemExit):
        cli.main(shlex.split(line))
