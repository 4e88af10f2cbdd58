"""Boundary-case tests for reports, using small inputs and hand-calculated expected results."""

import datetime
import math

import pytest

from dewpoint.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from dewpoint.plans import lateness, models, monitoring, quality, summaries, trends
from tests import samples
from tests.comparing import assert_rows_equal, instant
from tests.samples import MIDNIGHT_MS

TODAY = instant(MIDNIGHT_MS).date()
YESTERDAY = TODAY - datetime.timedelta(days=1)


def at(minutes):
    return MIDNIGHT_MS + round(minutes * MINUTE_MS)


def reading(
    event_time, temperature=20.0, humidity=50.0, type_id=1, received=MIDNIGHT_MS
):
    return type_id, event_time, float(temperature), float(humidity), received


@pytest.fixture
def report(spark, tmp_path_factory):
    """Return a function that runs a plan on readings, assigning sequential IDs from 0."""

    def run_plan(plan, readings):
        tables = samples.write_tables(
            tmp_path_factory.mktemp("tables"),
            sensor_readings=[
                (reading_id, *fields) for reading_id, fields in enumerate(readings)
            ],
            device_types=[(1, "a"), (2, "b"), (3, "c"), (4, "d")],
        )
        return plan(spark, tables)

    return run_plan


# Reading 1 advances the watermark to 1 ms before the end of minute 0; reading 3 to its exact end.
WATERMARK_BOUNDARY_READINGS = [
    reading(at(0), 10, 10),
    reading(at(1) + 4999),
    reading(at(0.5), 20, 30),
    reading(at(1) + 5000),
    reading(at(1) - 1, 60, 90),
]


def test_reading_is_late_once_watermark_reaches_window_end(report):
    late_df = report(lateness.late_reading_audit, WATERMARK_BOUNDARY_READINGS)
    assert_rows_equal(late_df, [(4, 1, at(1) - 1, at(1), 0)])
    corrections_df = report(lateness.late_data_corrections, WATERMARK_BOUNDARY_READINGS)
    assert_rows_equal(
        corrections_df, [(instant(at(0)), "a", 2, 1, 15.0, 20.0, 30.0, 30.0)]
    )


def test_watermark_sweep_counts_dropped_readings_per_delay(report):
    sweep_df = report(lateness.watermark_delay_sweep, WATERMARK_BOUNDARY_READINGS)
    expected = [(0, 2, 0.4, 1), (5, 1, 0.2, 1), (15, 0, 0.0, 0)]
    assert_rows_equal(sweep_df.filter("delay_seconds < 60"), expected)


def test_early_window_close_is_attributed_to_reading_that_advanced_watermark(report):
    latency_df = report(
        lateness.window_close_latency, WATERMARK_BOUNDARY_READINGS
    ).drop("closed_at")
    assert_rows_equal(
        latency_df, [(instant(at(0)), 3, -60_000), (instant(at(1)), None, None)]
    )
    jumps_df = report(lateness.watermark_jump_culprits, WATERMARK_BOUNDARY_READINGS)
    assert_rows_equal(jumps_df, [(1, 1, 64_999, 0), (3, 1, 65_000, 1)])


def test_lag_percentiles_are_not_interpolated(report):
    readings = [reading(MIDNIGHT_MS - lag) for lag in (-7, 5000, 5001, 9000)]
    profile_df = report(lateness.arrival_lag_profile, readings)
    assert_rows_equal(profile_df, [(TODAY, 1, 4, -7, 5000, 9000, 9000, 2)])


def test_clock_fault_report_classifies_each_fault_type(report):
    event_times = [
        *(MIDNIGHT_MS - 15 * MINUTE_MS, MIDNIGHT_MS + 5000),
        *(
            MIDNIGHT_MS - 25 * MINUTE_MS,
            MIDNIGHT_MS - DAY_MS,
            MIDNIGHT_MS - 29 * DAY_MS,
        ),
        *(
            MIDNIGHT_MS + 5001,
            0,
            MIDNIGHT_MS // 1000,
            MIDNIGHT_MS * 1000,
            MIDNIGHT_MS * 10**6,
        ),
    ]
    missing_type_readings = [reading(0, type_id=None), reading(at(60), type_id=-1)]
    faults_df = report(
        quality.clock_fault_report, [*map(reading, event_times), *missing_type_readings]
    )
    single_reading_faults = ["ahead", "reset", "seconds", "microseconds", "nanoseconds"]
    expected = [(1, "behind", 3), *((1, fault, 1) for fault in single_reading_faults)]
    assert_rows_equal(faults_df.select("type_id", "fault", "readings"), expected)
    lags_df = faults_df.filter("fault = 'behind'").select("least_lag", "greatest_lag")
    assert_rows_equal(lags_df, [(25 * 60.0, 29 * 86_400.0)])


def test_forward_fills_only_gaps_up_to_fifteen_minutes(report):
    readings = [
        reading(at(-1), 1, 10),
        reading(at(-1), 3, 30),
        reading(at(15)),
        reading(at(32)),
    ]
    filled_rows = [(instant(at(age - 1)), "a", age, 2.0, 20.0) for age in range(16)]
    observed_rows = [(instant(at(minute)), "a", 0, 20.0, 50.0) for minute in (15, 32)]
    assert_rows_equal(
        report(trends.filled_minute_series, readings), filled_rows + observed_rows
    )


def test_smoothing_applies_ten_minute_half_life_across_midnight(report):
    readings = [reading(at(-10), 0), reading(at(0), 8), reading(at(20), 20)]
    smoothed_df = report(trends.smoothed_temperature, readings).select("smoothed")
    assert_rows_equal(smoothed_df, [(0.0,), (4.0,), (16.0,)])


def test_humidity_ranking_breaks_ties_by_earliest_minute(report):
    readings = [
        reading(at(minute), 0, value) for minute, value in enumerate([70, 90, 70, 70])
    ]
    ranks_df = report(trends.most_humid_minutes, readings).select(
        "place", "window_start"
    )
    assert_rows_equal(
        ranks_df, [(1, instant(at(1))), (2, instant(at(0))), (3, instant(at(2)))]
    )


def test_humid_episode_spans_midnight_but_ends_at_gap_or_threshold(report):
    humidity_by_minute = {-2: 81, -1: 95, 0: 81, 1: 80, 2: 90, 3: 90, 5: 90}
    readings = [
        reading(at(minute), 0, humidity)
        for minute, humidity in humidity_by_minute.items()
    ]
    episodes_df = report(trends.humid_episodes, readings)
    assert_rows_equal(episodes_df, [("a", instant(at(-2)), instant(at(1)), 3, 3, 95.0)])


def test_level_shift_requires_three_hours_on_each_side(report):
    readings = [reading(at(60 * hour), 30 if hour < 2 else 0) for hour in range(12)]
    shifts_df = report(trends.temperature_level_shift, readings)
    assert_rows_equal(
        shifts_df, [("a", 12, instant(MIDNIGHT_MS + 3 * HOUR_MS), 20.0, 0.0)]
    )


def test_correlation_requires_twelve_shared_hours_and_nonzero_variance(report):
    series_by_type = {1: [0, 1, 2] * 4, 2: [0, 2, 1] * 4, 3: [5] * 12, 4: range(11)}
    readings = [
        reading(at(60 * hour), value, type_id=type_id)
        for type_id, values in series_by_type.items()
        for hour, value in enumerate(values)
    ]
    expected = [("a", "b", 12, 0.5), ("a", "c", 12, None), ("b", "c", 12, None)]
    assert_rows_equal(report(trends.type_pair_correlation, readings), expected)


def test_trailing_hour_includes_fifty_nine_preceding_minutes(report):
    readings = [reading(at(-30), 1, 10), reading(at(29), 3, 20), reading(at(30), 7, 60)]
    expected = [(-30, 1, 1.0, 10.0), (29, 2, 2.0, 15.0), (30, 2, 5.0, 40.0)]
    assert_rows_equal(
        report(summaries.trailing_hour_summary, readings),
        [(instant(at(minute)), "a", *values) for minute, *values in expected],
    )


def test_time_weighting_caps_duration_at_ten_minutes_and_spans_midnight(report):
    readings = [reading(at(-4), 99), reading(at(-4), 10), reading(at(30), 26)]
    expected = [(YESTERDAY, 1, 4 * MINUTE_MS, 10.0), (TODAY, 1, 16 * MINUTE_MS, 20.0)]
    assert_rows_equal(report(trends.time_weighted_temperature, readings), expected)


def test_dew_points_match_reference_values(report):
    readings = [
        reading(at(0), 20, 50),
        reading(at(60), 15, 100),
        reading(at(60), 61, 50),
    ]
    hourly_df = report(trends.condensation_risk, readings)
    rounded_df = hourly_df.selectExpr(
        "out_of_range", "at_risk", "round(avg_dew_point, 1)"
    )
    assert_rows_equal(rounded_df, [(0, 0, 9.3), (1, 1, 15.0)])


def test_humidity_regression_fits_three_points(report):
    readings = [reading(at(0), x, y) for x, y in [(0, 0), (1, 2), (2, 1)]]
    assert_rows_equal(
        report(models.humidity_regression, readings), [("a", 3, 0.5, 0.5, 0.25)]
    )


# Temperature and humidity have zero means, variances of 1 and 4, and zero covariance.
CORNER_READINGS = [
    reading(at(0), x, y, received=MIDNIGHT_MS - 1) for x in (-1, 1) for y in (-2, 2)
] * 8


def test_anomaly_score_is_normalized_by_standard_deviation(report):
    stream_readings = [reading(at(0), 3, 4), reading(at(0), 3, 6)]
    assert_rows_equal(
        report(monitoring.stream_anomaly_scores, CORNER_READINGS + stream_readings),
        [(33, "a", 18.0)],
    )


def test_type_suggestion_is_scored_by_log_density(report):
    unlisted_readings = [reading(at(0), 1, 0, type_id=8)] * 20 + [
        reading(at(0), type_id=9)
    ] * 19
    suggestions_df = report(
        models.unlisted_type_suggestions, CORNER_READINGS + unlisted_readings
    )
    assert_rows_equal(suggestions_df, [(8, 20, "a", -math.log(4 * math.pi) - 0.5)])
