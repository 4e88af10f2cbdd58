"""Test plans that have no single exact result, using brute-force bounds or holdout accuracy."""

import json
import math
import time

import numpy as np
import pandas as pd
import pytest

from dewpoint.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS
from dewpoint.models import clustering, geometric_median
from dewpoint.plans import messages, models, shared_sql, summaries, trends
from dewpoint.schemas import MEASURES, READING_FIELDS
from tests import samples
from tests.comparing import assert_rows_equal, instant, collect_rows, run_sql
from tests.samples import T0, create_df

POINTS_SCHEMA = "type_name string, temperature double, humidity double"


@pytest.fixture(params=["medium", "awkward"])
def data_dir(request, fleets):
    return fleets[request.param]


def load(data_dir, table="named", usable=shared_sql.IS_MEASURABLE) -> pd.DataFrame:
    query = f"""
        WITH {shared_sql.readings(usable)}
        SELECT * EXCLUDE (received_at), {shared_sql.RECEIVED_MS} AS received_ms,
               {shared_sql.EVENT_DATE}, {shared_sql.window_start(HOUR_MS)}
        FROM {table}"""
    return run_sql(query, data_dir).to_pandas()


def assert_near_rank(estimate, values, quantile):
    sorted_values, n = sorted(values), len(values)
    min_rank = math.floor((quantile - 0.02) * n)
    max_rank = math.ceil((quantile + 0.02) * n + 1)
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def min_mean_distance(points: np.ndarray) -> float:
    centre = np.median(points, axis=0)
    for _ in range(500):
        weights = 1 / np.maximum(np.linalg.norm(points - centre, axis=1), 1e-12)
        centre = weights @ points / weights.sum()
    return np.linalg.norm(points - centre, axis=1).mean()


def test_daily_quantiles_are_within_two_percent_rank_error(spark, data_dir):
    groups = dict(list(load(data_dir).groupby(["event_date", "type_name"]).humidity))
    for date, name, count, *estimates in collect_rows(
        trends.approx_daily_quantiles(spark, data_dir)
    ):
        values = groups.pop((date, name))
        assert count == len(values) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95), strict=True):
            assert_near_rank(estimate, values, quantile)
    assert not groups


def test_active_type_counts_are_within_five_percent(spark, data_dir):
    readings_pdf = load(data_dir, "used", shared_sql.IS_COMPLETE)
    actual = sorted(collect_rows(trends.approx_active_types(spark, data_dir)))
    seen_ids = set()
    ids_by_hour = readings_pdf.groupby(readings_pdf.received_ms // HOUR_MS).type_id
    for row, (hour, ids) in zip(actual, ids_by_hour, strict=True):
        seen_ids |= set(ids)
        assert row[:2] == (instant(hour * HOUR_MS), len(ids))
        assert row[2:] == pytest.approx((ids.nunique(), len(seen_ids)), rel=0.05, abs=3)


def test_geometric_medians_are_no_worse_than_weiszfeld_reference(spark, data_dir):
    groups = dict(list(load(data_dir).groupby("type_name")))
    for name, count, *centre, distance in collect_rows(
        models.typical_climate_point(spark, data_dir)
    ):
        points = groups.pop(name)[list(MEASURES)].to_numpy()
        assert count == len(points)
        assert distance == pytest.approx(np.linalg.norm(points - centre, axis=1).mean())
        assert distance <= min_mean_distance(points) * 1.0001 + 1e-9
    assert not groups


def test_geometric_medians_handle_degenerate_inputs(spark):
    cases = {
        "equal": [(0.1, 0.7)] * 3,
        "pair": [(0.0, 0.0), (6.0, 8.0)],
        "line": [(0.0, 5.0), (1.0, 5.0), (1000.0, 5.0)],
        "majority": [(2.0, 2.0)] * 3 + [(5.0, 6.0), (2.0, 1e6 + 2)],
    }
    points_df = create_df(
        spark,
        POINTS_SCHEMA,
        [(name, *point) for name in cases for point in cases[name]],
    )
    actual = {
        row[0]: row[2:]
        for row in collect_rows(geometric_median.geometric_medians(points_df))
    }
    assert actual.pop("equal") == (0.1, 0.7, 0.0)
    distances = {name: distance for name, (*_, distance) in actual.items()}
    assert distances == pytest.approx(
        {"pair": 5, "line": 1000 / 3, "majority": 200_001}, rel=1e-4
    )


def test_clusters_match_assigned_points_and_are_deterministic(spark, data_dir):
    points = load(data_dir, "used")[list(MEASURES)].to_numpy()
    clusters = sorted(collect_rows(models.climate_clusters(spark, data_dir)))
    centroids = [cluster[1:3] for cluster in clusters]
    assert [cluster[0] for cluster in clusters] == list(
        range(1, 9)
    ) and centroids == sorted(centroids)
    errors = ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)
    for index, (_, *centroid, count, squared_error) in enumerate(clusters):
        in_cluster = errors.argmin(axis=1) == index
        assert (count, squared_error) == (
            in_cluster.sum(),
            pytest.approx(errors[in_cluster, index].sum()),
        )
        assert np.linalg.norm(points[in_cluster].mean(axis=0) - centroid) <= 0.25
    assert errors.min(axis=1).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 5
    assert_rows_equal(models.climate_clusters(spark, data_dir), clusters)


def test_fewer_than_k_distinct_points_get_one_cluster_each(spark):
    points_df = create_df(
        spark, POINTS_SCHEMA, [("", 1.01, 2.0)] * 4 + [("", 1.02, 2.0), ("", -7e5, 3.0)]
    )
    expected = [(1, -7e5, 3.0, 1, 0.0), (2, 1.01, 2.0, 4, 0.0), (3, 1.02, 2.0, 1, 0.0)]
    assert_rows_equal(clustering.cluster_climates(points_df), expected)


def test_classifier_accuracy_is_at_least_twice_majority_baseline(spark, fleets):
    labels = load(fleets["medium"]).set_index("reading_id").type_name.sort_index()
    holdout_labels = labels[labels.index % 5 == 0]
    train_labels = labels[labels.index % 5 != 0]
    result_pdf = models.type_classifier(spark, fleets["medium"]).toArrow().to_pandas()
    assert (
        result_pdf.set_index("reading_id")
        .actual_name.sort_index()
        .equals(holdout_labels)
    )
    assert set(result_pdf.predicted_name) <= set(train_labels)
    accuracy = (result_pdf.predicted_name == result_pdf.actual_name).mean()
    assert accuracy >= 2 * (holdout_labels == train_labels.mode()[0]).mean()


def test_imputation_beats_per_type_median_baseline(spark, fleets):
    predicate = f"{shared_sql.HAS_VALID_KEYS} AND isfinite(temperature)"
    readings_pdf = load(fleets["medium"], usable=predicate).set_index("reading_id")
    has_humidity = np.isfinite(readings_pdf.humidity)
    is_train = has_humidity & (readings_pdf.index % 5 != 0)
    result_pdf = (
        models.impute_missing_humidity(spark, fleets["medium"]).toArrow().to_pandas()
    )
    result_pdf = result_pdf.set_index("reading_id").sort_index()
    assert result_pdf.held_out.equals(has_humidity[~is_train].sort_index())
    assert result_pdf.estimated_humidity.between(0, 100).all()
    holdout_pdf = readings_pdf[has_humidity & ~is_train]
    baseline = holdout_pdf.type_name.map(
        readings_pdf[is_train].groupby("type_name").humidity.median()
    ).dropna()
    mae = (
        (result_pdf.estimated_humidity - holdout_pdf.humidity)[baseline.index]
        .abs()
        .mean()
    )
    assert mae <= 0.95 * (baseline - holdout_pdf.humidity).abs().mean()


def test_forecast_beats_per_type_mean_baseline(spark, fleets):
    readings_pdf = load(fleets["medium"])
    day_start = readings_pdf.received_ms.max() // DAY_MS * DAY_MS
    train_pdf = readings_pdf[
        (readings_pdf.event_time < day_start) & (readings_pdf.received_ms < day_start)
    ]
    baseline = train_pdf.groupby("type_name").temperature.mean()
    observed = (
        readings_pdf.groupby(["window_start", "type_name"]).temperature.mean().to_dict()
    )
    hours = [instant(int(day_start) + hour * HOUR_MS) for hour in range(24)]
    result = models.temperature_forecast(spark, fleets["medium"]).toArrow()
    assert_rows_equal(
        result.drop_columns("forecast_temperature"),
        [
            (hour, name, observed.get((hour, name)))
            for hour in hours
            for name in baseline.index
        ],
    )
    result = result.to_pandas()
    assert np.isfinite(result.forecast_temperature).all()
    mae = (result.forecast_temperature - result.actual_temperature).abs().mean()
    assert (
        mae
        <= 0.95
        * (result.type_name.map(baseline) - result.actual_temperature).abs().mean()
    )


def test_models_exclude_holdout_from_training_and_handle_unseen_types(spark, tmp_path):
    readings = [
        (1, 1, T0, 20.0, 40.0, T0),
        (-5, 2, T0, 20.0, 99.0, T0),
        (10, 2, 0, -1e300, 99.0, T0),
        (11, 2, T0, 20.0, samples.NAN, T0),
        (12, 1, T0, 20.0, None, T0),
    ]
    types = [(1, "trained"), (2, "untrained")]
    data_dir = samples.write_tables(
        tmp_path, sensor_readings=readings, device_types=types
    )
    expected_predictions = [(-5, "untrained", "trained"), (10, "untrained", "trained")]
    assert_rows_equal(models.type_classifier(spark, data_dir), expected_predictions)
    imputed_df = models.impute_missing_humidity(spark, data_dir).drop("type_name")
    assert_rows_equal(
        imputed_df, [(key, key % 5 == 0, 40.0) for key in (-5, 10, 11, 12)]
    )


def test_forecast_does_not_leak_future_data(spark, tmp_path):
    next_day_ms = T0 + DAY_MS
    readings = [
        (1, 1, T0, 20.0, 40.0, T0),
        (2, 1, T0, samples.INF, 40.0, T0),
        (3, 1, T0, 90.0, 40.0, next_day_ms),
        (4, 1, next_day_ms, 30.0, 40.0, T0),
    ]
    data_dir = samples.write_tables(
        tmp_path, sensor_readings=readings, device_types=[(1, "")]
    )
    result_df = models.temperature_forecast(spark, data_dir).drop(
        "window_start", "type_name"
    )
    assert_rows_equal(result_df, [(30.0, 20.0)] + [(None, 20.0)] * 23)


def test_published_messages_round_trip_to_readings(spark, fleets):
    readings = run_sql(
        f"SELECT {', '.join(READING_FIELDS)} FROM sensor_readings", fleets["awkward"]
    )
    published = messages.publish_readings(spark, fleets["awkward"]).toArrow()
    assert_rows_equal(published.drop_columns("message"), collect_rows(readings))
    records = [json.loads(payload) for payload in published["message"].to_pylist()]
    assert {tuple(record) for record in records} == {READING_FIELDS}
    values = (
        [float(v) if isinstance(v, str) else v for v in record.values()]
        for record in records
    )
    assert_rows_equal(readings, values)


def test_time_columns_are_derived_from_event_time(spark, fleets):
    readings_pdf = load(fleets["awkward"], "used", shared_sql.IS_COMPLETE)
    started_at = instant(int(time.time() * 1000))
    result = summaries.event_time_columns(spark, fleets["awkward"]).toArrow()
    expected = []
    for reading_id, event_ms in zip(readings_pdf.reading_id, readings_pdf.event_time):
        start_ms = event_ms - event_ms % MINUTE_MS
        timestamps = map(
            instant, (event_ms, event_ms - 5000, start_ms, start_ms + MINUTE_MS)
        )
        expected.append((reading_id, *timestamps, f"{instant(start_ms):%H:%M}"))
    assert_rows_equal(result.drop_columns("processed_at"), expected)
    assert all(
        started_at <= row[-1] <= instant(time.time() * 1000)
        for row in collect_rows(result)
    )
