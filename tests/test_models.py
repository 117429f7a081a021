"""Tests for models and approximate aggregates, covering accuracy on held-out data and data leakage."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, unix_seconds, when

from tests.awkward import AREAS
from tests.builders import (
    make_timestamp,
    collect_sorted_rows,
    make_track,
    make_tracks_df,
)
from tests.compare import assert_same_rows, run_sql
from wakeline.functions.clock import HOUR, period_start
from wakeline.functions.geo import cell_corner
from wakeline.models import behavior, forecast, position
from wakeline.models.category import build_vessel_profiles
from wakeline.models.evaluation import is_held_out
from wakeline.plans import learning
from wakeline.queries import places, places_sql
from wakeline.queries.shared_sql import GRID_CELL, STORED_TRACKS_CTE
from wakeline.schemas import AREA_SCHEMA
from wakeline.sources.inputs import create_small_df, read_table


@pytest.fixture
def tracks(spark, large_data):
    return read_table(spark, large_data, "tracks")


def test_category_model_beats_majority_baseline_without_label_leakage(
    spark, tracks, tmp_path
):
    predictions = collect_sorted_rows(
        learning.train_and_predict_categories(tracks, f"{tmp_path}/a"),
        "mmsi",
        "predicted_category",
    )
    score = learning.read_score(spark, f"{tmp_path}/a").first()
    assert score.cases >= 100 and score.model >= score.baseline + 0.15

    relabeled_df = tracks.withColumn(
        "ship_category", when(is_held_out(), "Fishing").otherwise(col("ship_category"))
    )
    retrained_predictions_df = learning.train_and_predict_categories(
        relabeled_df.repartition(3), f"{tmp_path}/b"
    )
    assert (
        collect_sorted_rows(retrained_predictions_df, "mmsi", "predicted_category")
        == predictions
    )
    saved_model_predictions_df = learning.predict_categories(
        tracks.withColumn("ship_category", lit("Other")), f"{tmp_path}/a"
    )
    assert (
        collect_sorted_rows(saved_model_predictions_df, "mmsi", "predicted_category")
        == predictions
    )


@pytest.mark.parametrize(
    ("category", "expected"), [("Other", "Cargo"), ("Tanker", "Tanker")]
)
def test_every_vessel_is_classified_with_little_or_no_training_data(
    spark, tmp_path, category, expected
):
    rows = [
        make_track(1, make_timestamp(), sog=None, category=category),
        make_track(5, make_timestamp(), category="Fishing"),
    ]
    predictions_df = learning.train_and_predict_categories(
        make_tracks_df(spark, rows), str(tmp_path)
    )
    assert (
        collect_sorted_rows(predictions_df, "predicted_category") == [(expected,)] * 2
    )


def test_known_categories_and_speed_profiles_match_reference_sql(spark, awkward_data):
    known_categories_sql = """
        WITH votes AS (
            SELECT mmsi, ship_category, count(*) AS reports FROM tracks
            WHERE ship_category IN ('Cargo', 'Fishing', 'Tanker') GROUP BY ALL)
        SELECT mmsi, first(ship_category ORDER BY reports DESC, ship_category) AS known_category,
            mmsi % 5 = 0 AS is_held_out
        FROM (SELECT DISTINCT mmsi FROM tracks) LEFT JOIN votes USING (mmsi) GROUP BY mmsi"""
    speed_profiles_sql = """
        SELECT mmsi, avg(sog) AS avg_speed, stddev_pop(sog) AS speed_stddev, avg((sog <= 0.5)::INT) AS stopped_share
        FROM tracks WHERE sog < 102.3 GROUP BY mmsi HAVING count(*) >= 10"""
    edge_case_df = read_table(spark, awkward_data, "tracks")
    assert_same_rows(
        build_vessel_profiles(edge_case_df).drop("movement"),
        run_sql(known_categories_sql, awkward_data),
    )
    assert_same_rows(
        behavior.build_speed_profiles(edge_case_df),
        run_sql(speed_profiles_sql, awkward_data),
    )


def test_position_samples_target_first_report_at_least_one_hour_later(
    spark, awkward_data
):
    reference_sql = f"""
        WITH {STORED_TRACKS_CTE}
        SELECT a.mmsi, a.report_time, min(b.report_time) AS target_time
        FROM stored a JOIN stored b ON a.mmsi = b.mmsi AND b.report_time >= a.report_time + INTERVAL 1 HOUR
        WHERE a.sog >= 1 AND a.sog < 102.3 AND a.cog >= 0 AND a.cog < 360
        GROUP BY ALL HAVING target_time <= a.report_time + INTERVAL 2 HOUR"""
    samples_df = position.build_position_samples(
        read_table(spark, awkward_data, "tracks")
    )
    assert_same_rows(
        samples_df.select("mmsi", "report_time", "target_time"),
        run_sql(reference_sql, awkward_data),
    )


def test_position_model_beats_stationary_and_dead_reckoning_baselines(
    spark, tracks, tmp_path
):
    predictions_pdf = learning.train_and_predict_positions(
        tracks, str(tmp_path)
    ).toPandas()
    assert np.isfinite(
        predictions_pdf[["predicted_latitude", "predicted_longitude"]]
    ).all(axis=None)
    score = learning.read_score(spark, str(tmp_path)).first()
    assert score.cases >= 1_000 and score.model <= 0.4 * score.baseline

    samples_df = position.build_position_samples(tracks.where(is_held_out()))
    untrained_predictions_df = position.predict(
        samples_df, position.train(samples_df.limit(0))
    )
    assert score.model < position.evaluate(untrained_predictions_df).first().model


def test_position_predictions_ignore_future_reports_of_held_out_vessels(
    spark, tracks, tmp_path
):
    is_after_cutoff = col("report_time") > make_timestamp()
    shifted_latitude = when(
        is_held_out() & is_after_cutoff, col("latitude") - 1
    ).otherwise(col("latitude"))
    predictions_df = learning.train_and_predict_positions(tracks, f"{tmp_path}/a")
    perturbed_predictions_df = learning.train_and_predict_positions(
        tracks.withColumn("latitude", shifted_latitude), f"{tmp_path}/b"
    )
    assert not predictions_df.where(
        ~is_after_cutoff & (col("target_time") > make_timestamp())
    ).isEmpty()
    assert_same_rows(
        perturbed_predictions_df.where(~is_after_cutoff),
        predictions_df.where(~is_after_cutoff),
    )


def test_next_port_model_beats_majority_baseline(spark, tracks, large_data, tmp_path):
    predictions_df = learning.train_and_predict_next_ports(
        tracks, read_table(spark, large_data, "watch_areas"), str(tmp_path)
    )
    score = learning.read_score(spark, str(tmp_path)).first()
    assert score.cases >= 200 and score.model >= score.baseline + 0.05
    assert (
        predictions_df.where("predicted_area_id != from_area_id").count() == score.cases
    )

    recent_trips_sql = f"""
        WITH {STORED_TRACKS_CTE} SELECT * EXCLUDE (arrive_time) FROM ({places_sql.PORT_TRIPS})
        WHERE depart_time > (SELECT max(report_time) - INTERVAL 30 DAY FROM stored)"""
    assert_same_rows(
        predictions_df.drop("predicted_area_id"), run_sql(recent_trips_sql, large_data)
    )


def test_untrained_next_port_model_excludes_origin_and_ignores_true_destination(
    spark, tmp_path
):
    rows = [make_track(mmsi, make_timestamp(), 26.0, 56.45) for mmsi in (1, 2)]
    rows += [
        make_track(1, make_timestamp(hours=9), 27.0, 56.45),
        make_track(2, make_timestamp(hours=9), 26.75, 56.25),
    ]
    predictions_df = learning.train_and_predict_next_ports(
        make_tracks_df(spark, rows),
        create_small_df(spark, AREAS, AREA_SCHEMA),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        predictions_df, "from_area_id", "to_area_id", "predicted_area_id"
    ) == [(1, 3, 2), (1, 9, 2)]


def test_forecast_beats_previous_week_baseline_without_test_week_leakage(
    spark, tracks, tmp_path
):
    forecast_df = learning.backtest_traffic_forecast(tracks, str(tmp_path))
    score = learning.read_score(spark, str(tmp_path)).first()
    assert score.model < score.baseline

    in_test_week = (
        unix_seconds("report_time")
        >= forecast_df.agg(unix_seconds(F.min("hour_start"))).first()[0]
    )
    cells_df = tracks.select(
        *cell_corner(2),
        period_start("report_time", HOUR).alias("hour_start"),
        "report_time",
    )
    training_cells_df = (
        cells_df.where(~in_test_week).select("lat_min", "lon_min").distinct()
    )
    expected_counts_df = (
        cells_df.where(in_test_week)
        .join(training_cells_df, training_cells_df.columns)
        .groupBy(*training_cells_df.columns, "hour_start")
        .count()
    )
    assert collect_sorted_rows(
        forecast_df.where("actual_count > 0").drop("forecast_count")
    ) == collect_sorted_rows(expected_counts_df)
    assert (
        forecast_df.where("forecast_count >= 0").count()
        == training_cells_df.count() * 168
    )

    perturbed_forecast_df = forecast.forecast_week(
        tracks.where(~in_test_week | (col("sog") > 12)), backtest=True
    )
    columns = ("lat_min", "lon_min", "hour_start", "forecast_count")
    assert_same_rows(
        perturbed_forecast_df.select(*columns), forecast_df.select(*columns)
    )


def test_forecast_covers_exactly_the_cells_in_training_data(spark):
    rows = [
        make_track(1, make_timestamp()),
        make_track(1, make_timestamp(days=20)),
        make_track(2, make_timestamp(days=20), lat=24.0),
    ]
    forecast_df = forecast.forecast_week(make_tracks_df(spark, rows), backtest=True)
    assert collect_sorted_rows(forecast_df, "lat_min", "hour_start") == [
        (20, make_timestamp(days=14, hours=hour)) for hour in range(168)
    ]


def test_forecast_captures_weekly_seasonality_despite_outlier_timestamps(spark):
    daily_rows = [
        make_track(mmsi, make_timestamp(days=day, hours=12))
        for day in range(70)
        for mmsi in range(20)
    ]
    weekly_spike_rows = [
        make_track(mmsi, make_timestamp(days=day, hours=9))
        for day in range(2, 70, 7)
        for mmsi in range(100, 150)
    ]
    tracks = make_tracks_df(
        spark,
        [
            *daily_rows,
            *weekly_spike_rows,
            make_track(1, make_timestamp(days=400)),
            make_track(1, make_timestamp(days=-20_000)),
        ],
    )
    forecast_by_hour = dict(
        collect_sorted_rows(
            forecast.forecast_week(tracks, backtest=False),
            "hour_start",
            "forecast_count",
        )
    )
    assert list(forecast_by_hour) == [
        make_timestamp(days=70, hours=hour) for hour in range(168)
    ]
    assert forecast_by_hour.pop(make_timestamp(days=72, hours=9)) == pytest.approx(
        50, rel=0.1
    )
    assert [
        forecast_by_hour.pop(make_timestamp(days=day, hours=12))
        for day in range(70, 77)
    ] == pytest.approx([20] * 7, rel=0.1)
    assert max(forecast_by_hour.values()) < 1
    as_of_forecast_df = forecast.forecast_week(
        tracks, backtest=False, as_of="2025-04-01"
    )
    assert collect_sorted_rows(as_of_forecast_df, "hour_start")[0] == (
        make_timestamp(days=25),
    )


def test_forecast_weights_are_fitted_on_every_week_of_history(spark):
    tracks = make_tracks_df(
        spark, [make_track(1, make_timestamp(days=day)) for day in range(7 * 30)]
    )
    with mock.patch.object(
        forecast, "_fit_weights", side_effect=forecast._fit_weights
    ) as mock_fit_weights:
        forecast.forecast_week(tracks, backtest=False)
    assert collect_sorted_rows(
        mock_fit_weights.call_args.args[0].select("week").distinct()
    ) == [(week,) for week in range(-29, 0)]


def test_arrival_model_beats_median_pace_baseline_without_future_leakage(
    spark, tracks, large_data, tmp_path
):
    areas_df = read_table(spark, large_data, "watch_areas")
    predictions_df = learning.train_and_predict_arrival_times(
        tracks, areas_df, f"{tmp_path}/a"
    )
    score = learning.read_score(spark, f"{tmp_path}/a").first()
    assert score.cases >= 500 and score.model <= 0.7 * score.baseline
    assert (
        predictions_df.where("predicted_hours BETWEEN 0 AND 1000").count()
        == score.cases
    )
    samples_sql = f"""
        WITH {STORED_TRACKS_CTE} SELECT mmsi, report_time, to_area_id, epoch(arrive_time - report_time) / 3600 AS actual_hours
        FROM stored JOIN ({places_sql.PORT_TRIPS}) USING (mmsi)
        WHERE depart_time > (SELECT max(report_time) FROM stored) - INTERVAL 30 DAY
            AND report_time >= depart_time AND report_time < arrive_time"""
    assert_same_rows(
        predictions_df.drop("predicted_hours"), run_sql(samples_sql, large_data)
    )

    is_after_cutoff = (
        unix_seconds("report_time")
        > predictions_df.agg(avg(unix_seconds("report_time"))).first()[0]
    )
    perturbed_tracks_df = tracks.withColumn(
        "sog", when(is_after_cutoff, 25.0).otherwise(col("sog"))
    )
    perturbed_predictions_df = learning.train_and_predict_arrival_times(
        perturbed_tracks_df, areas_df, f"{tmp_path}/b"
    )
    assert_same_rows(
        perturbed_predictions_df.where(~is_after_cutoff),
        predictions_df.where(~is_after_cutoff),
    )


def test_behavior_clusters_are_compact_and_converged(tracks):
    vessels_pdf = behavior.cluster_vessel_behavior(tracks).toPandas()
    features = vessels_pdf[list(behavior.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(vessels_pdf.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        squared_distances[np.arange(len(vessels_pdf)), vessels_pdf.cluster_id].sum()
        <= 0.45 * (scaled_features**2).to_numpy().sum()
    )
    assert (squared_distances.argmin(axis=1) == vessels_pdf.cluster_id).mean() >= 0.95


def test_clustering_groups_identical_vessels_and_excludes_those_with_few_reports(spark):
    rows = [
        make_track(mmsi, make_timestamp(second), sog=0.1)
        for mmsi, report_count in [(1, 10), (2, 30), (3, 9)]
        for second in range(report_count)
    ]
    assert collect_sorted_rows(
        behavior.cluster_vessel_behavior(make_tracks_df(spark, rows)),
        "mmsi",
        "cluster_id",
    ) == [(1, 0), (2, 0)]


def test_approx_vessel_counts_are_within_tolerance_of_exact_counts(spark, large_data):
    reference_sql = f"""
        WITH {STORED_TRACKS_CTE} SELECT lat_min, lon_min, date_range, count(*) AS report_count, count(DISTINCT mmsi) AS vessels
        FROM (SELECT mmsi, {GRID_CELL}, unnest([strftime(report_time, '%Y-%m'), 'all']) AS date_range FROM stored)
        GROUP BY ALL"""
    exact_pdf = run_sql(reference_sql, large_data).to_pandas()
    estimated_pdf = places.approx_cell_vessels(spark, large_data).toPandas()
    merged_pdf = exact_pdf.merge(estimated_pdf)
    abs_error = (merged_pdf.vessel_estimate - merged_pdf.vessels).abs()
    assert len(merged_pdf) == len(exact_pdf) == len(estimated_pdf)
    assert (abs_error <= np.maximum(0.05 * merged_pdf.vessels, 2)).all()


def test_approx_speed_quantiles_are_observed_values_within_rank_tolerance(
    spark, large_data
):
    reference_sql = f"""
        SELECT ship_category, {GRID_CELL}, count(*) AS speed_count, list(sog) AS speeds
        FROM tracks WHERE sog < 102.3 GROUP BY ALL"""
    exact_pdf = run_sql(reference_sql, large_data).to_pandas()
    estimated_pdf = places.approx_speed_quantiles(spark, large_data).toPandas()
    merged_pdf = exact_pdf.merge(estimated_pdf)
    assert len(merged_pdf) == len(exact_pdf) == len(estimated_pdf)
    for group in merged_pdf.itertuples():
        for estimate, quantile in [
            (group.p50, 0.5),
            (group.p90, 0.9),
            (group.p99, 0.99),
        ]:
            assert estimate in group.speeds
            assert (
                (group.speeds < estimate).mean() - 0.005
                <= quantile
                <= (group.speeds <= estimate).mean() + 0.005
            )
