"""Model training jobs. Each publishes model and naive baseline metrics and returns its held-out predictions."""

import json
import logging

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.files import SharedPath
from wakeline.functions.clock import DAY, add_seconds
from wakeline.models import arrival, category, forecast, next_port, position
from wakeline.models.evaluation import SCORE_SCHEMA, is_held_out
from wakeline.operators.areas import find_port_trips
from wakeline.operators.fleet import max_report_time
from wakeline.scratch import materialize
from wakeline.sources.json_records import read_records
from wakeline.sources.versions import get_published_path, publishing

log = logging.getLogger(__name__)


def read_score(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the score (``metric, cases, model, baseline``) of the latest run published at ``output_path``."""
    return read_records(
        spark, f"{get_published_path(spark, output_path)}/score.json", SCORE_SCHEMA
    )


def train_and_predict_categories(tracks: DataFrame, output_path: str) -> DataFrame:
    """Train and save the category model, and return a prediction for every vessel."""
    profiles = materialize(category.build_vessel_profiles(tracks))
    model = category.train(profiles)
    predictions = materialize(category.predict(profiles, model))
    with publishing(tracks.sparkSession, output_path) as version_dir:
        if model is not None:
            model.save(f"{version_dir}/model")
        _report_score(category.evaluate(predictions), version_dir)
    return predictions


def predict_categories(tracks: DataFrame, model_path: str) -> DataFrame:
    """Predict categories with the model saved by ``train_and_predict_categories``, without retraining."""
    saved_path = SharedPath(
        tracks.sparkSession,
        f"{get_published_path(tracks.sparkSession, model_path)}/model",
    )
    model = (
        RandomForestClassificationModel.load(str(saved_path))
        if saved_path.exists()
        else None
    )
    return category.predict(category.build_vessel_profiles(tracks), model)


def train_and_predict_positions(tracks: DataFrame, output_path: str) -> DataFrame:
    """Train and save the position model, and return its predictions for the held-out vessels."""
    samples = materialize(position.build_position_samples(tracks))
    with publishing(tracks.sparkSession, output_path) as version_dir:
        position.train(samples.filter(~is_held_out())).save(f"{version_dir}/model")
        model = position.PositionModel.load(tracks.sparkSession, f"{version_dir}/model")
        predictions = position.predict(samples.filter(is_held_out()), model)
        _report_score(position.evaluate(predictions), version_dir)
    return predictions.select(
        "mmsi",
        "report_time",
        "target_time",
        "predicted_latitude",
        "predicted_longitude",
    )


def train_and_predict_next_ports(
    tracks: DataFrame, areas: DataFrame, output_path: str, test_days: int = 30
) -> DataFrame:
    """Predict next ports for trips starting in the last ``test_days`` days, training on trips completed earlier."""
    cutoff = add_seconds(max_report_time(tracks), -test_days * DAY)
    trips = materialize(find_port_trips(tracks, areas).withColumn("cutoff", cutoff))
    trips = materialize(next_port.with_previous_port(trips))
    train_df = trips.filter(col("arrive_time") <= col("cutoff"))
    predictions = materialize(
        next_port.predict(
            trips.filter(col("depart_time") > col("cutoff")), train_df, areas
        )
    )
    with publishing(tracks.sparkSession, output_path) as version_dir:
        _report_score(next_port.evaluate(predictions, train_df), version_dir)
    return predictions.select(
        "mmsi", "depart_time", "from_area_id", "to_area_id", "predicted_area_id"
    )


def train_and_predict_arrival_times(
    tracks: DataFrame, areas: DataFrame, output_path: str, test_days: int = 30
) -> DataFrame:
    """Predict ETAs along trips starting in the last ``test_days`` days, training on trips completed earlier."""
    cutoff = add_seconds(max_report_time(tracks), -test_days * DAY)
    trips = materialize(find_port_trips(tracks, areas).withColumn("cutoff", cutoff))
    samples = materialize(arrival.build_arrival_samples(tracks, areas, trips))
    train_df = samples.filter(col("arrive_time") <= col("cutoff"))
    predictions = materialize(
        arrival.predict(samples.filter(col("depart_time") > col("cutoff")), train_df)
    )
    with publishing(tracks.sparkSession, output_path) as version_dir:
        _report_score(arrival.evaluate(predictions, train_df), version_dir)
    return predictions.select(
        "mmsi", "report_time", "to_area_id", "actual_hours", "predicted_hours"
    )


def backtest_traffic_forecast(tracks: DataFrame, output_path: str) -> DataFrame:
    """Forecast the table's last week from the preceding weeks, and return forecasts alongside actuals."""
    predictions = forecast.forecast_week(tracks, backtest=True)
    with publishing(tracks.sparkSession, output_path) as version_dir:
        _report_score(forecast.evaluate(predictions), version_dir)
    return predictions.drop("week_ago")


def _report_score(score: DataFrame, version_dir: str) -> None:
    score_json = json.dumps(score.first().asDict())
    SharedPath(score.sparkSession, f"{version_dir}/score.json").create(score_json)
    log.info("Held-out score: %s", score_json)
