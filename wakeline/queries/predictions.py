"""Machine learning queries over the track table."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.models import behavior, forecast, unusual
from wakeline.plans import learning
from wakeline.scratch import create_scratch_folder
from wakeline.sources.inputs import read_table


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vessel's category from its movement."""
    return learning.train_and_predict_categories(
        _tracks(spark, data_dir), create_scratch_folder(spark)
    )


def predict_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict positions one to two hours ahead for held-out vessels that are under way."""
    return learning.train_and_predict_positions(
        _tracks(spark, data_dir), create_scratch_folder(spark)
    )


def predict_next_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual destination of each trip in the last 30 days."""
    areas = read_table(spark, data_dir, "watch_areas")
    return learning.train_and_predict_next_ports(
        _tracks(spark, data_dir), areas, create_scratch_folder(spark)
    )


def predict_arrival_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual hours to port at each report, for trips in the last 30 days."""
    areas = read_table(spark, data_dir, "watch_areas")
    return learning.train_and_predict_arrival_times(
        _tracks(spark, data_dir), areas, create_scratch_folder(spark)
    )


def forecast_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forecast of hourly report counts per cell on the last week, training on earlier weeks."""
    return learning.backtest_traffic_forecast(
        _tracks(spark, data_dir), create_scratch_folder(spark)
    )


def forecast_next_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly report counts per cell for the week after the last date with significant traffic."""
    return forecast.forecast_week(_tracks(spark, data_dir), backtest=False).drop(
        "actual_count", "week_ago"
    )


def cluster_vessel_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vessels into five clusters by movement pattern."""
    return behavior.cluster_vessel_behavior(_tracks(spark, data_dir))


def score_unusual_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all vessel-days by how anomalous their route, speed and course are."""
    return unusual.score_unusual_movement(_tracks(spark, data_dir))


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracks")
