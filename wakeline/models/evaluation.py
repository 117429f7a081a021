"""Shared model evaluation helpers: the holdout split and the score schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, desc, lit

HOLD_OUT_EVERY = 5
SCORE_SCHEMA = "metric STRING, cases BIGINT, model DOUBLE, baseline DOUBLE"


def is_held_out() -> Column:
    """Flag one vessel in five as held out from training. Splitting by id keeps the split stable as the table grows."""
    return col("mmsi") % HOLD_OUT_EVERY == 0


def compute_score(
    samples: DataFrame, metric: str, model_score: Column, baseline_score: Column
) -> DataFrame:
    """Return one ``SCORE_SCHEMA`` row with the aggregate metric for both the model and a naive baseline."""
    return samples.agg(
        lit(metric).alias("metric"),
        count("*").alias("cases"),
        model_score.alias("model"),
        baseline_score.alias("baseline"),
    )


def compute_accuracy(
    samples: DataFrame, training: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Compute accuracy for the model and for a baseline that always predicts the training set's majority class."""
    majority_class = (
        training.groupBy(label_col)
        .count()
        .orderBy(desc("count"), label_col)
        .limit(1)
        .select(label_col)
    )

    def accuracy(col_name: str) -> Column:
        return avg(col(label_col).eqNullSafe(col(col_name)).cast("int"))

    return compute_score(
        samples.withColumn("commonest", majority_class.scalar()),
        "accuracy",
        accuracy(prediction_col),
        accuracy("commonest"),
    )
