"""A random forest classifier that predicts a vessel's category from its movement features."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    cos,
    count_if,
    get,
    hypot,
    isnotnull,
    lit,
    radians,
    sin,
    stddev_pop,
    when,
)

from wakeline.functions.categories import NAMED_CATEGORIES
from wakeline.functions.telemetry import STATIONARY_KNOTS, is_valid_reading
from wakeline.models.evaluation import compute_accuracy, is_held_out

# Below this speed a moving vessel is working or manoeuvring rather than on passage.
_PASSAGE_KNOTS = 6.0
_MISSING_VALUE = -999.0


def build_vessel_profiles(tracks: DataFrame) -> DataFrame:
    """Return one row per vessel with its most frequent named category, holdout flag and movement features."""
    counts = array(
        *(count_if(col("ship_category") == name) for name in NAMED_CATEGORIES)
    )
    top_category = when(
        array_max(counts) > 0,
        _category_name(array_position(counts, array_max(counts)) - 1),
    )
    # Floating-point sums vary slightly between runs, so round the features to keep training reproducible.
    features = (
        coalesce(F.round(feature.cast("double"), 9), lit(_MISSING_VALUE))
        for feature in _movement_features()
    )
    return tracks.groupBy("mmsi").agg(
        top_category.alias("known_category"),
        is_held_out().alias("is_held_out"),
        array(*features).alias("movement"),
    )


def train(profiles: DataFrame, seed: int = 7) -> RandomForestClassificationModel | None:
    """Fit on labelled vessels outside the holdout set. Return None if there are none."""
    examples = _filter_training_vessels(profiles)
    if examples.isEmpty():
        return None
    label = array_position(lit(list(NAMED_CATEGORIES)), col("known_category")) - 1
    label_metadata = {"ml_attr": {"type": "nominal", "vals": list(NAMED_CATEGORIES)}}
    # Bootstrap sampling depends on row position, so a fixed order makes training reproducible.
    num_partitions = profiles.sparkSession.sparkContext.defaultParallelism
    sorted_examples = examples.repartition(num_partitions, "mmsi").sortWithinPartitions(
        "mmsi"
    )
    training = sorted_examples.select(
        array_to_vector(col("movement")).alias("features"),
        label.cast("double").alias("label", metadata=label_metadata),
    )
    return RandomForestClassifier(
        numTrees=30, maxDepth=6, minInstancesPerNode=2, seed=seed
    ).fit(training)


def predict(
    profiles: DataFrame, model: RandomForestClassificationModel | None
) -> DataFrame:
    """Return each vessel with its ``predicted_category``, defaulting to the first category if ``model`` is None."""
    if model is None:
        scored = profiles.withColumn("prediction", lit(0))
    else:
        scored = model.transform(
            profiles.withColumn("features", array_to_vector(col("movement")))
        )
    return scored.select(
        "mmsi",
        "known_category",
        "is_held_out",
        _category_name(col("prediction")).alias("predicted_category"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute accuracy on the held-out vessels, against a majority-class baseline."""
    holdout = predictions.filter(col("is_held_out") & isnotnull("known_category"))
    return compute_accuracy(
        holdout,
        _filter_training_vessels(predictions),
        "known_category",
        "predicted_category",
    )


def _filter_training_vessels(vessels: DataFrame) -> DataFrame:
    return vessels.filter(~col("is_held_out") & isnotnull("known_category"))


def _category_name(index: Column) -> Column:
    return get(lit(list(NAMED_CATEGORIES)), index.cast("int"))


def _movement_features() -> list[Column]:
    speed = when(is_valid_reading("sog"), col("sog"))
    passage_speed = when(speed >= _PASSAGE_KNOTS, speed)
    moving_speed = when(speed > STATIONARY_KNOTS, speed)
    course = radians(
        when(is_valid_reading("cog") & (speed > STATIONARY_KNOTS), col("cog"))
    )
    heading = radians(when(is_valid_reading("heading"), col("heading")))
    return [
        avg(speed),
        avg(moving_speed),
        stddev_pop(moving_speed),
        avg(passage_speed),
        stddev_pop(passage_speed),
        F.max(speed),
        avg((speed <= STATIONARY_KNOTS).cast("int")),
        avg((moving_speed < _PASSAGE_KNOTS).cast("int")),
        # Course consistency (treating opposite directions as equal), then alignment of heading with course.
        hypot(avg(sin(2 * course)), avg(cos(2 * course))),
        avg(cos(course - heading)),
        hypot(stddev_pop("latitude"), stddev_pop("longitude")),
    ]
