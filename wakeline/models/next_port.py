"""Predict the destination port of a departing vessel.

Several predictors each produce a candidate port with a confidence, and the most confident candidate is chosen.
They use the vessel's own trips from this port, trips from this port with the same previous port, all trips from
this port, and the rate of return to the previous port. All are based on counts of historical trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    sort_array,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from wakeline.models.evaluation import compute_accuracy
from wakeline.operators.areas import filter_by_kind
from wakeline.operators.distribution import skew_join
from wakeline.operators.ordering import with_preceding_max

_CONTEXTS = {
    "own_habit": ["mmsi", "from_area_id"],
    "same_way": ["came_from", "from_area_id"],
    "same_port": ["from_area_id"],
}


def with_previous_port(trips: DataFrame) -> DataFrame:
    """Add ``came_from``, the origin port of the vessel's previous trip."""
    keyed_trips = trips.withColumns(
        {
            "second": unix_seconds("depart_time"),
            "start": struct("depart_time", "from_area_id"),
        }
    )
    with_previous = with_preceding_max(
        keyed_trips, ["mmsi"], "second", "start", "previous", bits=[16]
    )
    return with_previous.select(
        *trips.columns, col("previous.from_area_id").alias("came_from")
    )


def predict(departures: DataFrame, training: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``predicted_area_id``, which is always a port other than the origin.

    Both ``departures`` and ``training`` must have a ``came_from`` column.
    """
    candidates = departures
    for name, context_keys in _CONTEXTS.items():
        candidates = skew_join(
            candidates,
            _get_top_destinations(training, context_keys).withColumnRenamed(
                "advice", name
            ),
            context_keys,
            "left",
        )
    candidates = skew_join(
        candidates, _compute_return_rates(training), ["from_area_id"], "left"
    )
    previous_port = col("came_from")
    return_candidate = when(
        previous_port != col("from_area_id"),
        _candidate_struct(zeroifnull("rate"), previous_port),
    )

    best_port = greatest(*_CONTEXTS, return_candidate)["port"]
    fallback_port = get(array_remove("popular", col("from_area_id")), 0)
    return candidates.withColumn(
        "popular", _get_top_two_ports(training, areas).scalar()
    ).select(
        *departures.columns,
        coalesce(best_port, fallback_port).alias("predicted_area_id")
    )


def evaluate(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of a baseline that always predicts the most frequent destination."""
    return compute_accuracy(predictions, training, "to_area_id", "predicted_area_id")


def _candidate_struct(confidence: Column, port: Column) -> Column:
    return struct(confidence.alias("confidence"), port.alias("port"))


def _get_top_destinations(training: DataFrame, context_keys: list[str]) -> DataFrame:
    """Return the most frequent destination and its confidence for each context.

    Contexts that span vessels count distinct vessels rather than trips, so a shuttle service cannot dominate.
    """
    votes = count("*") if "mmsi" in context_keys else count_distinct("mmsi")
    vote_counts = training.groupBy(*context_keys, "to_area_id").agg(
        votes.alias("votes")
    )
    top = F.max(struct("votes", "to_area_id"))
    return vote_counts.groupBy(*context_keys).agg(
        _candidate_struct(top["votes"] / (F.sum("votes") + 1), top["to_area_id"]).alias(
            "advice"
        )
    )


def _compute_return_rates(training: DataFrame) -> DataFrame:
    """Compute the rate of return to the previous port for each origin port, averaged over vessels."""
    return_rate = count_if(col("to_area_id") == col("came_from")) / (count("*") + 1)
    vessel_rates = (
        training.dropna(subset=["came_from"])
        .groupBy("from_area_id", "mmsi")
        .agg(return_rate.alias("rate"))
    )
    return vessel_rates.groupBy("from_area_id").agg(
        F.round(avg("rate"), 9).alias("rate")
    )


def _get_top_two_ports(training: DataFrame, areas: DataFrame) -> DataFrame:
    """Return the two ports with the most arrivals. Two are enough for one to differ from any origin."""
    arrival_counts = training.groupBy(col("to_area_id").alias("area_id")).count()
    ports = filter_by_kind(areas, "port").join(arrival_counts, "area_id", "left")
    top_ports = (
        ports.select((-zeroifnull("count")).alias("order"), "area_id")
        .orderBy("order", "area_id")
        .limit(2)
    )
    return top_ports.agg(sort_array(collect_list(struct("*")))["area_id"])
