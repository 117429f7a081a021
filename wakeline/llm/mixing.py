"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the word budget in proportion to its weight. Sources that would exceed
``max_epochs`` are capped, and the excess is redistributed by weight until no source is over its cap. Each
document is then repeated once per full epoch, and a seeded sample covers the remaining partial epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.llm.corpus import checkpointed
from wakeline.llm.texts import WORD_PATTERN
from wakeline.operators.distribution import broadcast_if_small, skew_join
from wakeline.operators.ordering import number_rows, sum_preceding
from wakeline.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings. The budget is ``budget_ratio`` times the corpus word count.

    ``weights`` maps sources to weights, and unlisted sources get 0. If it is a sequence, the weights are
    assigned round-robin to the sources in code point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    max_epochs: float = 3.0
    budget_ratio: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.max_epochs, self.budget_ratio) < 0:
            raise ValueError(
                "A recipe needs weights, and no weight, epoch limit or budget may be negative"
            )


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, repeats, source`` per row. Sizes are in words.

    A source's ``taken`` total is within half a document of its ``target``. If the budget exceeds the
    combined caps, every weighted source stops at its cap. Null is treated as a regular source, and a null
    text has size 0. Rows with a null id are included, and duplicate rows are sampled together. Extra columns
    are ignored, and empty input gives an empty result. The result does not depend on partitioning.
    """
    sized = _compute_doc_sizes(docs)
    planned = _with_quotas(sized, _compute_quotas(sized, recipe))
    sampled_words = col("size") * col("repeats")
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "repeats",
        "key.source",
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Repeat each row, with all its columns, the number of times given by ``plan_mix``."""
    rows = docs.select(struct("*").alias("row"), *_key_and_identity())
    planned = _with_quotas(rows, _compute_quotas(_compute_doc_sizes(docs), recipe))
    return planned.select(
        "row", explode(array_repeat(lit(0), col("repeats").cast("int")))
    ).select("row.*")


def _key_and_identity() -> list[Column]:
    """Return the source join key, wrapped in a struct to be null-safe, and the row hash used for sampling."""
    return [
        struct(col("source").alias("source")).alias("key"),
        xxhash64("doc_id", "text").alias("identity"),
    ]


def _sampling_hash() -> Column:
    return xxhash64("seed", "identity")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return materialize(
        docs.select("doc_id", word_count.alias("size"), *_key_and_identity())
    )


def _with_quotas(df: DataFrame, quotas: DataFrame) -> DataFrame:
    extra_repeat = when(_sampling_hash() <= col("last_draw"), 1).otherwise(0)
    return skew_join(df, broadcast_if_small(quotas), ["key"]).withColumn(
        "repeats", col("epochs") + extra_repeat
    )


@checkpointed
def _compute_quotas(sized: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's size, ``target``, full ``epochs`` and partial-epoch hash cutoff (``last_draw``)."""
    sources = materialize(
        _with_weights(
            sized.groupBy("key").agg(F.sum("size").alias("source_size")), recipe.weights
        )
    )
    target = least(
        col("weight") * _solve_words_per_weight(sources, recipe),
        col("source_size") * recipe.max_epochs,
    )
    quotas = sources.select(
        "key", "source_size", target.alias("target"), lit(recipe.seed).alias("seed")
    )
    quotas = quotas.withColumn(
        "epochs", floor(zeroifnull(try_divide("target", "source_size")))
    )

    shortfall = col("target") - col("epochs") * col("source_size")
    candidates = skew_join(
        sized, broadcast_if_small(quotas.filter(shortfall > 0)), ["key"]
    )
    candidates = candidates.groupBy(
        "key", shortfall.alias("shortfall"), _sampling_hash().alias("draw")
    ).agg(F.sum("size").alias("size"))
    sampled = _with_cumulative_words(candidates).filter(
        "words_before + size / 2 < shortfall"
    )
    return quotas.join(
        sampled.groupBy("key").agg(F.max("draw").alias("last_draw")), "key", "left"
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        by_name = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        lookup = map_from_arrays(lit(list(by_name)), lit(list(by_name.values()))).cast(
            "map<string, double>"
        )
        weight = when(isnull("key.source"), float(weights.get(None, 0))).otherwise(
            lookup[col("key.source")]
        )
        return sources.withColumn("weight", zeroifnull(weight))
    ranked = number_rows(sources, "rank", [asc_nulls_last("key.source")])
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", get(lit([float(weight) for weight in weights]), weight_index)
    ).drop("rank")


def _solve_words_per_weight(sources: DataFrame, recipe: MixConfig) -> float:
    """Return the words allocated per unit of weight to uncapped sources. Each pass reads one row per source."""
    cap = col("source_size") * float(recipe.max_epochs)
    level = 0.0
    while True:
        is_capped = col("weight") * level > cap
        remaining_budget = F.sum("source_size") * recipe.budget_ratio - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level


def _with_cumulative_words(candidates: DataFrame) -> DataFrame:
    """Add a running word count per source in sampling hash order. Large sources span many range partitions."""
    partitioned = materialize(
        candidates.orderBy("key", "draw").withColumn("range", spark_partition_id())
    )
    totals = partitioned.groupBy("key", "range").agg(F.sum("size").alias("size"))
    partition_offsets = totals.select(
        "key", "range", sum_preceding("size", ["key"], ["range"]).alias("carried")
    )
    words_before = col("carried") + sum_preceding("size", ["key", "range"], ["draw"])
    return partitioned.join(partition_offsets, ["key", "range"]).withColumn(
        "words_before", words_before
    )
