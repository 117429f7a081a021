"""Row numbering, running aggregates and medians over groups too large for one task.

Each operator splits a group into blocks, processes the blocks in parallel, and exchanges only one summary
row per block.
"""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from wakeline.operators.distribution import broadcast_if_small
from wakeline.scratch import materialize

# Bit shifts that split a 64-bit position into a hierarchy of blocks with at most 65,536 entries each.
_BLOCK_BITS = (16, 16, 16)

MAX_COLLECTED_BLOCKS = 100_000


def preceding_rows_window(
    group: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*group)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_preceding(
    value_col: str, group: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Sum ``value_col`` over ``preceding_rows_window``. Intended for summary rows and other bounded groups."""
    return coalesce(
        F.sum(value_col).over(preceding_rows_window(group, order_by)), lit(0)
    )


def with_offsets(
    blocks: DataFrame,
    order_by: Sequence[str],
    group: Sequence[str] = (),
    collect_at_most: int = MAX_COLLECTED_BLOCKS,
) -> DataFrame:
    """Add ``offset``, the total ``count`` of the preceding blocks in each group. The result is ready to join.

    Without ``group``, up to ``collect_at_most`` blocks are summed on the driver and broadcast. Larger inputs
    are range-partitioned and summed on the executors.
    """
    if group:
        return broadcast_if_small(
            blocks.withColumn("offset", sum_preceding("count", group, order_by))
        )
    block_counts = (
        blocks.limit(collect_at_most + 1)
        .toArrow()
        .sort_by([(name, "ascending") for name in order_by])
    )
    if len(block_counts) <= collect_at_most:
        offsets = pc.subtract(
            pc.cumulative_sum(block_counts["count"]), block_counts["count"]
        )
        return broadcast(
            blocks.sparkSession.createDataFrame(
                block_counts.append_column("offset", offsets)
            )
        )
    num_partitions = min(
        collect_at_most, blocks.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = materialize(
        blocks.repartitionByRange(num_partitions, *order_by).withColumn(
            "_span", spark_partition_id()
        )
    )
    partition_offsets = with_offsets(
        partitioned.groupBy("_span").agg(F.sum("count").alias("count")), ["_span"]
    ).drop("count")
    offset = col("offset") + sum_preceding("count", ["_span"], order_by)
    return partitioned.join(partition_offsets, "_span").select(
        *blocks.columns, offset.alias("offset")
    )


def number_rows_in_read_order(
    df: DataFrame, output_col: str, block: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1, ordered by ``block`` and then by read order.

    A block must be contiguous within one partition, like a file split. Group and block columns must be non-null.
    """
    indexed = materialize(df.withColumn("_place", monotonically_increasing_id()))
    blocks = indexed.groupBy(*group, *block).agg(
        count("*").alias("count"), F.min("_place").alias("start")
    )
    id_offsets = with_offsets(blocks, block, group).select(
        *group, *block, expr("offset - start + 1").alias("_shift")
    )
    joined = indexed.join(id_offsets, [*group, *block])
    return joined.select((col("_place") + col("_shift")).alias(output_col), *df.columns)


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows from 1, using a distributed sort on ``order_by``."""
    sorted_df = df.orderBy(*group, *order_by).withColumn("_range", spark_partition_id())
    return number_rows_in_read_order(sorted_df, output_col, ["_range"], group).drop(
        "_range"
    )


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    count_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Compute exact medians of non-null columns for groups of any size, using a distributed sort.

    ``count_col`` is a key column holding each group's row count. ``tiebreak_col`` must be unique within a
    group, so that the sort can split equal values across partitions.
    """
    unpivoted = df.unpivot([*keys, tiebreak_col], list(columns), "_column", "_value")
    ranked = number_rows(
        unpivoted, "_rank", ["_value", tiebreak_col], group=[*keys, "_column"]
    )
    median_rows = ranked.filter(F.abs(2 * col("_rank") - col(count_col) - 1) <= 1)
    return median_rows.groupBy(*keys).pivot("_column", list(columns)).avg("_value")


def with_preceding_max(
    df: DataFrame,
    group: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
    bits: Sequence[int] = _BLOCK_BITS,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over the group's rows with a lower ``position_col``, or null.

    ``position_col`` must be a bigint that is unique within a group, which bounds the rows per block however
    the positions are distributed. Block maxima are propagated to later blocks recursively.
    """
    if not bits:
        return df.withColumn(
            output_col,
            F.max(value_col).over(preceding_rows_window(group, [position_col])),
        )
    block_col = f"{position_col}_block"
    with_block = df.withColumn(block_col, shiftright(position_col, bits[0]))
    block_maxima = with_block.groupBy(*group, block_col).agg(
        F.max(value_col).alias(value_col)
    )
    preceding_maxima = with_preceding_max(
        block_maxima, group, block_col, value_col, output_col, bits[1:]
    )
    seed_rows = preceding_maxima.select(
        *group, block_col, col(output_col).alias(value_col)
    )
    # Seed rows have a null position, so they sort first in their block.
    return (
        with_block.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.max(value_col).over(
                preceding_rows_window([*group, block_col], [position_col])
            ),
        )
        .filter(isnotnull(position_col))
        .drop(block_col)
    )
