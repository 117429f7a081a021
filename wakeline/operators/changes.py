"""Change data capture (CDC) for track tables: writes are described by rows with a ``change_type``.

A new key is an ``insert`` and a removed key is a ``delete``. An update produces two rows: a ``before``
image and an ``after`` image. Rows in a store's initial snapshot are ``initial``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from wakeline.operators.distribution import broadcast_if_small
from wakeline.schemas import LOAD_KEY, TRACK_COLUMNS, TRACK_KEY, TRACK_VALUES

INITIAL = "initial"
INSERT = "insert"
BEFORE = "before"
AFTER = "after"
DELETE = "delete"


def diff_tracks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the changes from ``old`` to ``new``, omitting unchanged rows."""
    values = struct(*TRACK_VALUES)
    old = old.select(*TRACK_KEY, values.alias("old"))
    new = new.select(*TRACK_KEY, values.alias("new"))
    changed = old.join(new, list(TRACK_KEY), "full").filter("NOT old <=> new")
    return (
        changed.select(*TRACK_KEY, _build_change_rows())
        .select("*", "values.*")
        .select("change_type", *TRACK_COLUMNS)
    )


def compute_batch_changes(batches: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the changes from upserting cleaned batches into ``existing`` sequentially, in ``LOAD_KEY`` order.

    Existing rows are shuffled only if they are replaced. Assumes at most one row per key in each batch.
    """
    replaced = existing.join(
        broadcast_if_small(batches.select(*TRACK_KEY)), list(TRACK_KEY), "left_semi"
    )
    values = struct(*TRACK_VALUES)
    load_order_window = Window.partitionBy(*TRACK_KEY).orderBy(*LOAD_KEY)
    changes = (
        batches.unionByName(replaced, allowMissingColumns=True)
        .withColumns({"old": lag(values).over(load_order_window), "new": values})
        .filter(isnotnull("load_id"))
        .select(*LOAD_KEY, *TRACK_KEY, _build_change_rows())
    )
    return changes.select("*", "values.*").select(
        *LOAD_KEY, "change_type", *TRACK_COLUMNS
    )


def _build_change_rows() -> Column:
    """Generate one or two ``change_type, values`` rows from the ``old`` and ``new`` structs; one may be null."""

    def build_change(change_type: str, values_column: str) -> Column:
        return struct(
            lit(change_type).alias("change_type"), col(values_column).alias("values")
        )

    return inline(
        when(isnull("old"), array(build_change(INSERT, "new")))
        .when(isnull("new"), array(build_change(DELETE, "old")))
        .otherwise(array(build_change(BEFORE, "old"), build_change(AFTER, "new")))
    )
