"""Replay an archived table in two batches for recovery testing."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx


def split_in_half(df: DataFrame, order_expr: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` at the approximate median of ``order_expr``, which must never be null.

    Rows equal to the median go to the first half.
    """
    is_first_half = (
        expr(order_expr) <= df.agg(percentile_approx(expr(order_expr), 0.5)).first()[0]
    )
    return df.filter(is_first_half), df.filter(~is_first_half)


def deliver_in_halves(df: DataFrame, order_expr: str, path: str) -> Iterator[None]:
    """Append each half from ``split_in_half`` to ``path`` as Parquet, yielding after each write."""
    for half in split_in_half(df, order_expr):
        half.write.mode("append").parquet(path)
        yield
