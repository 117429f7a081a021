"""Helpers for comparing Spark results with DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.sources.inputs import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in [*TABLE_SCHEMAS, "documents"]:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    result = _normalize_and_sort(result)
    expected = _normalize_and_sort(expected)
    assert list(zip(result.column_names, result.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    assert result.num_rows == expected.num_rows
    for name in result.column_names:
        result_col, expected_col = result[name], expected[name]
        if pa.types.is_floating(result_col.type):
            assert result_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                result_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not result_col.equals(expected_col):
            index = next(
                i for i, (a, b) in enumerate(zip(result_col, expected_col)) if a != b
            )
            raise AssertionError(
                f"{name}: {result.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def _normalize_and_sort(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = {
        field.name: (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in table.schema
    }
    sort_columns = sorted(types, key=lambda name: pa.types.is_floating(types[name]))
    return table.cast(pa.schema(types)).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
