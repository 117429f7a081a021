"""Helpers for the few steps that run Python inside Spark tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def runs_in_tasks(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function


@runs_in_tasks
def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rechunk batches sorted by ``keys`` so that no group is split. Yield each table with its group start offsets.

    Unlike ``applyInArrow``, this handles many small groups per call. Each group must be bounded in size.
    """
    pending = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        table = pa.Table.from_batches([batch])
        table = table if pending is None else pa.concat_tables([pending, table])
        group_starts = _find_group_start_indices(table, keys)
        if len(group_starts) > 1:
            yield table.slice(0, group_starts[-1]), group_starts[:-1]
        pending = table.slice(group_starts[-1])
    if pending is not None:
        yield pending, np.zeros(1, dtype=np.int64)


def _find_group_start_indices(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    is_start = np.zeros(table.num_rows, dtype=bool)
    is_start[0] = True
    for key in keys:
        values = table[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_start)
