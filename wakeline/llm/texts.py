"""Convert Arrow text columns to NumPy byte arrays, word spans and hashes, in size-bounded slices."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, concat_ranges, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Small enough for per-byte arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 18


class Spans(NamedTuple):
    """Byte ranges in a ``TextBuffer``. The spans of text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


class TextBuffer:
    """A string or binary column as one contiguous byte buffer. Nulls are treated as empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        self.offsets = offsets - offsets[0]
        padded = np.zeros(self.offsets[-1] + 8, dtype=np.uint8)
        self.data = padded[:-8]
        self.data[:] = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
        # Overlapping view of the 8 bytes starting at each position, as a little-endian uint64.
        self.octets = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> Spans:
        return self._stretches(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )

    def lines(self) -> Spans:
        """Return the spans of non-empty lines, excluding line feeds."""
        return self._stretches(self.data != 0x0A)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes, deterministic across processes."""
        lengths = spans.ends - spans.starts
        hashes = self._limb_hashes(spans.starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        extra_limbs = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(1, extra_limbs)
        tail_hashes = self._limb_hashes(
            spans.starts[long_spans].repeat(extra_limbs) + offsets,
            lengths[long_spans].repeat(extra_limbs) - offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(extra_limbs)[:-1]
        )
        return hashes

    def code_points(self, spans: Spans) -> np.ndarray:
        """Count the Unicode code points in each span."""
        cumulative_counts = lengths_to_offsets((self.data & 0xC0) != 0x80)
        return cumulative_counts[spans.ends] - cumulative_counts[spans.starts]

    def _limb_hashes(self, starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        bytes_left = bytes_left.astype(np.uint64)
        unused_bits = np.uint64(64) - np.uint64(8) * np.minimum(
            bytes_left, np.uint64(8)
        )
        return mix64(
            mix64(self.octets[starts] << unused_bits) + bytes_left * GOLDEN_GAMMA
        )

    def _stretches(self, mask: np.ndarray) -> Spans:
        continues_run = np.zeros(len(mask) + 1, dtype=bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Spans(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )


def iter_bounded_slices(
    sizes: np.ndarray, limit: int, min_items: int = 1
) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``, exceeding it only to include ``min_items`` items."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop_at_limit = (
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        )
        stop = min(max(start + min_items, stop_at_limit), len(sizes))
        yield slice(start, stop)
        start = stop


def byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, TextBuffer]]:
    """Yield ``doc_id`` and ``text`` in slices of at most ``limit`` bytes. A longer text gets its own slice."""
    for batch in _iter_with_memory_release(batches):
        for rows in iter_bounded_slices(byte_lengths(batch["text"]), limit):
            yield batch["doc_id"][rows], TextBuffer(batch["text"][rows])


def _iter_with_memory_release(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Switch Arrow to the system allocator that NumPy uses, and release unused memory between batches.

    Worker processes are reused across tasks, and each allocator would otherwise retain its peak allocation.
    """
    pool = pa.system_memory_pool()
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pool)
    for batch in batches:
        yield batch
        pool.release_unused()
