"""NumPy helpers for processing a task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def concat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split bytes into an Arrow binary array without copying them. The inverse of `concat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `chunk_bytes` bytes in `column`."""
    for batch in filter(len, batches):
        _, offsets = concat_bytes(batch[column])
        for start, end in pairwise(
            [*run_starts(offsets[:-1] // chunk_bytes), len(batch)]
        ):
            yield batch[start:end]


def chunk_by_group(
    batches: Iterable[pa.RecordBatch], key: str, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split rows sorted by `key` into chunks of about `chunk_rows` rows, without splitting a group.

    The caller must ensure that group sizes are bounded. Chunk boundaries do not depend on input batching, so they
    are deterministic across task retries.
    """
    pending, rows_emitted = None, 0
    for batch in filter(len, batches):
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = run_starts(pending[key].to_numpy())
        boundaries = group_starts[
            run_starts((rows_emitted + group_starts) // chunk_rows)
        ]
        yield from (pending[start:end] for start, end in pairwise(boundaries))
        pending, rows_emitted = pending[boundaries[-1] :], rows_emitted + boundaries[-1]
    if pending is not None:
        yield pending


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the start of each run of equal values."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(run_start_mask(values))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def uint64_prefixes(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian uint64, preserving sort order. The end is zero-padded."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


class CharacterTable:
    """A vectorised character-to-integer lookup table that calls `map_char` once per distinct character seen."""

    UNSEEN = 0xFFFFFFFF

    def __init__(self, map_char: Callable[[str], int]):
        self._rule = map_char
        self._values = np.full(0x110000, self.UNSEEN, np.uint32)

    def __call__(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        values = self._values.take(code_points)
        if values.max(initial=0) < self.UNSEEN:
            return values
        for code_point in np.unique(code_points[values == self.UNSEEN]).tolist():
            self._values[code_point] = self._rule(chr(code_point))
        return self._values.take(code_points)


def decoded(texts: pa.Array | pa.ChunkedArray) -> Iterator[str]:
    """Decode each text as UTF-8. Nulls become empty strings, and invalid bytes become replacement characters."""
    return (
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
