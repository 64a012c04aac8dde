"""Executor-side steps of suffix array deduplication. See `suffix_dedup` for an overview of the algorithm."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tillflow.llm.batches import (
    run_start_mask,
    concat_bytes,
    concat_ranges,
    run_starts,
    split_bytes,
    chunk_by_group,
)
from tillflow.llm.suffix_array import compute_window_ids

# Small enough for the hashes of one block to fit in the CPU cache.
SCAN_BYTES = 32 << 10
OUTPUT_ROWS = 8192
MERGE_PARTITIONS_PER_SHARD = 32
# Anchor n-gram length relative to the window length. Shorter n-grams give longer segments but more chance matches.
ANCHOR_LENGTH_RATIO = 3 / 8
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

ANCHOR_SCHEMA = "doc_id long, anchor long, recurs boolean"
SEGMENT_SCHEMA = (
    "doc_id long, checksum long, start long, anchor long, shards long, bytes binary"
)
# A row holds either a duplicate span of a document, or a sorted run for one cross-shard merge.
RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "checksum", "start", "end", "merge"], pa.int64())
    | {"run": pa.binary()}
)
# One distinct window of a shard: its digest, the location of one occurrence, and whether it is a known duplicate.
RUN_ENTRY_DTYPE = np.dtype(
    [
        ("digest", "S16"),
        ("doc_id", "<i8"),
        ("checksum", "<u4"),
        ("start", "<u4"),
        ("found", "?"),
    ]
)


def list_anchors(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchor of each document segment, and whether it repeats within the segment (`recurs`)."""
    for batch in filter(len, batches):
        row_indices, _, _, anchors, recurs = _split_into_segments(batch, length)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "anchor": anchors,
                "recurs": recurs.astype(bool),
            }
        )


def cut_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the segments whose anchor is listed in the `recurring` column, along with that anchor's shard count."""
    for batch in filter(len, batches):
        recurring, texts = batch["recurring"].flatten(), batch["bytes"].to_pylist()
        repeated_anchors, first_indices = np.unique(
            recurring.field("anchor").to_numpy(), return_index=True
        )
        _, _, _, anchors, _ = segments = _split_into_segments(batch, length)
        candidates = segments[:, np.isin(anchors, repeated_anchors)]
        for row_indices, starts, window_counts, anchors, _ in np.array_split(
            candidates, 1 + candidates.shape[1] // OUTPUT_ROWS, axis=1
        ):
            byte_ranges = zip(
                row_indices.tolist(),
                starts.tolist(),
                (starts + window_counts + length - 1).tolist(),
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_indices),
                    "checksum": batch["checksum"].take(row_indices),
                    "start": starts,
                    "anchor": anchors,
                    "shards": recurring.field("shards").take(
                        first_indices[np.searchsorted(repeated_anchors, anchors)]
                    ),
                    "bytes": pa.array(
                        [
                            texts[row_index][start:end]
                            for row_index, start, end in byte_ranges
                        ],
                        pa.binary(),
                    ),
                }
            )


def _split_into_segments(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """Return each segment's row index, offset in that row, window count, anchor, and whether the anchor repeats in it.

    A segment can only contain duplicate windows if its anchor repeats, which indicates periodic text. Long texts are
    scanned in blocks aligned to their own start, so their segments do not depend on the other rows of the batch.
    """
    data, offsets = concat_bytes(batch["bytes"])
    block_counts = -(-np.diff(offsets) // SCAN_BYTES)
    block_starts = (
        np.repeat(offsets[:-1], block_counts)
        + concat_ranges(np.zeros_like(block_counts), block_counts) * SCAN_BYTES
    )
    window_start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    forced_boundaries = np.union1d(block_starts, window_start_limits)
    segments = [np.empty((5, 0), np.int64)]
    for begin, end in pairwise(
        [*block_starts[run_starts(block_starts // SCAN_BYTES)], len(data)]
    ):
        anchors, anchor_hits = _compute_anchors(data[begin : end + length - 1], length)
        boundaries = _find_segment_boundaries(
            anchors,
            forced_boundaries[slice(*np.searchsorted(forced_boundaries, [begin, end]))]
            - begin,
            end - begin,
            length,
        )
        row_indices = (
            np.searchsorted(offsets, begin + boundaries[:-1], side="right") - 1
        )
        in_bounds = begin + boundaries[:-1] < window_start_limits[row_indices]
        row_indices = row_indices[in_bounds]
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds]
        recurs = np.searchsorted(anchor_hits, stops) > np.searchsorted(
            anchor_hits, starts + 1
        )
        segments.append(
            np.stack(
                [
                    row_indices,
                    begin + starts - offsets[row_indices],
                    stops - starts,
                    anchors[starts],
                    recurs,
                ]
            )
        )
    return np.concatenate(segments, axis=1)


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of every window, and the indices of the windows that end with their anchor n-gram."""
    ngram_length = math.ceil(length * ANCHOR_LENGTH_RATIO)
    hashes = _reduce_sliding_windows(
        data.astype(np.uint64), ngram_length, _combine_hashes
    ).view(np.int64)
    anchors = _reduce_sliding_windows(hashes, length - ngram_length + 1, np.minimum)
    return anchors, np.flatnonzero(hashes[length - ngram_length :] == anchors)


def _find_segment_boundaries(
    anchors: np.ndarray, forced_boundaries: np.ndarray, size: int, max_windows: int
) -> np.ndarray:
    """Return the segment start offsets, followed by `size` as the end of the last segment."""
    is_boundary = np.zeros(size + 1, bool)
    is_boundary[: len(anchors)] = run_start_mask(anchors)
    is_boundary[forced_boundaries] = is_boundary[size] = True
    boundaries = np.flatnonzero(is_boundary)
    for oversized_index in np.flatnonzero(np.diff(boundaries) > max_windows):
        is_boundary[
            boundaries[oversized_index] : boundaries[oversized_index + 1] : max_windows
        ] = True
    return np.flatnonzero(is_boundary)


def _reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, doubling the covered width at each step."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * HASH_MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed


def search_shards(
    batches: Iterable[pa.RecordBatch], length: int, shard_segments: int
) -> Iterator[pa.RecordBatch]:
    """Build a suffix array for each shard of segments, and yield the spans of its duplicate windows.

    Segments are dictionary-encoded. For multi-shard anchors, the distinct windows are also emitted as sorted runs.
    """
    for shard in chunk_by_group(batches, "group", shard_segments):
        segments = shard["bytes"].dictionary_encode()
        data, offsets = concat_bytes(segments.dictionary)
        dictionary_indices = segments.indices.to_numpy()
        window_counts = np.diff(offsets)[dictionary_indices] - length + 1
        row_indices = np.repeat(np.arange(len(shard)), window_counts)
        positions = concat_ranges(offsets[dictionary_indices], window_counts)
        starts = concat_ranges(shard["start"].to_numpy(), window_counts)
        doc_ids = shard["doc_id"].to_numpy()
        checksums = shard["checksum"].to_numpy()

        window_ids = compute_window_ids(data, length)[positions]
        is_duplicate = np.bincount(window_ids)[window_ids] > 1
        yield _merge_windows_into_spans(
            doc_ids[row_indices[is_duplicate]],
            checksums[row_indices[is_duplicate]],
            starts[is_duplicate],
            length,
        )

        cross_shard_windows = np.flatnonzero(
            shard["shards"].to_numpy()[row_indices] > 1
        )
        distinct_windows = cross_shard_windows[
            np.unique(window_ids[cross_shard_windows], return_index=True)[1]
        ]
        shard_bytes = data.tobytes()
        entries = np.empty(len(distinct_windows), RUN_ENTRY_DTYPE)
        entries["digest"] = [
            xxh3_128_digest(shard_bytes[position : position + length])
            for position in positions[distinct_windows].tolist()
        ]
        entries["doc_id"], entries["checksum"] = (
            doc_ids[row_indices[distinct_windows]],
            checksums[row_indices[distinct_windows]],
        )
        entries["start"], entries["found"] = (
            starts[distinct_windows],
            is_duplicate[distinct_windows],
        )
        yield _build_sorted_runs(
            entries,
            *(
                shard[name].to_numpy()[row_indices[distinct_windows]]
                for name in ("anchor", "shards")
            ),
        )


def _build_sorted_runs(
    entries: np.ndarray, anchors: np.ndarray, shard_counts: np.ndarray
) -> pa.RecordBatch:
    """Partition entries by anchor and digest into sorted runs. An anchor's partition count scales with its shards."""
    merge_keys = anchors + np.ascontiguousarray(entries["digest"]).view("<i8")[::2] % (
        shard_counts * MERGE_PARTITIONS_PER_SHARD
    )
    sort_order = np.lexsort([entries["digest"], merge_keys])
    run_offsets = run_starts(merge_keys[sort_order])
    runs = split_bytes(
        entries[sort_order].view(np.uint8),
        np.append(run_offsets, len(sort_order)) * RUN_ENTRY_DTYPE.itemsize,
    )
    return _build_result_batch(
        merge=merge_keys[sort_order][run_offsets], run=runs.cast(pa.binary())
    )


def merge_shards(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge the shards' sorted runs and yield the spans of cross-shard duplicates. Existing span rows pass through.

    Runs of similar size are merged as they arrive, so a task holds only the distinct windows of one merge key.
    """
    current_key, stack, duplicates = None, [], []

    def merge_last_two() -> None:
        stack.append(_merge_sorted_runs(stack.pop(), stack.pop(), duplicates))

    def flush() -> pa.RecordBatch:
        while len(stack) > 1:
            merge_last_two()
        entries = np.concatenate([np.empty(0, RUN_ENTRY_DTYPE), *duplicates])
        entries = entries[np.lexsort([entries["start"], entries["doc_id"]])]
        stack.clear()
        duplicates.clear()
        return _merge_windows_into_spans(
            *(
                entries[name].astype(np.int64)
                for name in ("doc_id", "checksum", "start")
            ),
            length,
        )

    for batch in batches:
        yield batch.filter(batch["merge"].is_null()).cast(RESULT_SCHEMA)
        for row in batch.select(["merge", "run"]).drop_null().to_pylist():
            if row["merge"] != current_key:
                yield flush()
                current_key = row["merge"]
            stack.append(np.frombuffer(row["run"], RUN_ENTRY_DTYPE))
            while len(stack) > 1 and len(stack[-2]) <= 2 * len(stack[-1]):
                merge_last_two()
    yield flush()


def _merge_sorted_runs(
    small_run: np.ndarray, large_run: np.ndarray, duplicates: list[np.ndarray]
) -> np.ndarray:
    """Merge two sorted runs by binary search, appending newly detected duplicate windows to `duplicates`."""
    positions = np.searchsorted(large_run["digest"], small_run["digest"])
    is_match = large_run["digest"].take(positions, mode="clip") == small_run["digest"]
    matches = np.concatenate([small_run[is_match], large_run[positions[is_match]]])
    if not matches["found"].all():
        duplicates.append(matches[~matches["found"]])
    large_run = large_run.copy()
    large_run["found"][positions[is_match]] = True
    return np.insert(large_run, positions[~is_match], small_run[~is_match])


def _merge_windows_into_spans(
    doc_ids: np.ndarray, checksums: np.ndarray, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Merge consecutive windows into byte spans, returning one row per span."""
    is_span_start = (
        run_start_mask(doc_ids)
        | run_start_mask(checksums)
        | run_start_mask(starts - np.arange(len(starts)))
    )
    ends = starts[np.roll(is_span_start, -1)] + length
    return _build_result_batch(
        doc_id=doc_ids[is_span_start],
        checksum=checksums[is_span_start],
        start=starts[is_span_start],
        end=ends,
    )


def _build_result_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    arrays = [
        columns.get(field.name, pa.nulls(n_rows, field.type)) for field in RESULT_SCHEMA
    ]
    return pa.record_batch(arrays, schema=RESULT_SCHEMA)
