"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints that differ in at most d bits agree on all but d of their blocks. Every combination of that many blocks
is a join key (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007), and candidate pairs that
share a key are verified by Hamming distance. Fingerprints are deduplicated first. Oversized buckets are split
recursively in the same way, on the bits in which their members differ, so no matching pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftleft,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillflow.functions.columns import ColumnOrName
from tillflow.llm.batches import run_start_mask, chunk_by_group
from tillflow.llm.tables import select_docs_with_id
from tillflow.operators.components import connected_components
from tillflow.operators.joins import join_dimension
from tillflow.storage.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
CHUNK_ROWS = 50_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns, for each row, `doc_id`, `fingerprint` (64 bits as a signed long) and `component_id`, the smallest id in
    the component. Null texts and texts without words have fingerprint 0, which is matched like any other. Duplicate
    rows are preserved, rows without a `doc_id` are dropped, other columns are ignored, and empty input gives empty
    output.

    Each join key has `key_blocks` blocks, and a task compares at most `max_bucket_size` fingerprints pairwise.
    Neither setting affects the result.
    """
    if max_bucket_size < 2 ** (max_distance + 1):
        raise ValueError(
            "bucket_limit must be at least 2 ** (max_distance + 1), as smaller buckets may not split"
        )
    fingerprints = materialize(
        select_docs_with_id(docs).select(
            "doc_id", compute_fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    edges = (
        _build_bounded_buckets(
            distinct_fingerprints, max_distance, key_blocks, max_bucket_size
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_verified_edges, max_distance=max_distance), "a long, b long"
        )
    )
    components = join_dimension(
        distinct_fingerprints, connected_components(edges), "node"
    )
    return join_dimension(fingerprints, components, "fingerprint").select(
        "doc_id", "fingerprint", coalesce("component", "node").alias("component_id")
    )


def compute_fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the SimHash: the bits set in more than half of a text's XXH64 shingle hashes, counting duplicates.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle forms a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text or b"", shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            "int64",
        )

    return simhash(text)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.uint32)
    for start in range(0, len(hashes), CHUNK_ROWS):
        bits = np.unpackbits(hashes[start : start + CHUNK_ROWS].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def build_block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `max_distance` match under at least one."""
    n_blocks = max_distance + key_blocks
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _build_bounded_buckets(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    key_blocks: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return `bucket`, `fingerprint` and `node` rows, where every near-duplicate pair shares a size-limited bucket."""
    masks = array(
        *(
            lit(mask).cast("long")
            for mask in build_block_masks(max_distance, key_blocks)
        )
    )
    bucketed_df = _split_buckets(
        distinct_fingerprints.withColumns({"bucket": lit(0), "masks": masks})
    )
    completed_levels = []
    differing_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        bucket_stats = bucketed_df.groupBy("bucket").agg(
            count("*").alias("size"), differing_bits.alias("differing")
        )
        block_masks = _split_bits(col("differing"), max_distance + 1)
        oversized_buckets = materialize(
            bucket_stats.where(col("size") > max_bucket_size).select(
                "bucket", block_masks.alias("masks")
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, completed_levels, bucketed_df)
        completed_levels.append(
            bucketed_df.join(oversized_buckets, "bucket", "left_anti")
        )
        bucketed_df = _split_buckets(
            materialize(bucketed_df.join(oversized_buckets, "bucket"))
        )


def _split_buckets(df: DataFrame) -> DataFrame:
    """Explode each row into one sub-bucket for each of its `masks`."""
    bucket_key = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return df.withColumn("mask", explode("masks")).select(
        bucket_key.alias("bucket"), "fingerprint", "node"
    )


def _split_bits(bits: Column, n_masks: int) -> Column:
    """Distribute the set bits round-robin across `n_masks` masks."""
    all_bits = array(
        *(shiftleft(lit(1).cast("long"), bit) for bit in range(FINGERPRINT_BITS))
    )
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, index: index % n_masks == mask_index)
        return aggregate(
            mask_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return array(*map(build_mask, range(n_masks)))


def _find_verified_edges(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join each bucket, and emit only enough edges to connect the pairs within `max_distance`."""
    for chunk in chunk_by_group(batches, "bucket", CHUNK_ROWS):
        fingerprints = chunk["fingerprint"].to_numpy().view(np.uint64)
        nodes = chunk["node"].to_numpy()
        is_bucket_end = np.append(run_start_mask(chunk["bucket"].to_numpy())[1:], True)
        distinct_nodes, node_indices = np.unique(nodes, return_inverse=True)
        parents = np.arange(len(distinct_nodes))
        left, offset = np.flatnonzero(~is_bucket_end), 1
        while len(left):
            matches = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
                <= max_distance
            ]
            _union_pairs(parents, node_indices[matches], node_indices[matches + offset])
            left = left[~is_bucket_end[left + offset]]
            offset = offset + 1
        non_roots = np.flatnonzero(parents != np.arange(len(parents)))
        yield pa.record_batch(
            {
                "a": distinct_nodes[_find_roots(parents, non_roots)],
                "b": distinct_nodes[non_roots],
            }
        )


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs with vectorized union-find, making the smaller root of each pair the parent of the larger."""
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while not np.array_equal(ancestors := parents[roots], roots):
        parents[nodes] = roots = ancestors
    return roots
