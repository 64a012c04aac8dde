"""Exact deduplication using Patricia tries, which compare full texts.

Each input partition is first pre-aggregated in a trie, so a text is shuffled about once per task, with that task's
minimum id, however many duplicates it has. Texts are then partitioned by length and content hash, and a second trie
finds the canonical id of each. Member ids are shuffled separately from their text and joined to the result on digest
and task, so no task receives a whole group, and a retried task sends the same ids to the same partition.

A trie key is a short hash prefix, which identifies a subtree, followed by the text. A trie that exceeds its memory
budget spills whole subtrees to the task's output. The second pass reads its input sorted by subtree, so all subtrees
but the current one are final.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lower,
    octet_length,
    regexp_replace,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm.radix_trie import KeyMetadata, RadixTrie
from tillflow.llm.tables import select_docs_with_id
from tillflow.storage.scratch import materialize

# Matches every run of ASCII whitespace except a single space, which is already normalised.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
SUBTREE_BYTES = 2
OUTPUT_BATCH_BYTES = 4 << 20

# Rows with `members` list the ids that share a text within one input task. All other rows represent the text itself.
ROW_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "task": pa.int64(),
        "members": pa.list_(pa.int64()),
        "text": pa.binary(),
        "group_size": pa.int64(),
        "keep_id": pa.int64(),
    }
)


def find_exact_duplicates(docs: DataFrame, trie_bytes: int = 32 << 20) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns `doc_id`, `keep_id` (the group's minimum id), `group_size`, `kept` and the `text_sha256` of the normalised
    text for each row. Null and empty texts are equal. Duplicate rows are each counted and reported, rows without a
    `doc_id` are dropped, other columns are ignored, and empty input gives empty output. A task buffers about
    `trie_bytes` of text at a time, or one text if that is longer; this setting does not affect the result.
    """
    normalised_text = regexp_replace("text", WHITESPACE_PATTERN, " ").cast("binary")
    schema = from_arrow_schema(ROW_SCHEMA)
    is_text_row = col("members").isNull()
    merged = materialize(
        select_docs_with_id(docs)
        .withColumn("text", normalised_text)
        .mapInArrow(partial(_combine_local_duplicates, trie_bytes=trie_bytes), schema)
        .repartition(octet_length("text"), "digest", when(~is_text_row, col("task")))
        .sortWithinPartitions(substring("digest", 1, SUBTREE_BYTES))
        .mapInArrow(partial(_merge_duplicate_groups, trie_bytes=trie_bytes), schema)
    )
    groups = merged.where(is_text_row).select("digest", "task", "keep_id", "group_size")
    members = merged.select("digest", "task", explode("members").alias("doc_id"))
    return members.join(
        groups.dropDuplicates(["digest", "task"]), ["digest", "task"]
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("doc_id") == col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _combine_local_duplicates(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie()
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            trie.insert(
                sha256(text).digest()[:SUBTREE_BYTES] + text, doc_id, holder=doc_id
            )
            if trie.bytes_since_spill > trie_bytes:
                yield from _to_record_batches(
                    _combined_rows(trie.spill(), partition_id)
                )
    yield from _to_record_batches(_combined_rows(trie.spill(), partition_id))


def _combined_rows(
    spilled_entries: Iterable[tuple[bytes, KeyMetadata]], partition_id: int
) -> Iterator[dict]:
    for key, metadata in spilled_entries:
        text = key[SUBTREE_BYTES:]
        join_key = {"digest": sha256(text).digest(), "task": partition_id}
        yield join_key | {
            "text": text,
            "group_size": metadata.rows,
            "keep_id": metadata.owner,
        }
        yield join_key | {"members": metadata.holders.tolist()}


def _merge_duplicate_groups(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = RadixTrie()
    for batch in batches:
        yield batch.filter(batch["members"].is_valid()).cast(ROW_SCHEMA)
        for row in batch.filter(batch["members"].is_null()).to_pylist():
            subtree_prefix = row["digest"][:SUBTREE_BYTES]
            trie.insert(
                subtree_prefix + row["text"],
                row["keep_id"],
                holder=row["task"],
                rows=row["group_size"],
            )
            if trie.bytes_since_spill > trie_bytes:
                yield from _to_record_batches(
                    _merged_rows(trie.spill(sparing=subtree_prefix))
                )
    yield from _to_record_batches(_merged_rows(trie.spill()))


def _merged_rows(
    spilled_entries: Iterable[tuple[bytes, KeyMetadata]],
) -> Iterator[dict]:
    for key, metadata in spilled_entries:
        digest = sha256(key[SUBTREE_BYTES:]).digest()
        for partition_id in metadata.holders:
            yield {
                "digest": digest,
                "task": partition_id,
                "group_size": metadata.rows,
                "keep_id": metadata.owner,
            }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row["digest"]) + len(row.get("text", b""))
        if batch_bytes > OUTPUT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, ROW_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, ROW_SCHEMA)
