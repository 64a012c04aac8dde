"""Exact substring deduplication of a corpus using sharded suffix arrays.

A window is a substring of the minimum match length. Its anchor (minimizer) is the smallest hash of its n-grams, so
equal windows have equal anchors. A segment is a run of consecutive windows with the same anchor. Segments are
partitioned into shards by anchor, which avoids an all-pairs comparison of shards:

1. Count the anchors. A segment whose anchor occurs once cannot contain a duplicate and is not shuffled.
2. Build each shard's suffix array and LCP array to find the duplicate windows within it.
3. Salt frequent anchors across as many shards as needed. These shards sort the 128-bit digests of their distinct
   windows, and the sorted runs are merged by binary search to find cross-shard duplicates.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    crc32,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillflow.llm import suffix_shards as tasks
from tillflow.llm.spans import split_around_spans
from tillflow.llm.tables import select_docs_with_id
from tillflow.operators.joins import join_dimension
from tillflow.storage.scratch import materialize

SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, shard_segments: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the input.

    Texts are compared as UTF-8, matches never cross documents, and all occurrences are removed, including overlapping
    ones in the same document. Returns, for each row, `doc_id`, `n_bytes`, `removed` (the maximal spans as `start` and
    exclusive `end`) and `kept` (the remaining bytes, which may begin or end inside a multibyte character).

    Null text is treated as empty. Duplicate rows match each other and are all returned. Rows without a `doc_id` are
    dropped, other columns are ignored, and empty input gives empty output. `shard_segments` is the approximate number
    of segments per suffix array and does not affect the result.
    """
    text_bytes = col("text").cast("binary")
    texts = select_docs_with_id(docs).select(
        "doc_id", crc32(text_bytes).alias("checksum"), text_bytes.alias("bytes")
    )
    segments = texts.join(
        _find_repeated_anchors(texts, length, shard_segments), "doc_id"
    ).mapInArrow(partial(tasks.cut_segments, length=length), tasks.SEGMENT_SCHEMA)
    runs = _merge_overlapping_spans(
        _find_repeated_spans(segments, length, shard_segments)
    )

    matching_runs = F.filter("runs", lambda run: run["checksum"] == col("checksum"))
    removed_spans = coalesce(
        transform(matching_runs, lambda run: run.dropFields("checksum")),
        array().cast(SPANS_TYPE),
    )
    remaining_text = array_join(
        split_around_spans(col("bytes"), col("removed.start"), col("removed.end")), ""
    )
    return (
        texts.join(runs, "doc_id", "left")
        .withColumn("removed", removed_spans)
        .select(
            "doc_id",
            F.length("bytes").cast("long").alias("n_bytes"),
            "removed",
            remaining_text.cast("binary").alias("kept"),
        )
    )


def _find_repeated_anchors(
    texts: DataFrame, length: int, shard_segments: int
) -> DataFrame:
    """Return, per document, the anchors that occur more than once in the corpus and the shard count of each."""
    extracted_anchors = texts.select("doc_id", "bytes").mapInArrow(
        partial(tasks.list_anchors, length=length), tasks.ANCHOR_SCHEMA
    )
    anchors = materialize(extracted_anchors)
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("segments"), bool_or("recurs").alias("recurs")
    )
    n_shards = ceil(col("segments") / shard_segments).alias("shards")
    repeated_anchors = anchor_counts.where(
        (col("segments") > 1) | col("recurs")
    ).select("anchor", n_shards)
    by_doc = join_dimension(anchors, repeated_anchors, "anchor", "inner").groupBy(
        "doc_id"
    )
    return by_doc.agg(collect_list(struct("anchor", "shards")).alias("recurring"))


def _find_repeated_spans(
    segments: DataFrame, length: int, shard_segments: int
) -> DataFrame:
    """Find duplicate spans within and across shards.

    Spans found within a shard pass through the merge stage, so both joins with the texts reuse one shuffle of them.
    """
    schema = from_arrow_schema(tasks.RESULT_SCHEMA)
    salted_key = xxhash64("anchor", pmod(xxhash64("doc_id", "start"), col("shards")))
    return (
        segments.repartition(salted_key)
        .withColumn("group", salted_key)
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(tasks.search_shards, length=length, shard_segments=shard_segments),
            schema,
        )
        .repartition("merge", "doc_id")
        .sortWithinPartitions("merge")
        .mapInArrow(partial(tasks.merge_shards, length=length), schema)
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into `runs` per document. Checksums distinguish texts that share an id."""
    window_spec = Window.partitionBy("doc_id", "checksum").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered_spans = (
        spans.select("doc_id", "checksum", "start", "end")
        .repartition("doc_id")
        .withColumn("opens_run", col("start") > prev_max_end)
        .withColumn("number", count_if("opens_run").over(window_spec))
    )
    by_run = numbered_spans.groupBy("doc_id", "checksum", "number")
    runs = by_run.agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end", "checksum"))).alias("runs")
    )
