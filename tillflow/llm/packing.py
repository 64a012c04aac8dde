"""Pack chunks of tokenised documents into training sequences with little padding.

Only the histogram of chunk lengths is collected to the driver, and only a packing plan of a few hundred rows is
broadcast back. Each chunk is matched to a plan row by its rank among the chunks of the same size.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    rpad,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.functions.columns import floor_divide
from tillflow.llm.packing_plan import Combination, plan_bins
from tillflow.llm.tokens import ID_TYPE
from tillflow.operators.running import with_row_numbers
from tillflow.storage.scratch import materialize

PLAN_COLUMNS = ("size", "first_rank", "last_rank", "first_sequence", "per_sequence")


def pack(
    chunks: DataFrame, max_seq_length: int, depth: int = 3, size_classes: int = 256
) -> DataFrame:
    """Assign each chunk from `tokenize_documents` a `sequence_id` and an `offset` within that sequence.

    Sequences are numbered from 0, hold at most `max_seq_length` tokens, and are filled without gaps. Chunks are never
    split. A least-squares solver chooses among combinations of up to `depth` chunks, whose lengths are rounded up into
    `size_classes` buckets. More buckets reduce padding but take longer to plan.

    Chunks of the same size are ordered by a hash of `doc_id` and `start`, so the result does not depend on
    partitioning. Duplicate rows are each placed, and empty input gives empty output. Other columns are passed through,
    except that existing `sequence_id` and `offset` columns are replaced.
    """
    bucket_width = -(-max_seq_length // size_classes)
    capacity = max_seq_length // bucket_width
    chunk_structs = chunks.drop("sequence_id", "offset").select(
        struct("*").alias("piece")
    )
    indexed_chunks = materialize(
        chunk_structs.withColumn("number", monotonically_increasing_id())
    )
    chunk_sizes = indexed_chunks.select(
        "number", "piece.doc_id", "piece.start", "piece.length"
    ).withColumns(
        {
            "size": least(
                floor_divide(col("length") + bucket_width - 1, bucket_width),
                lit(capacity),
            ),
            "draw": shiftrightunsigned(xxhash64("doc_id", "start"), 32),
        }
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in chunk_sizes.groupBy("size").count().collect():
        histogram[size] = count
    plan = chunks.sparkSession.createDataFrame(
        _plan_to_table(plan_bins(histogram, depth))
    )
    return indexed_chunks.join(_assign_placements(chunk_sizes, plan), "number").select(
        "piece.*", "sequence_id", "offset"
    )


def _plan_to_table(plan: Counter[Combination]) -> pa.Table:
    """Build one row per combination and size, with its rank range, first sequence id and chunks per sequence."""
    rows = []
    next_sequence_id = 0
    assigned = Counter()
    for combination, count in sorted(plan.items(), reverse=True):
        for size, per_sequence in Counter(combination).items():
            rows.append(
                (
                    size,
                    assigned[size] + 1,
                    assigned[size] + count * per_sequence,
                    next_sequence_id,
                    per_sequence,
                )
            )
            assigned[size] += count * per_sequence
        next_sequence_id += count
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(PLAN_COLUMNS)).T),
        names=PLAN_COLUMNS,
    )


def _assign_placements(chunk_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    sort_keys = ["draw", "doc_id", "start", "number"]
    n_partitions = int(
        chunk_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    ranked = with_row_numbers(
        chunk_sizes,
        ["size"],
        sort_keys,
        shiftright(col("draw") * n_partitions, 32),
        "rank",
    )
    matched = ranked.join(broadcast(plan), "size").where(
        expr("rank BETWEEN first_rank AND last_rank")
    )
    assigned = matched.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    window = (
        Window.partitionBy("sequence_id")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return assigned.select(
        "number",
        "sequence_id",
        (F.sum("length").over(window) - col("length")).alias("offset"),
    )


def assemble_sequences(
    packed: DataFrame, max_seq_length: int, pad_id: int
) -> DataFrame:
    """Build one training-ready row per sequence, with `sequence_id`, `tokens`, `pieces` and `ids`.

    `pieces` lists each chunk's `offset`, `length`, `doc_id` and `start` in order, for attention masks. `ids` is padded
    to `max_seq_length`, unless `tokens` is a power of two.
    """
    sorted_chunks = array_sort(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_chunks.alias("parts")
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_bytes = (
        when(bit_count("tokens") == 1, col("tokens")).otherwise(max_seq_length)
        * ID_TYPE.itemsize
    )
    return sequences.select(
        "sequence_id",
        "tokens",
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        rpad(
            token_ids,
            padded_bytes.cast("int"),
            lit(np.array(pad_id, ID_TYPE).tobytes()),
        ).alias("ids"),
    )
