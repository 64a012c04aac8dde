"""Detect benchmark contamination in training documents by winnowing, using only built-in Spark functions.

Both sides hash their word k-grams and keep the minimum hash in each window of words (Schleimer, Wilkerson and Aiken,
"Winnowing: local algorithms for document fingerprinting", 2003). A window shared by two texts yields the same
fingerprint at the same offset, so a join on fingerprints has no false negatives. Each hit is then extended word by
word in both directions to find the actual match length and discard hash collisions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillflow.functions.columns import is_not_true
from tillflow.llm.spans import ascii_lower
from tillflow.llm.tables import text_or_empty
from tillflow.storage.scratch import materialize

# Digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]+"
BROADCAST_BYTES = 64 << 20
# Maximum memory overhead in bytes per number or word in a row, excluding the word's own bytes.
VALUE_OVERHEAD = 16


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Find every occurrence of `window` consecutive words of a benchmark item, or of the whole item if shorter.

    `benchmark_df` has `item_id` and `text`. Returns one row per `doc_id` with `n_words`, `hit_words` (the sorted,
    zero-based positions of matched words) and `item_ids` (sorted). The k-gram size `gram` only affects performance.

    Null texts have no words, and items without words match nothing. Items with a null id count towards `hit_words`
    but not `item_ids`. Duplicate rows count once on either side; rows that share a `doc_id`, including null, are
    merged and report the maximum `n_words`. Other columns are ignored, and an empty `docs_df` produces empty output.
    """
    items = benchmark_df.select("item_id", _words().alias("words")).where(
        size("words") > 0
    )
    items = items.withColumn("needed", least(size("words"), lit(window)))
    # Short items need narrower windows. Round their width down to a power of two to limit the number of passes.
    width = when(col("needed") == window, window).otherwise(
        F.pow(2, floor(log2(col("needed") + 0.5)))
    )
    items = items.withColumn("width", width.cast("int"))
    widths = sorted(
        {window, *(row.width for row in items.select("width").distinct().collect())}
    )

    words_df = docs_df.select("doc_id", _words().alias("words"))
    match_dfs = [
        _find_matches(
            words_df,
            items.where(col("width") == width),
            width,
            min(gram, width),
            window,
        )
        for width in widths
    ]
    hit_positions = transform(
        collect_set("span"), lambda span: sequence(span["first"], span["last"])
    )
    return (
        reduce(DataFrame.unionByName, match_dfs)
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            sort_array(array_distinct(flatten(hit_positions))).alias("hit_words"),
            sort_array(
                collect_set(when(col("span").isNotNull(), col("item_id")))
            ).alias("item_ids"),
        )
    )


def _words() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)


def winnow(df: DataFrame, width: int, gram: int) -> DataFrame:
    """Return one row per `fingerprint` of the `words` column, with the `position` of its k-gram's first word.

    Each window of `width` words selects its minimum k-gram hash, taking the rightmost on ties. `is_first` marks a
    text's first row; a text shorter than one window produces only that row, with a null fingerprint.
    """
    num_grams = width - gram + 1

    def hash_at(offset: int) -> Column:
        return get("hashes", col("window_start") + offset)

    selected_offset = coalesce(
        *(when(hash_at(i) == col("least"), i) for i in reversed(range(num_grams)))
    )
    is_first = col("window_start") == 0
    is_new_fingerprint = (
        is_first
        | (hash_at(-1) < col("least"))
        | (hash_at(num_grams - 1) == col("least"))
    )
    return (
        _with_gram_hashes(df, gram)
        .withColumn(
            "window_start",
            explode(sequence(lit(0), greatest(size("words") - width, lit(0)))),
        )
        .withColumn(
            "least",
            least(*map(hash_at, range(num_grams))) if num_grams > 1 else hash_at(0),
        )
        .where(is_new_fingerprint)
        .select(
            *df.columns,
            is_first.alias("is_first"),
            when(size("words") >= width, col("least")).alias("fingerprint"),
            (col("window_start") + selected_offset).alias("position"),
        )
    )


def _with_gram_hashes(df: DataFrame, gram: int) -> DataFrame:
    """Add the `hashes` of the k-grams starting at each word. Words are hashed once, then combined by prefix doubling."""
    df = df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
    prefix_length = 1
    while prefix_length < gram:
        shift = min(prefix_length, gram - prefix_length)
        shifted_hashes = F.slice("hashes", shift + 1, size("hashes"))
        df = df.withColumn(
            "hashes",
            zip_with(
                "hashes", shifted_hashes, lambda left, right: xxhash64(left, right)
            ),
        )
        prefix_length += shift
    return df


def _find_matches(
    docs_df: DataFrame, items: DataFrame, width: int, gram: int, window: int
) -> DataFrame:
    """Extend each hit to a `span` of words. Returns at least one row per document to avoid a second scan."""
    radius = min(window, 2 * width - 1) - gram
    left_size = least(col("position"), lit(radius))
    context = F.slice(
        "words", col("position") - left_size + 1, left_size + gram + radius
    )
    index_df = winnow(items, width, gram).select(
        "fingerprint",
        "item_id",
        "needed",
        left_size.alias("item_lead"),
        context.alias("item_context"),
    )
    probe_df = winnow(docs_df, width, gram).withColumns(
        {"n_words": size("words"), "lead": left_size, "context": context}
    )

    def is_mismatch(offset: Column) -> Column:
        return is_not_true(
            get("context", col("lead") + offset)
            == get("item_context", col("item_lead") + offset)
        )

    def count_matching_words(start_offset: int, sentinel_offset: int) -> Column:
        """Count consecutive matching words, scanning outwards from the hit."""
        offsets = sequence(lit(start_offset), lit(sentinel_offset))
        return (array_position(transform(offsets, is_mismatch), True) - 1).cast("int")

    span = struct(
        expr("position - leftwards").alias("first"),
        expr("position + rightwards - 1").alias("last"),
    )
    return (
        probe_df.drop("words")
        .join(_materialise_index(index_df.distinct()), "fingerprint", "left")
        .where(col("is_first") | col("needed").isNotNull())
        .withColumns(
            {
                "leftwards": count_matching_words(-1, -radius - 1),
                "rightwards": count_matching_words(0, gram + radius),
            }
        )
        .select(
            "doc_id",
            "n_words",
            "item_id",
            when(expr("leftwards + rightwards >= needed"), span).alias("span"),
        )
    )


def _materialise_index(df: DataFrame) -> DataFrame:
    """Materialise the benchmark fingerprint index. Broadcast it if small enough; otherwise use a shuffle join."""
    index_df = materialize(df)
    num_values = size("item_context") + len(index_df.columns)
    row_bytes = (
        octet_length(array_join("item_context", "")) + VALUE_OVERHEAD * num_values
    )
    return (
        broadcast(index_df)
        if (index_df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
        else index_df
    )
