"""Jobs that run each operator with its production parameters, given a Spark session and a directory of corpus tables.

The results are audit tables: they contain counts and digests instead of the texts and ids that the operators return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillflow.llm import chat, pii
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.exact_dedup import find_exact_duplicates
from tillflow.llm.language import fit_language_model, predict_language
from tillflow.llm.packing import pack
from tillflow.llm.quality import fit_quality_model, quality_score
from tillflow.llm.simhash import find_near_duplicates
from tillflow.llm.suffix_dedup import remove_duplicate_substrings
from tillflow.llm.tables import is_held_out, read_table
from tillflow.llm.tokens import tokenize_documents
from tillflow.llm.url_filter import (
    ALLOW,
    BLOCK,
    CuratedRule,
    classify_urls,
    match_curated,
    mine_rules,
    tokenize_url,
)

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
QUALITY_THRESHOLD = 0.3
REPEAT_BYTES = 200
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
CONTAMINATION_WORDS = 10

URL_RULES = (
    CuratedRule(ALLOW, "org", "/"),
    CuratedRule(BLOCK, "example.org", "/es/"),
    CuratedRule(BLOCK, "example.org", "/en/1"),
    CuratedRule(ALLOW, "com", "/fr/"),
    CuratedRule(BLOCK, "com", "/de/"),
)
# Hostname keywords that label a URL as a blocked example for rule mining.
SPAM_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = tokenize_documents(
        read_table(spark, data_dir, "documents"), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed_chunks = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack(checksummed_chunks, SEQUENCE_TOKENS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the labels in the training split."""
    docs = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    model = fit_quality_model(
        docs, train_labels.select("doc_id", col("quality").alias("label"))
    )
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        quality_score("text", model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as long duplicate substrings, and hash the remaining text."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), REPEAT_BYTES
    ).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's PII by entity kind, and list all spans to sanitise as `kind:start:end`."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.ENTITY_KINDS
        ),
        sha2(format_spans(*pii.ENTITY_KINDS), 256).alias("base_sha256"),
        format_spans(*pii.ENTITY_KINDS, pii.TERM_KIND).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    prediction = predict_language(
        "text", fit_language_model(docs.where(~is_held_out()))
    )
    return docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("nearest")
    ).select(
        "doc_id",
        "held_out",
        col("nearest.lang").alias("lang_pred"),
        "nearest.score",
        "nearest.rejected",
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back and hash the result to verify that formatting is lossless.

    SHA-256 does not support partial aggregation, so this audit, unlike the formatting, collects a long conversation
    into one row. A single-part conversation is hashed directly, without collecting its text.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = transform(
        F.filter("segments", lambda s: s["loss"]),
        lambda segment: chat.unescape(segment["text"]),
    )
    is_unsplit = col("parts") == 1

    def hash_parts(column: str) -> Column:
        parts = sort_array(
            collect_list(when(~is_unsplit, struct("part", "section", column)))
        )
        return coalesce(
            F.max(when(is_unsplit, sha2(column, 256))),
            sha2(array_join(parts[column], ""), 256),
        )

    return (
        chat.format_conversations(turns)
        .withColumn("turns", chat.parse_turns("text"))
        .withColumns(
            {"lines": array_join(lines, ""), "learned": array_join(loss_texts, "")}
        )
        .groupBy("conv_id")
        .agg(
            F.sum(size("turns")).alias("n_turns"),
            hash_parts("lines").alias("turns_sha256"),
            F.sum(length("learned")).alias("loss_chars"),
            hash_parts("learned").alias("loss_sha256"),
            F.sum(length("text")).alias("formatted_chars"),
            F.max("status").alias("status"),
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using curated rules, spam keywords and rules mined from all URLs.

    A URL is labelled as blocked if a spam keyword or a curated rule flags it. All others are labelled as allowed, so
    a token that merely correlates with the few known URLs, such as a language directory, does not become a block rule.
    """
    pages = read_table(spark, data_dir, "pages")
    is_spam = arrays_overlap(
        tokenize_url(), lit([f"host:{word}" for word in SPAM_HOST_WORDS])
    )
    label = when(is_spam | (col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    labelled_pages = match_curated(pages, URL_RULES).withColumn("verdict", label)
    return classify_urls(pages, URL_RULES, mine_rules(labelled_pages), is_spam)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and hash the ids of the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, CONTAMINATION_WORDS).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )
