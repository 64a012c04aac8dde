"""Pipeline that transforms raw documents into packed training sequences.

Each stage reads the output of the previous stage and is materialized before the next one starts, so losing an
executor recomputes at most part of one stage. Every stage handles null, empty and very long texts, duplicate
rows and an empty table, and all but the last pass extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from tillflow.llm import jobs
from tillflow.llm.decontamination import find_contamination
from tillflow.llm.exact_dedup import find_exact_duplicates
from tillflow.llm.language import fit_language_model, predict_language
from tillflow.llm.packing import pack
from tillflow.llm.simhash import find_near_duplicates
from tillflow.llm.tables import (
    drop_documents,
    keep_documents,
    configure_session,
    read_table,
)
from tillflow.llm.tokens import tokenize_documents
from tillflow.storage.scratch import delete_materialized, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not resemble any language labelled in the corpus."""
    configure_session(spark)
    return docs.where(~predict_language("text", fit_language_model(docs))["rejected"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the lowest id per group. Rows with a null id are dropped."""
    configure_session(spark)
    return keep_documents(docs, find_exact_duplicates(docs).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group. Rows with a null id are dropped."""
    configure_session(spark)
    groups = find_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)
    return keep_documents(docs, groups.where(col("doc_id") == col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark passage, along with all rows that share its id."""
    contamination = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), jobs.CONTAMINATION_WORDS
    )
    return drop_documents(docs, contamination.where(size("hit_words") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and sequence position. Rows with a null id are dropped."""
    configure_session(spark)
    packed = pack(
        tokenize_documents(docs, jobs.SEQUENCE_TOKENS, jobs.END_OF_DOCUMENT_ID),
        jobs.SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        delete_materialized(previous_docs)
    return docs
