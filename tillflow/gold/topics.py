"""Topic modelling of reviews and tickets using spherical k-means.

Each document is a unit term vector, and each topic is the normalised centroid of its documents. The model is a table
with one row per term. Training and inference use only joins and aggregations, so the vocabulary can be any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    inline,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    row_number,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from tillflow.functions.columns import total
from tillflow.functions.text import words
from tillflow.operators.joins import join_dimension
from tillflow.storage.lake import Lake
from tillflow.storage.scratch import materialize

MODEL_TABLE = "models/feedback_topics"
TOPIC_TABLE = "gold/feedback_topic_terms"
TEXT_KEY = ["record_type", "record_id"]
NUM_TOPICS = 6
NUM_TOP_TERMS = 10
NUM_PASSES = 6
# Vocabulary filters: minimum word length, minimum document count and maximum fraction of documents.
LEAST_LETTERS = 3
LEAST_TEXTS = 2
MOST_TEXT_SHARE = 0.25


def count_words(docs: DataFrame) -> DataFrame:
    """Count the words in each document's `body` that meet the minimum length. Documents with none keep one row."""
    tokens = F.filter(words("body"), lambda word: length(word) >= LEAST_LETTERS)
    return (
        docs.select(*TEXT_KEY, explode_outer(tokens).alias("word"))
        .groupBy(*TEXT_KEY, "word")
        .count()
    )


@dataclass(frozen=True)
class TopicModel:
    """Spherical k-means model. `weights` has one row per term: the `word` and an array of per-topic `weights`."""

    weights: DataFrame
    topics: int

    @classmethod
    def fit(cls, word_counts: DataFrame, topics: int = NUM_TOPICS) -> TopicModel:
        """Train on the `count_words` output for the whole corpus, initialising topic assignments by key hash."""
        terms = materialize(_filter_by_document_frequency(word_counts))
        docs = terms.groupBy(*TEXT_KEY).agg(_term_vector())
        model = cls._of_texts(
            docs.withColumn("topic", pmod(xxhash64(*TEXT_KEY), lit(topics))), topics
        )
        for _ in range(NUM_PASSES):
            model = cls._of_texts(model._nearest(terms), topics)
        return model

    def save(self, lake: Lake) -> None:
        lake.table(TOPIC_TABLE).replace(self.topic_terms)
        lake.table(MODEL_TABLE).replace(self.weights, {"topics": self.topics})

    @classmethod
    def load(cls, lake: Lake) -> TopicModel:
        table = lake.table(MODEL_TABLE)
        return cls(table.read(), table.head().state["topics"])

    @property
    def topic_terms(self) -> DataFrame:
        """One row per `topic` and `term`, with its `weight`."""
        weights = self.weights.select(
            col("word").alias("term"), posexplode("weights").alias("topic", "weight")
        )
        return weights.select("topic", "term", "weight")

    def assign(self, word_counts: DataFrame) -> DataFrame:
        """Assign each document in the `count_words` output, seen or unseen, to its nearest topic.

        `topic_weight` is that topic's share of the document's total similarity across all topics.
        Documents with no known terms get a null topic.
        """
        share = array_max("similarities") / aggregate(
            "similarities", lit(0.0), lambda acc, x: acc + x
        )
        assignments = self._nearest(word_counts).select(
            *TEXT_KEY, "term_count", "topic", share.alias("topic_weight")
        )
        return join_dimension(assignments, self._top_terms(), "topic")

    @classmethod
    def _of_texts(cls, docs: DataFrame, topics: int) -> TopicModel:
        """Build a model from the normalised centroid of the documents assigned to each topic."""
        doc_norm = sqrt(
            aggregate("terms.strength", lit(0.0), lambda acc, x: acc + x * x)
        )
        terms = docs.withColumn("length", doc_norm).select(
            "topic", "length", inline("terms")
        )
        sums = [
            total(col("strength") / col("length"), where=col("topic") == topic)
            for topic in range(topics)
        ]
        centroids = materialize(
            terms.groupBy("word").agg(array(*sums).alias("weights"))
        )
        weights = [col("weights")[topic] for topic in range(topics)]
        centroid_norms = centroids.agg(
            *(sqrt(F.sum(weight * weight)) for weight in weights)
        ).first()
        normalised_weights = array(
            *(weight / (norm or 1.0) for weight, norm in zip(weights, centroid_norms))
        )
        return cls(centroids.withColumn("weights", normalised_weights), topics)

    def _nearest(self, word_counts: DataFrame) -> DataFrame:
        similarities = [
            F.sum(log1p("count") * col("weights")[topic])
            for topic in range(self.topics)
        ]
        by_doc = join_dimension(word_counts, self.weights, "word").groupBy(*TEXT_KEY)
        term_count = total("count", where=col("weights").isNotNull()).alias(
            "term_count"
        )
        docs = by_doc.agg(
            _term_vector(), term_count, array(*similarities).alias("similarities")
        )
        nearest_topic = array_position("similarities", array_max("similarities")) - 1
        return docs.withColumn("topic", nearest_topic.cast("int"))

    def _top_terms(self) -> DataFrame:
        rank_window = Window.partitionBy("topic").orderBy(desc("weight"), "term")
        ranked = self.topic_terms.withColumn("rank", row_number().over(rank_window))
        by_topic = ranked.where(col("rank") <= NUM_TOP_TERMS).groupBy("topic")
        return by_topic.agg(
            sort_array(collect_list(struct("rank", "term")))["term"].alias("top_terms")
        )


def _filter_by_document_frequency(word_counts: DataFrame) -> DataFrame:
    max_docs = word_counts.select(*TEXT_KEY).distinct().count() * MOST_TEXT_SHARE
    doc_freq = word_counts.groupBy("word").agg(count("*").alias("texts"))
    return join_dimension(
        word_counts,
        doc_freq.where(col("texts").between(LEAST_TEXTS, max_docs)),
        "word",
        "left_semi",
    )


def _term_vector() -> Column:
    return collect_list(struct("word", log1p("count").alias("strength"))).alias("terms")
