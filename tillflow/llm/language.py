"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each language's examples are
clustered with spherical k-means, so that its scripts, registers and noise are not averaged into a single centroid.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, arrow_udf, col, xxhash64

from tillflow.functions.columns import ColumnOrName, map_lookup
from tillflow.llm.batches import CharacterTable, decoded, run_starts

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
NUM_FEATURES = 1 << 16
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
KMEANS_ITERATIONS = 8
# Long texts are hashed in blocks of this size to bound the memory used by their n-grams.
BLOCK_CHARACTERS = 1 << 18

PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

# Feature indices in ascending order, and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Fitted IDF weights and centroids. Column c of `centroids` is a unit vector for `languages[c]`."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray


def fit_language_model(
    train_df: DataFrame, clusters: int = 4, sample_size: int = 1000
) -> LanguageModel:
    """Fit a model on `text` and `lang`, ignoring other columns and rows where either is null.

    Document frequencies are counted over all rows. A language's `clusters` centroids are fitted on at most
    `sample_size` of its distinct texts, sampled by hash. Texts without letters yield no features, and a language with
    only such texts is omitted. The model takes 256 kB per centroid, regardless of corpus size.
    """
    train_df = train_df.select("lang", "text").dropna()
    partial_counts = train_df.select("text").mapInArrow(
        _count_document_frequencies, "feature int, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), NUM_FEATURES + 1
    )
    idf = (
        np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES])) + 1
    ).astype(np.float32)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        texts = examples.sort_by("draw")["text"]
        vectors = [
            _tfidf_unit_vector(ngrams, idf)
            for ngrams in _count_ngrams(texts)
            if len(ngrams[0])
        ]
        centroids = pa.array(
            [centroid.tobytes() for centroid in _spherical_k_means(vectors, clusters)],
            pa.binary(),
        )
        return pa.table(
            {"lang": examples["lang"][: len(centroids)], "centroid": centroids}
        )

    centroids_df = (
        _sample_per_language(train_df, sample_size)
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid binary")
    )
    rows = sorted(centroids_df.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(len(rows), NUM_FEATURES)
    return LanguageModel(idf, [row.lang for row in rows], centroids.T.copy())


def predict_language(
    text: ColumnOrName, model: LanguageModel, max_distance: float = 0.9
) -> Column:
    """Predict the language of the whole text, returning a struct of `lang`, `score` and `rejected`.

    `lang` comes from the centroid with the highest cosine similarity (`score`); ties are broken alphabetically.
    A short text cannot be close to any centroid, so its distance is normalised by the maximum similarity possible with
    its number of n-grams: 1 - similarity / maximum. A text beyond `max_distance` is rejected but keeps its `lang`.

    A null text, or one without letters, is labelled `und` with score 0 and is rejected. A model with no languages
    labels all other texts `und` too, but does not reject them.
    """

    @arrow_udf("lang string, score double, rejected boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        max_similarities = np.sqrt(
            np.cumsum(np.sort(model.centroids**2, axis=0)[::-1], axis=0)
        )

        def classify(ngrams: SparseVector) -> tuple[str, float, bool]:
            if not len(ngrams[0]) or not model.languages:
                return UNDETERMINED, 0.0, not len(ngrams[0])
            features, weights = _tfidf_unit_vector(ngrams, model.idf)
            similarities = weights @ model.centroids.take(features, axis=0)
            best_idx = similarities.argmax()
            distance = (
                1
                - similarities[best_idx] / max_similarities[len(features) - 1, best_idx]
            )
            return (
                model.languages[best_idx],
                min(float(similarities[best_idx]), 1.0),
                bool(distance > max_distance),
            )

        for texts in batches:
            yield pa.array(map(classify, _count_ngrams(texts)), PREDICTION_TYPE)

    return predict(text)


def _normalise_character(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _count_ngrams(texts: pa.Array | pa.ChunkedArray) -> Iterator[SparseVector]:
    """Count each text's hashed character n-grams (n >= 2), after lowercasing and putting one space around each word."""
    normalise = CharacterTable(_normalise_character)
    for text in decoded(texts):
        characters = normalise(f" {text} " if any(map(str.isalpha, text)) else " ")
        in_word = characters != ord(" ")
        characters = characters[np.append(True, in_word[1:] | in_word[:-1])]
        counts = (
            _count_block_ngrams(characters[start:])
            for start in range(0, len(characters), BLOCK_CHARACTERS)
        )
        yield reduce(_add_sparse_vectors, counts)


def _count_block_ngrams(characters: np.ndarray) -> SparseVector:
    """Count the hashed n-grams that start within the first `BLOCK_CHARACTERS` characters."""
    characters = characters[: BLOCK_CHARACTERS + MAX_NGRAM_LENGTH - 1]
    hashes = [characters * HASH_MULTIPLIER]
    for length in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + characters[length:]) * HASH_MULTIPLIER)
    features = np.sort(
        np.concatenate([ngram_hashes[:BLOCK_CHARACTERS] for ngram_hashes in hashes[1:]])
        >> 16
    )
    starts = run_starts(features)
    return features[starts], np.diff(starts, append=len(features))


def _add_sparse_vectors(first: SparseVector, second: SparseVector) -> SparseVector:
    sums = np.bincount(*first, NUM_FEATURES) + np.bincount(*second, NUM_FEATURES)
    return np.flatnonzero(sums), sums[sums > 0]


def _tfidf_unit_vector(ngrams: SparseVector, idf: np.ndarray) -> SparseVector:
    features, counts = ngrams
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies within a partition. The extra index `NUM_FEATURES` holds the total document count."""
    doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
    for batch in batches:
        doc_freqs[NUM_FEATURES] += len(batch)
        for features, _ in _count_ngrams(batch["text"]):
            doc_freqs[features] += 1
    seen_features = np.flatnonzero(doc_freqs)
    yield pa.record_batch(
        {
            "feature": seen_features.astype(np.int32),
            "documents": doc_freqs[seen_features],
        }
    )


def _sample_per_language(train_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample about `sample_size` distinct texts per language, and never more. Rows are filtered before the shuffle.

    Duplicate texts have the same hash, so the sampling fraction is based on the distinct count, not the row count.
    """
    distinct_counts = train_df.groupBy("lang").agg(approx_count_distinct("text"))
    fractions = {
        lang: sample_size / n_texts for lang, n_texts in distinct_counts.collect()
    }
    sampled = train_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    if fractions:
        sampled = sampled.where(col("draw") <= map_lookup("lang", fractions))
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        sampled.distinct()
        .withColumn("place", row_number)
        .where(col("place") <= sample_size)
    )


def _spherical_k_means(vectors: list[SparseVector], clusters: int) -> np.ndarray:
    """Return unit-length centroids as rows. Initial assignments are round-robin, and empty clusters are dropped."""
    centroids = np.zeros((0, NUM_FEATURES), np.float32)
    assignments = [i % clusters for i in range(len(vectors))]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros((clusters, NUM_FEATURES), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            (centroids[:, features] @ weights).argmax() for features, weights in vectors
        ]
    return centroids
