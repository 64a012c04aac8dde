"""Text quality scoring with an additive model over features that apply to any space-delimited language."""

from __future__ import annotations

import operator
import unicodedata
from collections import Counter
from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tillflow.functions.columns import ColumnOrName
from tillflow.llm.additive_model import AdditiveModel, fit_additive_model
from tillflow.llm.batches import CharacterTable, decoded

SENTENCE_TERMINATORS = tuple(".!?。！？")

Kind = IntEnum(
    "Kind", "LETTER CAPITAL DIGIT SPACE STOP OUTCRY PAUSE QUOTE SYMBOL", start=0
)
PUNCTUATION_BY_KIND = {
    Kind.STOP: ".。",
    Kind.OUTCRY: "!?！？",
    Kind.PAUSE: ",;:，、",
    Kind.QUOTE: "'\"()-‘’“”«»–—",
}


class QualityFeatures(NamedTuple):
    """Feature vector for one text. Model terms reference these fields by position."""

    characters: float
    words: float
    word_length: float
    line_length: float
    letter_share: float
    capital_share: float
    digit_share: float
    symbol_share: float
    stops_per_word: float
    outcries_per_word: float
    pauses_per_word: float
    distinct_word_share: float
    top_word_share: float
    echoed_word_share: float
    distinct_line_share: float
    finished_line_share: float
    starts_with_capital: float
    ends_sentence: float


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 40_000
) -> AdditiveModel:
    """Fit a model that predicts `label` (0 or 1) from `text`, joining `docs` and `labels` on `doc_id`.

    At most `sample_size` labelled rows are sampled by id hash. Only their features are collected to the driver.
    Other label values, null ids and labels without a document are ignored. Duplicate labels are deduplicated, but
    duplicate documents are not. Without valid labels the model scores every text 0.5.
    """
    sample_order = [xxhash64("doc_id"), "doc_id", "label"]
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .where(col("label").isin(0, 1))
        .distinct()
    )
    examples = docs.select("doc_id", "text").join(
        broadcast(valid_labels.orderBy(*sample_order).limit(sample_size)), "doc_id"
    )

    @arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_features(texts)), pa.list_(pa.float64()))

    features_df = examples.select(
        "doc_id", "label", extract_features_udf("text").alias("measures")
    )
    sample = features_df.orderBy(*sample_order, "measures").limit(sample_size).toArrow()
    features = (
        sample["measures"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(QualityFeatures._fields))
    )
    return fit_additive_model(features, sample["label"].to_numpy())


def quality_score(text: ColumnOrName, model: AdditiveModel) -> Column:
    """Return the probability of label 1 for the full text. Null is scored as an empty text, whose features are 0."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_features(texts)))

    return score(text)


def extract_features(texts: pa.Array) -> np.ndarray:
    kind_lookup = CharacterTable(_classify_character)
    return np.array(
        [_extract_text_features(text, kind_lookup(text)) for text in decoded(texts)],
        float,
    ).reshape(-1, len(QualityFeatures._fields))


def _classify_character(character: str) -> Kind:
    if unicodedata.category(character)[0] in "LM":
        return Kind.CAPITAL if character.isupper() else Kind.LETTER
    if character.isdigit():
        return Kind.DIGIT
    if character.isspace():
        return Kind.SPACE
    return next(
        (
            kind
            for kind, punctuation in PUNCTUATION_BY_KIND.items()
            if character in punctuation
        ),
        Kind.SYMBOL,
    )


def _extract_text_features(text: str, char_kinds: np.ndarray) -> QualityFeatures:
    kind_counts = np.bincount(char_kinds, minlength=len(Kind)).tolist()
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_characters = len(text) or 1
    n_words = len(words) or 1
    n_lines = len(lines) or 1
    return QualityFeatures(
        characters=np.log1p(len(text)),
        words=np.log1p(len(words)),
        word_length=(len(text) - kind_counts[Kind.SPACE]) / n_words,
        line_length=np.log1p(len(text) / n_lines),
        letter_share=(kind_counts[Kind.LETTER] + kind_counts[Kind.CAPITAL])
        / n_characters,
        capital_share=kind_counts[Kind.CAPITAL] / n_characters,
        digit_share=kind_counts[Kind.DIGIT] / n_characters,
        symbol_share=kind_counts[Kind.SYMBOL] / n_characters,
        stops_per_word=kind_counts[Kind.STOP] / n_words,
        outcries_per_word=kind_counts[Kind.OUTCRY] / n_words,
        pauses_per_word=kind_counts[Kind.PAUSE] / n_words,
        distinct_word_share=len(word_counts) / n_words,
        top_word_share=max(word_counts.values(), default=0) / n_words,
        echoed_word_share=sum(map(operator.eq, words, words[1:])) / n_words,
        distinct_line_share=len(set(lines)) / n_lines,
        finished_line_share=sum(line.endswith(SENTENCE_TERMINATORS) for line in lines)
        / n_lines,
        starts_with_capital=text[:1].isupper(),
        ends_sentence=bool(lines) and lines[-1].endswith(SENTENCE_TERMINATORS),
    )
