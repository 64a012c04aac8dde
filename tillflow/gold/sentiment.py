"""Sentiment analysis of reviews, using either a lexicon or a model trained on their ratings.

Both are tables of word weights joined to the review tokens, so neither has to fit in memory.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    explode_outer,
    floor,
    log,
    lower,
    md5,
    regexp_replace,
    try_divide,
    when,
)

from tillflow.functions.columns import first_matching_label, total
from tillflow.functions.text import word_text, words
from tillflow.operators.joins import join_dimension
from tillflow.operators.running import RunningAggregate, with_running_aggregates
from tillflow.storage.lake import Lake
from tillflow.storage.scratch import materialize

MODEL_TABLE = "models/review_sentiment"
# Negations are merged with the next word so that "not superb" and "superb" are separate features.
NEGATION_PATTERN = r"\b(not|no|never|hardly) "
SMOOTHING = 1.0
# Scores cluster near 0 and 1, so they are bucketed by log odds for ranking to limit skew.
BLOCKS_PER_LOG_ODDS = 256


def rating_label() -> Column:
    """Return 1 for a rating of 4 or more, 0 for 2 or less, and null otherwise."""
    return when(col("rating") >= 4, 1).when(col("rating") <= 2, 0)


def _sum_term_weights(
    reviews: DataFrame, terms: Column, weights: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Sum each review's term weights into `score`, grouping by `key_cols`, which must identify a review."""
    tokens = reviews.select(*key_cols, explode_outer(terms).alias("word"))
    return (
        join_dimension(tokens, weights, "word")
        .groupBy(*key_cols)
        .agg(total("weight").alias("score"))
    )


def score_with_lexicon(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score reviews by summing weights over all word occurrences. `lexicon` has `word` and `weight` columns."""
    weights = lexicon.select(lower("word").alias("word"), "weight").distinct()
    return _sum_term_weights(
        reviews, words("body"), weights, ["record_id", "product_sku", "rating"]
    )


def sentiment_by_product(scored_reviews: DataFrame) -> DataFrame:
    """Aggregate sentiment per product, including how often the score's sign agrees with the rating label."""
    score, label = col("score"), rating_label()
    matches_label = when(label == 1, score > 0).when(label == 0, score < 0)
    return scored_reviews.groupBy("product_sku").agg(
        count("*").alias("reviews"),
        count_if(score > 0).alias("positive"),
        count_if(score < 0).alias("negative"),
        avg(score).cast("double").alias("mean_score"),
        avg("rating").alias("mean_rating"),
        avg(matches_label.cast("int")).alias("agreement"),
    )


def split_reviews(reviews: DataFrame) -> DataFrame:
    """Assign each review a `label` and `split`, holding out 25% of labelled reviews for testing by ID hash."""
    label = rating_label()
    split = first_matching_label(
        {"unlabelled": label.isNull(), "test": md5("record_id") < "4"}, "train"
    )
    return reviews.select(
        col("record_id").alias("review_id"),
        label.alias("label"),
        split.alias("split"),
        "body",
    )


def _extract_features() -> Column:
    return array_remove(
        F.split(regexp_replace(word_text("body"), NEGATION_PATTERN, "$1_"), " "), ""
    )


@dataclass(frozen=True)
class SentimentModel:
    """Multinomial naive Bayes model: the prior log odds of a positive review and per-word log-likelihood ratios."""

    prior: float
    weights: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> SentimentModel:
        """Train on `body` and `label`. Only integer counts are summed, so the weights are deterministic."""
        classes = {"positive": col("label") == 1, "negative": col("label") == 0}
        count_exprs = [
            count_if(condition).alias(name) for name, condition in classes.items()
        ]
        tokens = train_df.select("label", explode(_extract_features()).alias("word"))
        word_counts = materialize(tokens.groupBy("word").agg(*count_exprs))
        totals = word_counts.agg(
            count("*").alias("words"), *(total(name).alias(name) for name in classes)
        ).first()
        class_counts = train_df.agg(*count_exprs).first()

        def likelihood(class_name: str) -> Column:
            return (col(class_name) + SMOOTHING) / (
                totals[class_name] + SMOOTHING * max(totals["words"], 1)
            )

        # Cast to decimal so that a review's score does not depend on summation order.
        weight = log(likelihood("positive") / likelihood("negative")).cast(
            "decimal(8,6)"
        )
        prior = math.log(
            (class_counts["positive"] + SMOOTHING)
            / (class_counts["negative"] + SMOOTHING)
        )
        return cls(prior, word_counts.select("word", weight.alias("weight")))

    def save(self, lake: Lake) -> None:
        lake.table(MODEL_TABLE).replace(self.weights, {"prior": self.prior})

    @classmethod
    def load(cls, lake: Lake) -> SentimentModel:
        table = lake.table(MODEL_TABLE)
        return cls(table.head().state["prior"], table.read())

    def score(self, reviews: DataFrame) -> DataFrame:
        """Replace each review's `body` with `p_positive`. Reviews with no known words fall back to the prior."""
        key_cols = [name for name in reviews.columns if name != "body"]
        log_odds = col("score").cast("double") + self.prior
        scored_reviews = _sum_term_weights(
            reviews, _extract_features(), self.weights, key_cols
        )
        return scored_reviews.select(
            *key_cols, (1 / (1 + exp(-log_odds))).alias("p_positive")
        )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled `reviews`, the `accuracy` and the area under the ROC curve."""
    is_positive = col("label") == 1
    by_score = predictions.groupBy(col("p_positive").alias("level")).agg(
        count_if(is_positive).alias("positive"),
        count_if(~is_positive).alias("negative"),
        count_if((col("p_positive") >= 0.5) == is_positive).alias("right"),
    )
    log_odds = log(col("level") + sys.float_info.min) - log(
        1 - col("level") + sys.float_info.min
    )
    running_aggs = {"negative_so_far": RunningAggregate(F.sum, col("negative"))}
    by_score = with_running_aggregates(
        by_score, [], ["level"], floor(log_odds * BLOCKS_PER_LOG_ODDS), running_aggs
    )
    negatives_outranked = col("negative_so_far") - col("negative") / 2
    pair_count = F.sum("positive").cast("double") * F.sum("negative")
    review_count = total(col("positive") + col("negative"))
    return by_score.withColumn("wins", col("positive") * negatives_outranked).agg(
        review_count.alias("reviews"),
        try_divide(F.sum("right"), review_count).alias("accuracy"),
        try_divide(F.sum("wins"), pair_count).alias("area_under_roc"),
    )
