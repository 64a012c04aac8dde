"""Tests for models and approximate results, using error bounds and holdout accuracy. The texts are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct
from tests.support.builders import make_timestamp, make_staged_file
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tillflow import Shop
from tillflow.gold.topics import TopicModel, count_words
from tillflow.operators.schemas import create_literal_df
from tillflow.plans import feedback
from tillflow.plans.shared_sql import WEB_EVENTS, latest
from tillflow.sources.feeds import REVIEWS

TEXTS_SCHEMA = "record_type string, record_id string, body string"


def assert_near_percentiles(estimates, values):
    for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
        assert estimate in values
        assert (
            sum(value < estimate for value in values) / len(values) <= quantile + 0.005
        )
        assert (
            sum(value <= estimate for value in values) / len(values) >= quantile - 0.005
        )


def test_sentiment_model_meets_auc_threshold_on_test_split(spark, sample_dir, tmp_path):
    shop = Shop(spark, sample_dir("0.1"), str(tmp_path))
    test_rows = (
        feedback.review_sentiment_model(spark, shop).where("split = 'test'").collect()
    )
    pos_scores, neg_scores = (
        [row.p_positive for row in test_rows if row.label == label] for label in (1, 0)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores
    ) / (len(pos_scores) * len(neg_scores))
    assert auc >= 0.85
    metrics = shop.lake.table("quality/review_sentiment").read().first()
    assert (metrics.reviews, metrics.area_under_roc) == (
        len(test_rows),
        pytest.approx(auc, abs=1e-12),
    )


def test_sentiment_model_handles_single_class_and_null_body_and_ignores_case(
    spark, make_shop
):
    bodies = ["Not GREAT", "not great", None, "great", "great"]
    reviews = [
        {"review_id": str(i), "rating": 5, "body": body}
        for i, body in enumerate(bodies)
    ]
    scores = [
        row[3]
        for row in collect_sorted_rows(
            feedback.review_sentiment_model(
                spark, make_shop(drop_files=[make_staged_file(REVIEWS, reviews)])
            )
        )
    ]
    assert scores[0] == scores[1]
    assert None not in scores


def test_topic_model_matches_ticket_categories_and_assigns_unseen_text(
    spark, sample_dir, tmp_path
):
    shop = Shop(spark, sample_dir("0.1"), str(tmp_path))
    assignments = (
        feedback.feedback_topics(spark, shop)
        .where("record_type = 'ticket' AND topic IS NOT NULL")
        .collect()
    )
    categories = dict(
        collect_sorted_rows(
            run_sql(
                f"SELECT ticket_id, category FROM {latest('tickets', 'ticket_id category')}",
                shop.data_dir,
            )
        )
    )
    topic_category_counts = Counter(
        (row.topic, categories[row.record_id])
        for row in assignments
        if categories[row.record_id]
    )
    top_category_counts = {
        topic: count
        for (topic, _), count in reversed(topic_category_counts.most_common())
    }
    assert sum(top_category_counts.values()) / topic_category_counts.total() >= 0.7

    unseen_df = create_literal_df(
        spark, [("ticket", "new", " ".join(assignments[0].top_terms[:5]))], TEXTS_SCHEMA
    )
    assert (
        TopicModel.load(shop.lake).assign(count_words(unseen_df)).first().topic
        == assignments[0].topic
    )


def test_topic_model_weights_every_term_in_large_vocabulary(spark):
    word_counts_df = spark.range(600_000).selectExpr(
        "'review' AS record_type",
        "string(id DIV 100) AS record_id",
        "string(id % 300000) AS word",
        "1L AS count",
    )
    by_topic = TopicModel.fit(word_counts_df, topics=2).topic_terms.groupBy("topic")
    totals_df = by_topic.agg(count_distinct("term"), F.sum(col("weight") ** 2))
    assert_same_rows(totals_df, [(0, 300_000, 1.0), (1, 300_000, 1.0)])
