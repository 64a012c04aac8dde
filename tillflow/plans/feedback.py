"""Sentiment analysis and topic modelling jobs for customer reviews and support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from tillflow.gold import sentiment
from tillflow.gold.sentiment import SentimentModel
from tillflow.gold.topics import TopicModel, count_words
from tillflow.operators.schemas import union_all
from tillflow.sources.feeds import FEEDBACK, REVIEWS
from tillflow.sources.shop import ShopData, open_shop
from tillflow.storage.scratch import materialize


def review_sentiment_lexicon(
    spark: SparkSession, data: ShopData, lexicon: DataFrame
) -> DataFrame:
    """Score reviews using `lexicon` (columns `word` and `weight`) and compare scores with ratings per product."""
    shop = open_shop(spark, data)
    reviews = shop.latest(REVIEWS, "product_sku", "rating", "body")
    scores = shop.lake.publish(
        "gold/review_scores", sentiment.score_with_lexicon(reviews, lexicon)
    )
    return sentiment.sentiment_by_product(scores)


def review_sentiment_model(spark: SparkSession, data: ShopData) -> DataFrame:
    """Train a sentiment model on rated reviews, score all reviews with the saved model, and record test metrics."""
    shop = open_shop(spark, data)
    reviews = materialize(
        sentiment.split_reviews(shop.latest(REVIEWS, "rating", "body"))
    )
    SentimentModel.fit(reviews.where(col("split") == "train")).save(shop.lake)
    predictions = shop.lake.publish(
        "gold/review_sentiment", SentimentModel.load(shop.lake).score(reviews)
    )
    metrics = sentiment.evaluate_predictions(predictions.where(col("split") == "test"))
    shop.lake.table("quality/review_sentiment").append(
        metrics.withColumn("measured_at", current_timestamp())
    )
    return predictions


def feedback_topics(spark: SparkSession, data: ShopData) -> DataFrame:
    """Fit and save a topic model on reviews and tickets, then assign each document its dominant topic."""
    shop = open_shop(spark, data)
    documents = union_all(
        shop.latest(feed, "body").withColumn("record_type", lit(record_type))
        for record_type, feed in FEEDBACK.items()
    )
    word_counts = materialize(count_words(documents))
    model = TopicModel.fit(word_counts)
    model.save(shop.lake)
    return shop.lake.publish("gold/feedback_topics", model.assign(word_counts))
