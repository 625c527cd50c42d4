"""Ready-to-run review and chat queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from innflow.operators import chat, reviews
from innflow.sources.tables import read_table


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return reviews.score_sentiment(read_table(spark, root, "reviews"))


def strong_negative_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reviews.strong_negative_reviews(score_sentiment(spark, root))


def sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    return reviews.sentiment_summary(score_sentiment(spark, root))


def sentiment_by_property_month(spark: SparkSession, root: str) -> DataFrame:
    return reviews.sentiment_by_month(score_sentiment(spark, root),
                                      read_table(spark, root, "reviews"))


def complaint_topics(spark: SparkSession, root: str) -> DataFrame:
    return reviews.complaint_topics(strong_negative_reviews(spark, root))


def bad_review_words(spark: SparkSession, root: str) -> DataFrame:
    """What do guests write in bad reviews that others don't?"""
    return reviews.bad_review_words(score_sentiment(spark, root))


def chat_context(spark: SparkSession, root: str) -> DataFrame:
    return chat.chat_context(read_table(spark, root, "chat_messages"))


def classify_intents(spark: SparkSession, root: str) -> DataFrame:
    return chat.classify_intents(read_table(spark, root, "chat_messages"))


def detect_actions(spark: SparkSession, root: str) -> DataFrame:
    return chat.detect_actions(read_table(spark, root, "chat_messages"))
