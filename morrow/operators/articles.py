"""Validate stored articles and search their abstracts for phrases."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from morrow.functions.dates import parse_publication_date
from morrow.functions.text import first_word, contains_phrase, words
from morrow.session import broadcast_if_small

REJECTION_REASONS = ("missing_abstract", "missing_date", "bad_date")


def validate_articles(articles: DataFrame) -> DataFrame:
    """Add ``news_date`` and ``reason``: the first of ``REJECTION_REASONS`` that applies, or null for a valid row."""
    required_columns = ("abstract", "pub_date", "news_date")
    reason = F.coalesce(
        *(
            F.when(F.isnull(name), code)
            for name, code in zip(required_columns, REJECTION_REASONS)
        )
    )
    return articles.withColumn(
        "news_date", parse_publication_date("pub_date")
    ).withColumn("reason", reason)


def usable_articles(articles: DataFrame) -> DataFrame:
    """Keep articles with a non-null (possibly empty) abstract and a valid publication time, adding ``news_date``."""
    with_date = articles.withColumn("news_date", parse_publication_date("pub_date"))
    return with_date.filter(F.isnotnull("abstract") & F.isnotnull("news_date"))


def rejected_articles(articles: DataFrame) -> DataFrame:
    """Return the articles that fail validation, each with its rejection ``reason``."""
    return validate_articles(articles).filter(F.isnotnull("reason")).drop("news_date")


def search_articles(
    articles: DataFrame, phrase: str, start_date: date, end_date: date
) -> DataFrame:
    """Return usable articles from ``start_date`` to ``end_date`` inclusive whose abstract contains the phrase."""
    in_range = usable_articles(articles).filter(
        F.col("news_date").between(start_date, end_date)
    )
    return in_range.filter(contains_phrase("abstract", F.lit(phrase)))


def count_daily_mentions(articles: DataFrame, topics: DataFrame) -> DataFrame:
    """Count the usable abstracts that mention each ``topic`` per ``news_date``, as ``matches``.

    An abstract that mentions a topic must contain the topic's first word, so an equi-join on words
    finds the candidates and avoids a cross join. Topics without a letter or digit use the empty
    string as their join key, which is added to the words of every abstract.
    """
    topic_keys = broadcast_if_small(
        topics.select("topic").distinct().withColumn("word", first_word("topic"))
    )
    abstract_word = F.explode(F.array_union(words("abstract"), F.lit([""])))
    return (
        usable_articles(articles)
        .select("news_date", "abstract", abstract_word.alias("word"))
        .join(topic_keys, "word")
        .filter(
            (F.col("topic") != "")
            & (
                (F.lower("topic") == F.col("word"))
                | contains_phrase("abstract", F.col("topic"))
            )
        )
        .groupBy("topic", "news_date")
        .agg(F.count("*").alias("matches"))
    )
