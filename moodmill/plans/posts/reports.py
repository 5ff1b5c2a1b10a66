"""Keyword, term frequency and sentiment reports on the prepared posts, without oversampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, posexplode

from moodmill.functions.lexicons import RISK_KEYWORDS
from moodmill.functions.sql import sql_literal_list
from moodmill.functions.text import (
    count_matches_per_keyword,
    tokenize_lowercase,
    build_unigrams_and_bigrams,
)
from moodmill.operators.moments import add_linear_fit
from moodmill.operators.ordering import top_n_per_group
from moodmill.operators.profiling import reindex_by_key
from moodmill.operators.staging import materialize
from moodmill.operators.terms import frequent_terms, term_counts
from moodmill.plans.posts.preparation import described_posts

CLOUD_TERMS = 200
FREQUENT_SHARE = 0.001


def word_cloud(prepared: DataFrame) -> DataFrame:
    """Return the most frequent words in at-risk posts, weighted relative to the highest count."""
    documents = prepared.filter("class_label = 1").select(
        tokenize_lowercase("clean_text").alias("words")
    )
    counts = term_counts(documents, "words")
    top_terms = top_n_per_group(
        counts, [], [desc("occurrences"), "term"], CLOUD_TERMS, "term_rank"
    )
    return top_terms.selectExpr(
        "term",
        "term_rank",
        "occurrences",
        "n_documents AS n_posts",
        "occurrences / max(occurrences) OVER () AS weight",
    )


def sentiment_line(prepared: DataFrame) -> DataFrame:
    """Return each post with the least-squares fit of label on sentiment. Scans the input twice."""
    points = prepared.select("post_id", "sentiment_score", "class_label")
    return add_linear_fit(points, "sentiment_score", "class_label")


def positive_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent words in at-risk posts, for the word cloud."""
    return word_cloud(described_posts(spark, data_dir))


def sentiment_label_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of risk label on sentiment and return each post's fitted value."""
    points = described_posts(spark, data_dir).select(
        "post_id", "sentiment_score", "class_label"
    )
    return sentiment_line(materialize(points))


def keyword_hits_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches by class for each risk keyword, including keywords with no matches.

    ``positive_share`` is the keyword's precision as a screening rule; ``coverage`` is its recall.
    """
    counts = (
        described_posts(spark, data_dir)
        .select(
            "class_label",
            posexplode(count_matches_per_keyword("clean_text")).alias(
                "position", "hits"
            ),
        )
        .groupBy("position")
        .agg(
            expr("sum(hits) AS occurrences"),
            expr("count_if(hits > 0 AND class_label = 1) AS positive_posts"),
            expr("count_if(hits > 0 AND class_label = 0) AS negative_posts"),
            expr("count_if(class_label = 1) AS all_positives"),
        )
        .selectExpr(
            f"array({sql_literal_list(RISK_KEYWORDS)})[position] AS keyword",
            *("occurrences", "positive_posts", "negative_posts"),
            "try_divide(positive_posts, positive_posts + negative_posts) AS positive_share",
            "try_divide(positive_posts, all_positives) AS coverage",
        )
    )
    zero_fill_columns = ["occurrences", "positive_posts", "negative_posts"]
    return reindex_by_key(counts, "keyword", RISK_KEYWORDS, zero_fill_columns)


def frequent_terms_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find frequent unigrams and bigrams (threshold: 0.1% of a class's terms)."""
    documents = (
        described_posts(spark, data_dir)
        .select("class_label", tokenize_lowercase("clean_text").alias("words"))
        .select("class_label", build_unigrams_and_bigrams("words").alias("terms"))
    )
    heavy_hitters = frequent_terms(documents, "terms", "class_label", FREQUENT_SHARE)
    return heavy_hitters.withColumnRenamed("all_terms", "class_terms")
