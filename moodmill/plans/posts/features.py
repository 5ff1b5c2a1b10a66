"""Feature vectors for post classification: six standardised statistics, then TF-IDF weights.

Vectors are sparse: ``indices`` holds the feature indices in ascending order, ``weights`` holds
their values, and all other entries are 0.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, expr

from moodmill.functions.text import find_first_category
from moodmill.operators.columns import ensure_columns, get_first_existing_column
from moodmill.operators.imputation import fill_constant
from moodmill.operators.moments import (
    ScalerStats,
    apply_scaling,
    fit_scaler_stats,
    standardize,
)
from moodmill.operators.staging import literal_table, materialize_as_parquet
from moodmill.operators.terms import Vocabulary, build_vocabulary
from moodmill.plans.posts.preparation import described_posts
from moodmill.plans.posts.text import TEXT_STATISTICS

TEXT_COLUMN_CANDIDATES = ("clean_text", "normalized_text", "text")
VOCABULARY_SIZE = 5000
UNIGRAM_VOCABULARY_SIZE = 1000
TERM_PREFIX = "tfidf_"
SCALED_STATISTICS = tuple(f"{name}_scaled" for name in TEXT_STATISTICS)


def feature_label() -> Column:
    """Return the display name of ``feature``, with any TF-IDF prefix removed."""
    strip_prefix_sql = f"replace(feature, '{TERM_PREFIX}')"
    return expr(
        f"if(startswith(feature, '{TERM_PREFIX}'), {strip_prefix_sql}, feature)"
    )


def resolve_text_column(posts: DataFrame) -> str:
    """Return the highest-priority text column available for unigram and bigram extraction."""
    return get_first_existing_column(posts, TEXT_COLUMN_CANDIDATES)


def fill_missing_statistics(posts: DataFrame) -> DataFrame:
    """Ensure all six text statistic columns exist, and fill missing values with 0."""
    with_statistics = ensure_columns(
        posts, dict.fromkeys(TEXT_STATISTICS, 0.0), "post_id"
    )
    return fill_constant(with_statistics, TEXT_STATISTICS)


@dataclass(frozen=True)
class FeatureSpace:
    """Scaler statistics and vocabulary for vectorising prepared posts, saved with each model."""

    scales: dict[str, ScalerStats]
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, posts: DataFrame) -> FeatureSpace:
        """Fit the scaler statistics and the vocabulary. Labels are not used."""
        vocabulary = Vocabulary.fit(posts, resolve_text_column(posts), VOCABULARY_SIZE)
        return cls(
            fit_scaler_stats(fill_missing_statistics(posts), TEXT_STATISTICS),
            vocabulary,
        )

    @property
    def names(self) -> list[str]:
        """Feature names in vector index order."""
        return [
            *SCALED_STATISTICS,
            *(TERM_PREFIX + term for term in self.vocabulary.terms),
        ]

    def positions(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from vector ``position`` to ``feature`` name."""
        return literal_table(
            spark, enumerate(self.names), "position int, feature string"
        )

    def vectors(self, posts: DataFrame, *columns: str) -> DataFrame:
        """Return ``post_id``, the given columns and the sparse feature vector.

        The scaled statistics are always stored explicitly, even when zero.
        """
        scaled = apply_scaling(fill_missing_statistics(posts), self.scales)
        offset = len(SCALED_STATISTICS)
        return self.vocabulary.weigh(
            scaled, resolve_text_column(posts), offset
        ).selectExpr(
            "post_id",
            *columns,
            f"concat(sequence(0, {offset - 1}), indices) AS indices",
            f"concat(array({', '.join(SCALED_STATISTICS)}), weights) AS weights",
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> FeatureSpace:
        payload = json.loads(text)
        scales = {
            name: ScalerStats(*stats) for name, stats in payload["scales"].items()
        }
        return cls(scales, Vocabulary(**payload["vocabulary"]))


def build_feature_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, FeatureSpace]:
    """Return labelled feature vectors for the prepared posts and the fitted ``FeatureSpace``."""
    columns = ["post_id", "class_label", "clean_text", *TEXT_STATISTICS]
    posts = materialize_as_parquet(described_posts(spark, data_dir).select(*columns))
    feature_space = FeatureSpace.fit(posts)
    return feature_space.vectors(posts, "class_label"), feature_space


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return described_posts(spark, data_dir).select("post_id", "clean_text")


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 most frequent unigrams and bigrams with their IDF values."""
    return build_vocabulary(
        _read_documents(spark, data_dir), "clean_text", VOCABULARY_SIZE
    )


def vocabulary_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorise vocabulary terms as death, negation, first-person, emotion or other."""
    return (
        tfidf_vocabulary(spark, data_dir)
        .withColumn("whole_term", array("term"))
        .select(
            "term", find_first_category("whole_term").alias("category"), "corpus_count"
        )
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one TF-IDF weight per post and matching vocabulary term, L2-normalised per post."""
    documents = materialize_as_parquet(_read_documents(spark, data_dir))
    vocabulary = Vocabulary.fit(documents, "clean_text", VOCABULARY_SIZE)
    term_lookup = literal_table(
        spark, enumerate(vocabulary.terms), "term_index int, term string"
    )
    entries_sql = "arrays_zip(indices, term_counts, weights)"
    return (
        vocabulary.weigh(documents, "clean_text")
        .selectExpr(
            "post_id", f"inline({entries_sql}) AS (term_index, term_count, weight)"
        )
        .join(broadcast(term_lookup), "term_index")
        .select("post_id", "term", "term_count", "weight")
    )


def tfidf_unigram_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse TF-IDF vector per prepared post over the 1,000 most frequent unigrams."""
    documents = materialize_as_parquet(_read_documents(spark, data_dir))
    vocabulary = Vocabulary.fit(
        documents, "clean_text", UNIGRAM_VOCABULARY_SIZE, pairs=False
    )
    return vocabulary.weigh(documents, "clean_text").select(
        "post_id", "indices", "weights"
    )


def posts_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the six text statistics over the prepared posts of both classes."""
    posts = described_posts(spark, data_dir).select(
        "post_id", "class_label", *TEXT_STATISTICS
    )
    return standardize(materialize_as_parquet(posts), TEXT_STATISTICS).drop(
        *TEXT_STATISTICS
    )


def posts_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the classifier feature vector for each prepared post."""
    vectors, feature_space = build_feature_vectors(spark, data_dir)
    dimensions_sql = f"{len(feature_space.names)} AS dimensions"
    return vectors.selectExpr(
        "post_id", "class_label", dimensions_sql, "indices", "weights"
    )
