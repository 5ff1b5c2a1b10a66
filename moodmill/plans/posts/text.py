"""Text cleaning and text statistics for posts, independent of class label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, expr, length, size

from moodmill.functions import lexicons
from moodmill.functions.text import (
    CHINESE_CHAR_RANGE,
    tokenize_english,
    has_chinese,
    count_keyword_matches,
    filter_tokens,
    clean_text,
    normalize_tokens,
)
from moodmill.operators.embedding import add_sentence_vectors
from moodmill.operators.segmentation import Segmenter
from moodmill.operators.staging import repartition_if_small
from moodmill.sources.tables import read_table

KEYWORD_COLUMNS = ("suicide_keyword_count", "has_suicide_keywords")
LEXICON_SCORES = (
    "sentiment_score",
    "emotion_intensity",
    "first_person_ratio",
    "negative_word_ratio",
)
TEXT_STATISTICS = ("text_length", "suicide_keyword_count", *LEXICON_SCORES)


def read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw posts, repartitioning small inputs to parallelise text processing."""
    return repartition_if_small(read_table(spark, data_dir, "posts"), "post_id")


def read_segmenter(spark: SparkSession, data_dir: str) -> Segmenter:
    """Build a word segmenter from the study's Chinese dictionary."""
    return Segmenter(read_table(spark, data_dir, "segment_words"))


def clean_posts(
    posts: DataFrame,
    segmenter: Segmenter,
    stop_words: Sequence[str] = lexicons.ENGLISH_STOP_WORDS,
) -> DataFrame:
    """Add ``tokens`` and ``clean_text`` (the tokens joined with spaces).

    Scrubbed text containing any Chinese character is segmented by longest match, preserving case
    and stop words. Other text is lowercased and has its stop words removed. In both cases,
    single-character tokens (including Chinese particles) are dropped and synonyms are normalised.
    """
    scrubbed = posts.withColumn("_scrubbed", clean_text("text"))
    return (
        segmenter.longest_match(scrubbed, "post_id", "_scrubbed", "tokens")
        .withColumn(
            "tokens", coalesce("tokens", tokenize_english("_scrubbed", stop_words))
        )
        .withColumn("tokens", normalize_tokens("tokens"))
        .withColumn("clean_text", concat_ws(" ", "tokens"))
        .drop("_scrubbed")
    )


def add_lexicon_scores(df: DataFrame, tokens_column: str = "tokens") -> DataFrame:
    """Add the four ``LEXICON_SCORES``, normalised by token count (0 if there are no tokens)."""
    lexicon_words = (
        *lexicons.POSITIVE_WORDS,
        *lexicons.NEGATIVE_WORDS,
        *lexicons.FIRST_PERSON_WORDS,
        *lexicons.NEGATION_WORDS,
    )
    count_columns = {
        "_positive": size(filter_tokens("_listed", lexicons.POSITIVE_WORDS)),
        "_negative": size(filter_tokens("_listed", lexicons.NEGATIVE_WORDS)),
        "_personal": size(filter_tokens("_listed", lexicons.FIRST_PERSON_WORDS, True)),
        "_negating": size(filter_tokens("_listed", lexicons.NEGATION_WORDS, True)),
        "_all": expr(f"greatest(size({tokens_column}), 1)"),
    }
    return (
        df.withColumn(
            "_listed", filter_tokens(tokens_column, lexicon_words, ignore_case=True)
        )
        .withColumns(count_columns)
        .selectExpr(
            "*",
            "(_positive - _negative) / _all AS sentiment_score",
            "(_positive + _negative) / _all AS emotion_intensity",
            "_personal / _all AS first_person_ratio",
            "_negating / _all AS negative_word_ratio",
        )
        .drop("_listed", *count_columns)
    )


def add_text_statistics(posts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Clean the posts and add their length, keyword columns and lexicon scores."""
    return add_lexicon_scores(
        clean_posts(posts, segmenter)
        .withColumns(
            {
                "text_length": length("clean_text"),
                "suicide_keyword_count": count_keyword_matches("clean_text"),
            }
        )
        .selectExpr("*", "suicide_keyword_count > 0 AS has_suicide_keywords")
    )


def posts_scrub_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip symbols and URLs and shorten elongated words in every post."""
    return read_posts(spark, data_dir).select(
        "post_id", clean_text("text").alias("scrubbed_text")
    )


def posts_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise every post, remove stop words and normalise synonyms."""
    cleaned = clean_posts(read_posts(spark, data_dir), read_segmenter(spark, data_dir))
    return cleaned.selectExpr("post_id", "clean_text", "size(tokens) AS n_tokens")


def posts_segment_chinese(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment Chinese posts by maximum probability, since longest match can split incorrectly."""
    # Filter again after scrubbing: a removed URL may have contained the only Chinese characters.
    chinese_posts = (
        read_posts(spark, data_dir)
        .filter(has_chinese("text"))
        .select("post_id", clean_text("text").alias("scrubbed_text"))
        .filter(col("scrubbed_text").rlike(f"[{CHINESE_CHAR_RANGE}]"))
    )
    segmented = read_segmenter(spark, data_dir).most_probable(
        chinese_posts, "post_id", "scrubbed_text"
    )
    return segmented.drop("scrubbed_text")


def posts_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the risk keywords in the cleaned text of every post."""
    post_stats = add_text_statistics(
        read_posts(spark, data_dir), read_segmenter(spark, data_dir)
    )
    return post_stats.select("post_id", *KEYWORD_COLUMNS)


def posts_lexicon_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every post for sentiment, emotional intensity, first-person use and negation."""
    cleaned = clean_posts(read_posts(spark, data_dir), read_segmenter(spark, data_dir))
    return add_lexicon_scores(cleaned).select("post_id", *LEXICON_SCORES)


def posts_sentence_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute a sentence embedding for each cleaned post with a user-supplied pretrained encoder.

    ``model_dir`` defaults to ``<data_dir>/sentence_encoder`` and must contain ``model.onnx``
    and ``tokenizer.json``. A BERT base model produces 768-dimensional embeddings.
    """
    cleaned = clean_posts(read_posts(spark, data_dir), read_segmenter(spark, data_dir))
    model_dir = model_dir or f"{data_dir}/sentence_encoder"
    embedded = add_sentence_vectors(cleaned, "clean_text", model_dir)
    return embedded.select("post_id", "sentence_vector")
