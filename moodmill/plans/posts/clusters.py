"""K-means clustering of posts by length, keywords and sentiment, with cluster risk profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, format_string

from moodmill.functions.numeric import band, encode
from moodmill.functions.text import tokenize_lowercase
from moodmill.operators.clustering import assign_clusters, fit_kmeans
from moodmill.operators.moments import add_principal_components, standardize
from moodmill.operators.ordering import top_n_per_group
from moodmill.operators.profiling import add_share, reindex_by_key
from moodmill.operators.staging import materialize, materialize_as_parquet
from moodmill.plans.posts.preparation import PREPARED_TABLE, described_posts
from moodmill.plans.posts.reports import CLOUD_TERMS
from moodmill.sources.workspace import Workspace

CLUSTERED_TABLE = "clustered_posts"
N_CLUSTERS = 3
N_STARTS = 30
FEATURES = (
    "text_length",
    "suicide_keyword_count",
    "sentiment_score",
    "emotion_intensity",
)
STANDARD_FEATURES = tuple(f"{name}_standard" for name in FEATURES)

# Risk is medium above a positive share of 0.3 and high above 0.5. A high-risk cluster whose
# posts average under 80 characters is flagged as acute.
TIER_EDGES = (0.3, 0.5)
TIERS = ("low", "medium", "high")
ACUTE_LENGTH = 80
RECOMMENDATIONS = {
    "acute": "Short, direct posts point to an acute crisis; reach out at once.",
    "high": "Assess these authors first.",
    "medium": "Follow up at regular intervals.",
    "low": "Offer general mental-health information.",
}


def cluster_posts(prepared: DataFrame) -> DataFrame:
    """Add the ``STANDARD_FEATURES`` and ``optimized_cluster``. Scans the input several times."""
    scaled = standardize(prepared, FEATURES, "_standard")
    model = fit_kmeans(scaled, STANDARD_FEATURES, N_CLUSTERS, N_STARTS)[N_CLUSTERS]
    return assign_clusters(
        scaled, STANDARD_FEATURES, model.centres, "optimized_cluster"
    )


def clustered_posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Run ``cluster_posts`` on all prepared posts, retaining ``columns``, without publishing."""
    posts = described_posts(spark, data_dir).select("post_id", *columns, *FEATURES)
    return cluster_posts(materialize_as_parquet(posts))


def build_risk_profiles(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size, length and keyword statistics, positive share and risk tier."""
    profiles = (
        clustered.filter("optimized_cluster IS NOT NULL")
        .groupBy(col("optimized_cluster").alias("cluster"))
        .agg(
            expr("count(*) AS n_posts"),
            expr("avg(text_length) AS length_mean"),
            expr("stddev_samp(text_length) AS length_std"),
            expr("avg(suicide_keyword_count) AS keywords_mean"),
            expr("stddev_samp(suicide_keyword_count) AS keywords_std"),
            expr("avg(class_label) AS positive_share"),
        )
    )
    zero_fill_columns = ["n_posts", "length_mean", "keywords_mean", "positive_share"]
    return (
        reindex_by_key(profiles, "cluster", range(N_CLUSTERS), zero_fill_columns)
        .withColumn(
            "risk_tier", band("positive_share", TIER_EDGES, TIERS, upper_closed=True)
        )
        .withColumn(
            "acute", expr(f"risk_tier = 'high' AND length_mean < {ACUTE_LENGTH}")
        )
    )


def describe_risk_profiles(profiles: DataFrame) -> DataFrame:
    """Build a text summary of each cluster, ranked in ``line_no`` by descending risk."""
    interpretation = format_string(
        "Cluster %d (%s risk): %.0f characters and %.1f risk keywords per post, %.1f%% at risk. %s",
        *("cluster", "risk_tier", "length_mean", "keywords_mean"),
        col("positive_share") * 100,
        encode("case", RECOMMENDATIONS),
    )
    return (
        top_n_per_group(
            profiles, [], [desc("positive_share"), "cluster"], N_CLUSTERS, "line_no"
        )
        .withColumn("case", expr("if(acute, 'acute', risk_tier)"))
        .select(
            "line_no", "cluster", "risk_tier", interpretation.alias("interpretation")
        )
    )


def posts_cluster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group the prepared posts into three clusters and publish ``clustered_posts``.

    Also publishes ``post_cluster_sizes``. Reuses ``prepared_posts`` if it exists in the output
    directory; otherwise computes only the required columns from the raw posts.
    """
    workspace = Workspace(spark, output_dir)
    columns = ["post_id", "class_label", *FEATURES]
    if workspace.current(PREPARED_TABLE):
        clustered = cluster_posts(workspace.read(PREPARED_TABLE).select(*columns))
    else:
        clustered = clustered_posts(spark, data_dir, "class_label")
    published = workspace.publish(
        CLUSTERED_TABLE, clustered.select(*columns, "optimized_cluster")
    )
    cluster_sizes = published.groupBy("optimized_cluster").agg(
        expr("count(*) AS n_posts")
    )
    workspace.publish("post_cluster_sizes", cluster_sizes, "csv")
    return published


def posts_cluster_risk_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the published post clusters and assign risk tiers by share of at-risk posts.

    Also publishes ``cluster_risk_table`` (rounded to four decimals) and
    ``cluster_interpretations``.
    """
    workspace = Workspace(spark, output_dir)
    profiles = materialize(
        build_risk_profiles(posts_cluster(spark, data_dir, workspace.folder.path))
    )
    rounded = {
        name: F.round(name, 4) for name, dtype in profiles.dtypes if dtype == "double"
    }
    tables = {
        "cluster_risk_table": profiles.withColumns(rounded),
        "cluster_interpretations": describe_risk_profiles(profiles),
    }
    workspace.publish_all(tables, "csv")
    return profiles


def cluster_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most frequent words in each post cluster, for per-cluster word clouds."""
    counts = (
        clustered_posts(spark, data_dir, "clean_text")
        .withColumn("term", explode(tokenize_lowercase("clean_text")))
        .groupBy(col("optimized_cluster").alias("cluster"), "term")
        .agg(expr("count(*) AS occurrences"))
    )
    shares = add_share(materialize(counts), ["cluster"], "occurrences")
    order_by = [desc("occurrences"), "term"]
    top_terms = top_n_per_group(shares, ["cluster"], order_by, CLOUD_TERMS, "term_rank")
    return top_terms.select("cluster", "term", "term_rank", "occurrences", "share")


def posts_cluster_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's first two principal components and its cluster, for plotting."""
    projected = add_principal_components(
        clustered_posts(spark, data_dir), STANDARD_FEATURES
    )
    return projected.select("post_id", "pc1", "pc2", "optimized_cluster")
