"""Chart tables for the overview dashboard."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from moodmill.operators.columns import require_columns
from moodmill.operators.moments import cooccurrence_matrix, correlation_matrix
from moodmill.operators.staging import literal_table
from moodmill.plans.posts.preparation import PREPARED_TABLE as POSTS
from moodmill.plans.posts.reports import sentiment_line, word_cloud
from moodmill.plans.profiles.prepared import publish_prepared_tables
from moodmill.plans.questionnaire import reports
from moodmill.plans.questionnaire.preparation import PREPARED_TABLE as RESPONSES
from moodmill.session import run_concurrently
from moodmill.sources.schemas import PHQ9_ITEMS
from moodmill.sources.workspace import Workspace

log = logging.getLogger(__name__)


class Chart(NamedTuple):
    """A chart table definition: output name, source table, required columns and build function."""

    name: str
    source: str
    columns: Sequence[str]
    build: Callable[[DataFrame], DataFrame]


CHARTS = (
    Chart("score_distribution", RESPONSES, ["phq9_total"], reports.count_scores),
    Chart(
        "severity_shares",
        RESPONSES,
        ["depression_severity", "phq9_total", "core_symptoms_score"],
        reports.summarize_severity_levels,
    ),
    Chart(
        "symptom_correlation",
        RESPONSES,
        PHQ9_ITEMS,
        partial(correlation_matrix, columns=PHQ9_ITEMS),
    ),
    Chart(
        "symptom_cooccurrence",
        RESPONSES,
        PHQ9_ITEMS,
        partial(cooccurrence_matrix, columns=PHQ9_ITEMS),
    ),
    Chart("positive_top_terms", POSTS, ["class_label", "clean_text"], word_cloud),
    Chart("daily_trend", RESPONSES, ["phq_day", "phq9_total"], reports.trend_by_day),
    Chart("total_by_sex", RESPONSES, ["sex", "phq9_total"], reports.mean_total_by_sex),
    Chart(
        "sentiment_label_trend",
        POSTS,
        ["post_id", "sentiment_score", "class_label"],
        sentiment_line,
    ),
)


def refresh_charts(workspace: Workspace, charts: Sequence[Chart] = CHARTS) -> DataFrame:
    """Rebuild the chart tables from the workspace's prepared tables and list those written.

    If a chart fails, the error is logged and its previous table is kept. The other charts are
    still refreshed.
    """

    def refresh_chart(chart: Chart) -> tuple | None:
        try:
            source_df = workspace.read(chart.source)
            require_columns(source_df, chart.columns)
            published_df = workspace.publish(chart.name, chart.build(source_df))
            return chart.name, published_df.count(), len(published_df.columns)
        except Exception:
            log.exception("Chart %s was not refreshed", chart.name)
            return None

    spark = workspace.spark
    summary_rows = run_concurrently(
        spark, [partial(refresh_chart, chart) for chart in charts], len(charts)
    )
    schema = "output_name string, n_rows bigint, n_columns int"
    return literal_table(spark, filter(None, summary_rows), schema)


def dashboard_tables_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare both sources, publish the eight chart tables and return their published sizes."""
    workspace = Workspace(spark, output_dir)
    publish_prepared_tables(data_dir, workspace)
    return refresh_charts(workspace)
