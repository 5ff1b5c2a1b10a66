"""Data quality checks and summaries for the prepared tables and their raw sources."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from moodmill.functions.sql import added
from moodmill.operators.columns import MissingInputError, require_columns
from moodmill.operators.profiling import (
    QUARTILES,
    reindex_by_key,
    describe,
    unpivot_measures,
    build_missing_conditions,
    schema_report,
)
from moodmill.operators.staging import literal_table
from moodmill.plans.posts.preparation import (
    BALANCED_TABLE,
    described_posts,
    posts_prepare,
)
from moodmill.plans.posts.text import TEXT_STATISTICS
from moodmill.plans.questionnaire.preparation import scored_responses, survey_prepare
from moodmill.session import run_concurrently
from moodmill.sources.schemas import PHQ9_ITEMS, POST_FIELDS
from moodmill.sources.tables import read_table
from moodmill.sources.workspace import Workspace

log = logging.getLogger(__name__)

PREVIEW_ROWS = 3
CHECK_SCHEMA = (
    "dataset string, n_rows bigint, users bigint, rows_per_user double, key_nulls bigint, "
    "first_ids array<bigint>"
)


class Dataset(NamedTuple):
    """A table to profile, with its loader, row ID column and required non-null columns."""

    name: str
    load: Callable[[SparkSession, str], DataFrame]
    row_id: str
    key_columns: Sequence[str]
    is_source: bool


DATASETS = (
    Dataset(
        "survey_raw",
        partial(read_table, name="survey_responses"),
        "response_id",
        PHQ9_ITEMS,
        True,
    ),
    Dataset(
        "posts_raw",
        partial(read_table, name="posts"),
        "post_id",
        tuple(POST_FIELDS),
        True,
    ),
    Dataset("survey_prepared", scored_responses, "response_id", PHQ9_ITEMS, False),
    Dataset("posts_prepared", described_posts, "post_id", TEXT_STATISTICS, False),
)


def profile_dataset(dataset: Dataset, df: DataFrame, workspace: Workspace) -> tuple:
    """Publish a dataset's schema (and a preview for raw sources), and return its report row."""
    workspace.publish(f"{dataset.name}_columns", schema_report(df).coalesce(1))
    require_columns(df, dataset.key_columns)
    preview = df.orderBy(dataset.row_id).limit(PREVIEW_ROWS)
    if dataset.is_source:
        preview = workspace.publish(f"{dataset.name}_first_rows", preview)
    first_ids = [row_id for (row_id,) in preview.select(dataset.row_id).collect()]

    missing_conditions = build_missing_conditions(df)
    user_count_sql = (
        "count(DISTINCT user_id)" if "user_id" in df.columns else "bigint(NULL)"
    )
    metrics = df.selectExpr(
        "count(*)",
        user_count_sql,
        f"try_divide(count(*), {user_count_sql})",
        added(f"count_if({missing_conditions[name]})" for name in dataset.key_columns),
    ).first()
    return (dataset.name, *metrics, first_ids)


def source_check_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report row, user and missing-value counts and the first IDs for raw and prepared datasets.

    Publishes ``<dataset>_columns`` for each, and ``<dataset>_first_rows`` for the two sources.
    A dataset that cannot be read is logged and gets a row of nulls; the others are unaffected.
    """
    workspace = Workspace(spark, output_dir)

    def check_dataset(dataset: Dataset) -> tuple:
        try:
            return profile_dataset(dataset, dataset.load(spark, data_dir), workspace)
        except (PySparkException, Py4JJavaError, MissingInputError) as error:
            log.error("Dataset %s cannot be checked: %s", dataset.name, error)
            return (dataset.name, None, None, None, None, None)

    report_rows = run_concurrently(
        spark, [partial(check_dataset, dataset) for dataset in DATASETS]
    )
    return literal_table(spark, report_rows, CHECK_SCHEMA)


def publish_prepared_tables(data_dir: str, workspace: Workspace) -> list[DataFrame]:
    """Prepare the responses and posts concurrently, and return both published tables."""
    job_args = workspace.spark, data_dir, workspace.folder.path
    jobs = [partial(survey_prepare, *job_args), partial(posts_prepare, *job_args)]
    return run_concurrently(workspace.spark, jobs)


def prepared_data_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the prepared tables and summarise the published data, one statistic per row.

    Reports PHQ-9 total score statistics for the questionnaire, and the class distribution of
    the posts before and after balancing.
    """
    workspace = Workspace(spark, output_dir)
    responses, posts = publish_prepared_tables(data_dir, workspace)
    summaries = [
        _unpivot_statistics("survey", _describe_total(responses)),
        _unpivot_statistics("posts", _class_balance(posts)),
        _unpivot_statistics(
            "posts_balanced", _class_balance(workspace.read(BALANCED_TABLE))
        ),
    ]
    return reduce(DataFrame.unionByName, summaries)


def _describe_total(responses: DataFrame) -> DataFrame:
    summary = describe(unpivot_measures(responses, ["phq9_total"]))
    return reindex_by_key(summary, "measure", ["phq9_total"], ["n_values"]).selectExpr(
        "n_values AS rows",
        "mean",
        "std",
        "min_value AS min",
        *QUARTILES,
        "max_value AS max",
    )


def _class_balance(posts: DataFrame) -> DataFrame:
    return posts.selectExpr(
        "count(*) AS rows",
        "count_if(class_label = 0) AS label_0",
        "count_if(class_label = 1) AS label_1",
        "avg(1 - class_label) AS share_0",
        "avg(class_label) AS share_1",
    )


def _unpivot_statistics(dataset_name: str, summary: DataFrame) -> DataFrame:
    cast_exprs = [f"double(`{name}`) AS `{name}`" for name in summary.columns]
    wide_summary = summary.selectExpr(f"'{dataset_name}' AS dataset", *cast_exprs)
    return wide_summary.unpivot("dataset", summary.columns, "statistic", "value")
