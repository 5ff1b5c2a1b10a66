"""Command-line entry point: ``python -m moodmill JOB DATA_DIR [OUTPUT_DIR]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from moodmill import jobs
from moodmill.plans.labels import apply_chinese_labels
from moodmill.session import build_session
from moodmill.sources.workspace import Workspace

JOB_OPTIONS = ("user_id", "file_format")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, publish its result if an output directory is given, and show the first rows."""
    job_help = (
        f"  {name}: {getattr(jobs, name).__doc__.splitlines()[0]}"
        for name in jobs.__all__
    )
    parser = argparse.ArgumentParser(
        prog="moodmill",
        description="Run a job or report over the study's tables.",
        epilog="jobs:\n" + "\n".join(job_help),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs.__all__, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "data_dir", help="folder with the source tables, as <name>.parquet"
    )
    parser.add_argument(
        "output_dir", nargs="?", help="folder in which tables are published"
    )
    parser.add_argument(
        "--master", help="Spark master, unless the Spark settings name one"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--chinese", action="store_true", help="print Chinese display labels"
    )
    parser.add_argument(
        "--user-id", type=int, help="follow only this user (user_trend)"
    )
    parser.add_argument(
        "--file-format",
        choices=["parquet", "csv"],
        help="for survey_prepare and posts_prepare",
    )
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: value
        for name in JOB_OPTIONS
        if (value := getattr(args, name)) is not None
    }
    if unsupported := job_kwargs.keys() - job_params.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unsupported))}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("moodmill").setLevel(logging.INFO)
    spark = build_session(args.master)
    if "output_dir" in job_params:
        result = job(spark, args.data_dir, args.output_dir, **job_kwargs)
    else:
        result = job(spark, args.data_dir, **job_kwargs)
        if args.output_dir:
            result = Workspace(spark, args.output_dir).publish(args.job, result)
    (apply_chinese_labels(result) if args.chinese else result).show(
        args.show, truncate=40
    )


if __name__ == "__main__":
    main()
