"""Spark session utilities: configuration, checkpointing, parallelism and code distribution."""

from __future__ import annotations

import gc
import io
import math
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

from moodmill.sources.folders import Folder

Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# For very wide projections: the JVM interprets methods above this size instead of JIT-compiling.
CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

BROADCAST_BLOCK_SETTING = "spark.broadcast.blockSize"
SMALL_BROADCAST_BLOCK = "128k"

_shipped_to = WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; any other session also works."""
    builder = SparkSession.builder.appName("moodmill")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if original_settings[key] != settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_settings[key])


@contextmanager
def small_broadcast_blocks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the broadcast block size, unless it is explicitly configured.

    Use this for jobs with many short stages. Every stage broadcasts its task, and Spark
    allocates a full block for it, 4 MB by default. At dozens of stages per second, these nearly
    empty buffers grow the JVM heap to its maximum size.
    """
    # ``spark.conf`` rejects SparkContext settings, and ``getConf`` returns only a copy.
    jvm_conf = spark.sparkContext._jsc.sc().conf()
    if jvm_conf.contains(BROADCAST_BLOCK_SETTING):
        yield
        return
    jvm_conf.set(BROADCAST_BLOCK_SETTING, SMALL_BROADCAST_BLOCK)
    try:
        yield
    finally:
        jvm_conf.remove(BROADCAST_BLOCK_SETTING)


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir`` and make sure checkpoints go there.

    Only a local session may fall back to its own staging folder, which Spark removes when the
    session ends: on a cluster, other machines could not read it.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = f"file:{SparkFiles.getRootDirectory()}/moodmill"
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installation."""
    with _ship_lock:
        if spark.sparkContext in _shipped_to:
            return
        package_path = Path(__file__).parent
        archive_name = f"moodmill-{uuid.uuid4().hex}.zip"
        # If the package is not a directory, it was submitted as an archive and is already shipped.
        if package_path.is_dir():
            buffer = io.BytesIO()
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in package_path.rglob("*.py"):
                    archive.writestr(
                        str(source.relative_to(package_path.parent)),
                        source.read_bytes(),
                    )
            # A local session has its own staging directory, which is removed on shutdown.
            staging_dir = f"file:{SparkFiles.getRootDirectory()}"
            folder = (
                Folder(
                    spark,
                    staging_dir if _is_local(spark) else resolve_checkpoint_dir(spark),
                )
                / "code"
            )
            spark.sparkContext.addPyFile(
                folder.write_bytes(archive_name, buffer.getvalue())
            )
        _shipped_to.add(spark.sparkContext)


@cache
def freeze_worker_gc() -> None:
    """Exclude the worker's existing objects from garbage collection, on the first call only.

    Call this from the tasks of jobs with many short stages. A Python worker collects garbage
    after every task, and traversing the imported modules takes longer than a short task.
    """
    gc.freeze()


def clamp_partition_count(spark: SparkSession, requested: float = math.inf) -> int:
    """Round ``requested`` up and clamp it between 1 and the session's configured parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return max(1, math.ceil(min(requested, max_partitions)))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 4
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
