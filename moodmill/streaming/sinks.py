"""A streaming query runner and Parquet sinks that apply each micro-batch exactly once."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.streaming import DataStreamWriter

from moodmill.operators.staging import literal_table
from moodmill.session import clamp_partition_count
from moodmill.sources.folders import Folder
from moodmill.sources.workspace import Workspace

Trigger = Mapping[str, object]

AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}
COMPACTION_THRESHOLD = 16
FULL_BUCKETS_SUFFIX = "-whole"
BUCKETS_FILE = "_buckets.json"


def run_streams(
    writers: Mapping[str, DataStreamWriter], workspace: Workspace, trigger: Trigger
) -> None:
    """Run the named streams from their checkpoints until all terminate or one fails."""
    checkpoint_dir = workspace.folder / "stream_checkpoints"
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", (checkpoint_dir / name).path
            )
            queries.append(checkpointed_writer.trigger(**trigger).start())
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


class AppendTable:
    """An append-only table that publishes one part per batch. Replayed batches are skipped."""

    def __init__(self, workspace: Workspace, name: str, schema: str):
        self._workspace = workspace
        self._name = name
        self._schema = schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        part = f"{self._name}/{batch_id:012d}"
        if self._workspace.current(part) is None:
            self._workspace.publish(part, df)

    def read(self) -> DataFrame:
        workspace, name = self._workspace, self._name
        parts = [f"{name}/{part}" for part in (workspace.folder / name).entries()]
        paths = [folder.path for folder in map(workspace.current, parts) if folder]
        return workspace.spark.read.schema(self._schema).parquet(*paths)


class UpsertTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Keys are hashed into buckets. The bucket count is fixed by the first batch and defaults to the
    session's parallelism. Each batch writes only a delta, and reads use the latest part for each
    key. Buckets are compacted independently once they accumulate enough parts, so the cost of a
    batch scales with the buckets it touches. Replayed batches are skipped.
    """

    def __init__(
        self,
        workspace: Workspace,
        name: str,
        schema: str,
        key: str,
        n_buckets: int | None = None,
        parts_before_compaction: int = COMPACTION_THRESHOLD,
    ):
        self._workspace = workspace
        self._name = name
        self._schema = schema
        self._key = key
        self._n_buckets = n_buckets or clamp_partition_count(workspace.spark)
        self._parts_before_compaction = parts_before_compaction
        self._last_batch = -1
        # Paths of each bucket's latest snapshot (no path if it is empty) and subsequent deltas.
        self._whole: dict[int, list[str]] = {}
        self._changes: dict[int, list[str]] = defaultdict(list)
        for part in reversed((workspace.folder / name).entries()):
            if folder := workspace.current(f"{name}/{part}"):
                self._last_batch = max(
                    self._last_batch, int(part.removesuffix(FULL_BUCKETS_SUFFIX))
                )
                self._n_buckets, buckets = json.loads(folder.read_text(BUCKETS_FILE))
                self._note(
                    folder,
                    set(buckets) - self._whole.keys(),
                    part.endswith(FULL_BUCKETS_SUFFIX),
                )
            if len(self._whole) == self._n_buckets:
                break

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has already been applied."""
        return batch_id <= self._last_batch

    def upsert(
        self, batch_id: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Delete existing rows for the keys in ``df`` or ``cleared``, then insert ``df``."""
        if self.holds(batch_id):
            return
        if self._whole:
            df = df.withColumn("_live", lit(True))
            if cleared is not None:
                df = df.unionByName(cleared.select(self._key), allowMissingColumns=True)
            df = df.withColumn("_batch", lit(batch_id).cast("bigint"))
        self._publish(batch_id, df, range(self._n_buckets), whole=not self._whole)
        self._last_batch = batch_id
        limit = self._parts_before_compaction
        if buckets_to_compact := [
            bucket for bucket, parts in self._changes.items() if len(parts) >= limit
        ]:
            self._publish(
                batch_id,
                self._read_buckets(buckets_to_compact),
                buckets_to_compact,
                whole=True,
            )
            for bucket in buckets_to_compact:
                del self._changes[bucket]

    def read(self) -> DataFrame:
        return self._read_buckets(range(self._n_buckets))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows for the keys in ``keys_df``, scanning only their buckets."""
        if not self._whole:
            return self.read()
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        ]
        distinct_keys_df = keys_df.select(self._key).distinct()
        return self._read_buckets(buckets).join(
            distinct_keys_df, self._key, "left_semi"
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(self._key), lit(self._n_buckets))

    def _read_buckets(self, buckets: Iterable[int]) -> DataFrame:
        def read_parts(
            paths_by_bucket: Mapping[int, list[str]], schema: str
        ) -> DataFrame:
            spark = self._workspace.spark
            paths = [p for n in buckets for p in paths_by_bucket.get(n, ())]
            if not paths:
                return literal_table(spark, [], schema)
            return spark.read.schema(schema).parquet(*paths)

        snapshot_df = read_parts(self._whole, self._schema)
        deltas_df = read_parts(
            self._changes, f"{self._schema}, _live boolean, _batch bigint"
        )
        latest_batch_df = deltas_df.groupBy(self._key).agg(
            F.max("_batch").alias("_batch")
        )
        upserted_df = deltas_df.filter("_live").join(
            latest_batch_df, [self._key, "_batch"], "left_semi"
        )
        unchanged_df = snapshot_df.join(latest_batch_df, self._key, "left_anti")
        return unchanged_df.select(*snapshot_df.columns).union(
            upserted_df.select(*snapshot_df.columns)
        )

    def _publish(
        self, batch_id: int, df: DataFrame, buckets: Iterable[int], whole: bool
    ) -> None:
        part = f"{self._name}/{batch_id:012d}{FULL_BUCKETS_SUFFIX if whole else ''}"
        bucketed_df = df.repartition(self._n_buckets, self._key).withColumn(
            "bucket", self._bucket()
        )
        with self._workspace.new_version(part) as folder:
            bucketed_df.write.partitionBy("bucket").parquet(folder.path)
            folder.write_text(
                BUCKETS_FILE, json.dumps([self._n_buckets, list(buckets)])
            )
        self._note(folder, buckets, whole)

    def _note(self, folder: Folder, buckets: Iterable[int], whole: bool) -> None:
        entries = set(folder.entries())
        for bucket in buckets:
            paths = [(folder / name).path for name in entries & {f"bucket={bucket}"}]
            if whole:
                self._whole[bucket] = paths
            else:
                self._changes[bucket] += paths
