"""Session settings the analyses rely on.

All day and hour boundaries of the document analyses are UTC, so the session
time zone is pinned to UTC. Adaptive execution is switched on so Spark can
choose broadcast or sort-merge joins from runtime sizes, split skewed join
partitions and coalesce small shuffle partitions. Runtime Bloom filters may be
built from a filtered side of up to 64 MiB (for instance a month of alerts),
so the readings on the other side of the join are pruned during the scan,
before they are shuffled. A malformed value in a JSON document nulls only
that field (partial results), not the whole document.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the analyses depend on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting wins. Only
    when it is unset is ``fallback`` used, and without a fallback a local
    session (tests, a laptop) gets a fresh temporary folder. A cluster session
    without the setting is an error: a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        configured = fallback
        if configured is None:
            if not sc.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a shared folder")
            configured = tempfile.mkdtemp(prefix="carelytics-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, name: str, fallback: str | None = None) -> str:
    """A fresh folder below the checkpoint root, unique to this call."""
    return os.path.join(checkpoint_root(spark, fallback), f"{name}-{uuid.uuid4().hex}")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write ``df``, delete the shuffle files that this took, and read the table back."""
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the checkpoint root and read it back.

    Later steps start from the files, so a lost executor costs little, and
    Spark knows the table's true size when it chooses between broadcasting it
    and splitting a hot key's rows.
    """
    return _write(df, scratch_path(df.sparkSession, name))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created, through the Hadoop file system of its path."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


class Intermediates:
    """Tables stored on the way to a result, each deleted once nothing reads it any more.

    Only tables that this object stored are ever deleted.
    """

    def __init__(self):
        self._stored: list[tuple[DataFrame, str]] = []

    def store(self, df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(df.sparkSession, name)
        table = _write(df, path)
        self._stored.append((table, path))
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete these tables; nothing may read them afterwards."""
        for table, path in self._stored:
            if any(table is t for t in tables):
                remove_folder(table.sparkSession, path)
        self._stored = [s for s in self._stored if not any(s[0] is t for t in tables)]

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete every stored table but these."""
        self.drop(*[t for t, _ in self._stored if not any(t is k for k in tables)])


# Shuffle partition size adaptive execution aims for when it merges partitions.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def size_shuffles(spark: SparkSession, input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Start shuffles with enough partitions for ``input_bytes`` of input, and return the count.

    Adaptive execution can merge small shuffle partitions but never splits a
    large one outside joins, so the initial count has to be large enough for
    the biggest shuffle: about one partition per ``target_bytes`` of input,
    and never fewer than the session's cores. Partitions then fit executor
    memory without spilling, and small shuffles are merged back at run time.
    """
    partitions = max(spark.sparkContext.defaultParallelism, -(-int(input_bytes) // int(target_bytes)))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(int(target_bytes)))
    return partitions
