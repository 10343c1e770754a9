"""Session helpers: settings the jobs rely on and the shared work folder.

Stage tables, checkpoints and streaming progress are written below the folder
named by ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage visible to every executor; the jobs never fall back to a local
temporary folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects.  ANSI mode stays on; the code guards its own
# divisions.  Adaptive execution re-plans joins from runtime sizes, coalesces
# small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs rely on (session-level only)."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static options cannot be changed on a live session
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stage tables.

    Read from ``spark.checkpoint.dir``; an error is raised when it is unset,
    because a local fallback would silently break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at shared storage "
            "(for example an HDFS or object-store folder)")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for stage tables of one job."""
    return "/".join([checkpoint_root(spark), "cartwise", *parts])


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared folder for one run's scratch."""
    return work_path(spark, "scratch", f"{name}-{uuid.uuid4().hex[:12]}")


def new_version(path: str) -> str:
    """A new folder below ``path`` for one write; the names sort by time.

    Jobs never replace or delete what an earlier run wrote: every write goes to
    a folder of its own, and readers choose among the complete ones.
    """
    return f"{path}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write has ended, sorted by name."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back: later
    steps start from the files, also after executors are lost."""
    spark = df.sparkSession
    path = fresh_work_path(spark, name)
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    _paths[out] = path
    return out


_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def discard(*dfs: DataFrame) -> None:
    """Delete tables written by ``stored`` that nothing reads any more."""
    for df in dfs:
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_paths.pop(df))
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df):
    """Materialise ``df`` to the reliable checkpoint folder and return it.

    Used by iterative algorithms so that plans do not grow with every epoch;
    the checkpoint survives executor loss, unlike a local checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df, previous=None):
    """Persist ``df`` (memory, spilling to disk) and compute it now.

    Iterative jobs call this once per epoch so that the next epoch reads the
    stored result instead of replaying the whole chain; lineage is still cut
    with ``cut_lineage`` every few epochs, so a lost executor replays only a
    short stretch.  ``previous`` is released once the new result exists.
    """
    from pyspark import StorageLevel
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    for old in (previous or []):
        if old is not None:
            old.unpersist()
    return df
