"""Session settings and the shared folder that jobs write state and tables to."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# shuffle sizes from runtime statistics and splits skewed join partitions
# (one crawler account or ad can hold a large share of all rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Files written by DataFrame.checkpoint() go away once the frame is unreachable.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # Streaming state (running ad totals) lives in RocksDB with changelog
    # checkpoints, so state larger than memory survives and commits are cheap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "shoplens",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, job state and lineage-cutting tables live here so
    that they survive the loss of any executor.  On a cluster the folder must
    be set by the deployment.  Only a single-machine ``local`` session
    without one gets a fresh scratch folder, since there every task shares
    the one machine's disk.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "before running stateful or checkpointing jobs"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder when it has no directory yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique sub-folder of the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def delete_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Temporarily set ``spark.sql.shuffle.partitions`` (``None`` leaves it alone).

    A streaming query copies the session's settings when it starts and keeps
    its state partition count in the checkpoint, so wrapping ``start()`` fixes
    the state layout of a new query without changing the caller's session.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def partitions_for(spark: SparkSession, rows: int, most: int) -> int:
    """Shuffle partitions of about ``most`` rows each, and as many as the session is set to at least."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // most))


@contextmanager
def arrow_batch_rows(spark: SparkSession, n: int):
    """Temporarily send ``n`` rows at a time to Python, for rows that hold much each."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Temporarily delete the shuffle files of each query when it ends, not when Spark's driver next collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def state_partitions(spark: SparkSession, requested: int | None = None) -> int:
    """State partitions for a new stream: as requested, else one per core of the cluster."""
    return requested or max(1, spark.sparkContext.defaultParallelism)


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Temporarily choose the state store that ``transformWithState`` needs, whatever the session is set to.

    Like :func:`shuffle_partitions`, to wrap ``start()``.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    previous = spark.conf.get(key)
    spark.conf.set(key, RECOMMENDED_CONF[key])
    try:
        yield
    finally:
        spark.conf.set(key, previous)
