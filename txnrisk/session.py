"""Session helpers: a tuned session for batch runs and a shared work folder.

Jobs that must survive the loss of an executor cut their lineage by writing to
the folder the cluster names in ``spark.checkpoint.dir``; the same folder holds
job outputs (prediction CSVs, streaming checkpoints and upsert tables) when the
caller gives no explicit path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "txnrisk",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured for the scoring jobs.

    Adaptive execution re-plans joins at run time (broadcast when a side is
    measured small, split skewed partitions of hub accounts) and coalesces
    small shuffle partitions. RocksDB keeps streaming state off the JVM heap.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _local_master(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context (``spark.checkpoint.dir``). When none is set
    and the session runs in local mode, a fresh temporary folder is registered;
    on a cluster an unset folder is an error, since a machine-local folder
    would not survive the loss of that machine.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if _local_master(spark):
        root = tempfile.mkdtemp(prefix="txnrisk-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder on shared storage "
        "so that jobs can write intermediate tables that survive executor loss")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a table feeds several actions (model fitting reads the feature
    table many times): a lost executor then re-reads the written copy instead
    of recomputing every shuffle upstream.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a query's shuffle files as soon as the query ends.

    They otherwise stay until the driver collects garbage, so those of a job
    that writes several tables in turn would all be on disk at once.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and see the
    same rows however often they run. The files are columnar, so they take far
    less room than those of :func:`reliable_checkpoint`.
    """
    path = new_work_dir(df.sparkSession, name)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_by(df: DataFrame, *keys: str) -> DataFrame:
    """Keep ``df`` on the executors, dealt out by ``keys``.

    Later joins on all of these keys move only the other side. Unpersist the
    result when the last of them has run.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kept = df.repartition(parts, *keys).persist()
    kept.count()
    return kept
