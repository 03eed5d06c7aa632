"""Session settings and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the conversion relies on: adaptive execution (runtime join choice,
# partition coalescing, skew splitting), UTC timestamps and streaming state on disk.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Intermediate folders made since the innermost ``intermediate_tables`` block began; null outside any.
_INTERMEDIATE: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def build_session(master: str | None = None, app_name: str = "rollcall", conf: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When it is unset and Spark runs in local mode, where the local disk is
    shared by every task, a fresh folder is made and registered.  On a cluster
    an unset folder is an error: machine-local folders are not shared.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="rollcall-checkpoints-")
        spark.sparkContext.setCheckpointDir(d)
        return d
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's files."""
    return f"{checkpoint_root(spark).rstrip('/')}/rollcall-{purpose}-{uuid.uuid4().hex}"


def intermediate_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder for tables that only the running work reads; ``intermediate_tables`` removes it."""
    path = new_work_dir(spark, purpose)
    made = _INTERMEDIATE.get()
    if made is not None:
        made.append(path)
    return path


@contextmanager
def intermediate_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables that the block made when it ends, also by an error.

    Results must be written or collected inside the block: a DataFrame that still reads
    such a table fails afterwards.  Folders named by the caller stay.
    """
    made: list[str] = []
    before = _INTERMEDIATE.set(made)
    try:
        yield
    finally:
        _INTERMEDIATE.reset(before)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, for a ``repartition`` whose parts Spark must not merge.

    Merged parts are sized by their compressed bytes, which can be a tenth of what a task then sorts.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet to a fresh folder under the checkpoint root and read it back.

    Its lineage is cut, lost executors don't matter, and the optimizer sees its size.
    """
    path = intermediate_dir(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
