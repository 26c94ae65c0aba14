"""Session construction and the shared working folder for job outputs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # A checkpoint goes when nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "tollgate", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs assume.

    Times are epoch milliseconds throughout, so the session time zone only
    matters for display; it is pinned to UTC anyway.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    This is ``spark.checkpoint.dir``.  On a cluster it must be set and name
    storage that every executor can reach; without it this raises an error.
    Only a local session, which has one machine, gets a new local folder,
    which goes when Python ends.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tollgate-")
        spark.conf.set("spark.checkpoint.dir", root)
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``, on whatever storage it names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move what this run wrote at ``source``, if anything, to ``target``, which is not there yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    storage = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(path(source)):
        return
    storage.mkdirs(path(target).getParent())
    if not storage.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path, unique to this call, under the shared working folder."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def written(rows: DataFrame, path: str) -> DataFrame:
    """Write rows and read them back: like a checkpoint, but in a compressed form that takes far less room."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``new_run_dir`` named and that this run has written and read."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
