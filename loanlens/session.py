"""Session settings and the shared folder the jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

_OWN_DIRS: dict[int, str] = {}


def recommended_conf(shuffle_partitions: int = 200) -> dict[str, str]:
    """Settings the jobs are written for: adaptive execution with skew handling."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # The keys of all lines ever received outgrow the heap.
        "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 200, app: str = "loanlens") -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in recommended_conf(shuffle_partitions).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for checkpoints, saved models and written tables.

    It is the cluster's ``spark.checkpoint.dir``.  Where a local session names none, a
    fresh temporary folder is made; a cluster without one is an error, since executors
    would write to their own disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        key = id(spark)
        if key not in _OWN_DIRS:
            _OWN_DIRS[key] = tempfile.mkdtemp(prefix="loanlens-")
        base = _OWN_DIRS[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base.rstrip("/")


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file``, ``folder`` or, where nothing is at ``path``, None; for any store Spark can read."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(target):
        return None
    return "folder" if store.getFileStatus(target).isDirectory() else "file"


def file_version(spark: SparkSession, path: str) -> str:
    """Length and time of change of the file at ``path``; the same as long as nobody replaces it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target)
    return f"{status.getLen()}-{status.getModificationTime()}"


def _code_tag() -> str:
    """Hash of this package's source, so outputs of one code version are never reused by another."""
    h = hashlib.sha1()
    root = Path(__file__).parent
    for path in sorted(root.rglob("*.py")):
        h.update(path.relative_to(root).as_posix().encode())
        h.update(path.read_bytes())
    return h.hexdigest()[:10]


CODE_TAG = _code_tag()


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A sub-folder of the shared folder for one job's outputs, per code version."""
    return "/".join([shared_dir(spark), f"loanlens-{CODE_TAG}", *parts])


def cut_lineage(df):
    """Checkpoint ``df`` into the shared checkpoint folder (reliable, not executor-local)."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_table(df):
    """Write ``df`` as Parquet into the shared folder and read it back.

    Like a checkpoint this cuts the lineage, but Spark then knows the table's size and can
    broadcast a small one instead of shuffling both sides of a join.
    """
    path = job_dir(df.sparkSession, "staged", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
