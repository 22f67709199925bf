"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Event calendars (hours, days, weekdays, months) are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder that holds checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and Spark runs
    in local mode is a fresh local folder created and registered; on a cluster an unset
    value is an error, because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared folder the cluster can reach"
            )
        root = tempfile.mkdtemp(prefix="basketflow-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of ``job``.

    Stream outputs are tied to the checkpoint they were written with, so every run gets
    its own folder holding both.
    """
    path = f"{work_root(spark)}/basketflow/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Location of one Parquet table in a table folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def input_key(spark: SparkSession, data_dir: str, tables: list[str], extra: str = "") -> str:
    """A short key naming derived data (a captured topic, a trained model).

    It covers the folder, each input table's total size and latest modification time,
    and ``extra`` (parameters), so changed inputs never reuse stale results.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = [data_dir.rstrip("/"), extra]
    for name in tables:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        files = fs.listFiles(path, True)
        newest = 0
        while files.hasNext():
            newest = max(newest, files.next().getModificationTime())
        parts.append(f"{name}:{summary.getLength()}:{newest}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def reliable_checkpoint(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    The data survives the loss of any executor, unlike a local checkpoint or a cache.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
