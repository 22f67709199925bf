"""Small filesystem helpers over Spark's Hadoop configuration (any supported store)."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop path object and its filesystem."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def add_note(spark: SparkSession, folder: str, text: str) -> None:
    """Adds a small text to a folder of notes; readers see it whole or not at all."""
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    staged, fs = hadoop_path(spark, f"{folder}/_staged-{name}")
    out = fs.create(staged)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(staged, hadoop_path(spark, f"{folder}/{name}")[0]):
        raise RuntimeError(f"could not add a note to {folder}")


def newest_note(spark: SparkSession, folder: str) -> str | None:
    """The text added last, or None."""
    path, fs = hadoop_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    notes = sorted(n for n in names if not n.startswith(("_", ".")))
    return spark.read.text(f"{folder}/{notes[-1]}", wholetext=True).first()[0] if notes else None


def made_once(spark: SparkSession, folder: str, make: Callable[[str], object]) -> str:
    """``folder``, filled by ``make`` if it does not exist yet. It appears whole or not at all."""
    final, fs = hadoop_path(spark, folder)
    if not fs.exists(final):
        staging = f"{folder}-staging-{uuid.uuid4().hex}"
        make(staging)
        if not fs.rename(hadoop_path(spark, staging)[0], final) and not fs.exists(final):
            raise RuntimeError(f"could not publish {folder}")
    return folder
