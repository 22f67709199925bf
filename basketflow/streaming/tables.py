"""Result tables that a stream keeps up to date.

A running total is an ordinary aggregation over the stream: Spark's state store holds the
totals, and each micro-batch delivers the rows that it changed. They are appended to a table,
one ``batch_id`` partition per micro-batch, and the newest row of a key is its current one. A
batch that is replayed after a failure overwrites its own partition and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from basketflow.sources.files import exists, hadoop_path

STATE = "spark.sql.streaming.stateStore"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILES = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@dataclass(frozen=True)
class StreamFolder:
    """Where a query keeps its result rows and its checkpoint. They belong together: batch
    numbers start again with a new checkpoint."""

    path: str

    @property
    def rows(self) -> str:
        return f"{self.path}/rows"

    @property
    def checkpoint(self) -> str:
        return f"{self.path}/checkpoint"


@contextmanager
def query_settings(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Settings for the state and the checkpoint of a query that is started inside.

    Every micro-batch opens and commits every partition of the state, also those it has no rows
    for. So there is one partition per core at most, not one per shuffle partition of a large
    batch job. RocksDB keeps several values per key, which operators with state of their own
    need, and with a change log a commit writes only what the batch changed. A query that
    resumes keeps the partitions and the store it began with.

    A micro-batch adds a few checkpoint files, and one per state partition. On a mounted folder
    Spark's default way starts several processes to write each of them, which takes longer than
    the writing; a plain rename is as safe there. Other stores keep the default.
    """
    shuffle = "spark.sql.shuffle.partitions"
    settings = {
        shuffle: str(min(int(spark.conf.get(shuffle)), spark.sparkContext.defaultParallelism)),
        f"{STATE}.providerClass": ROCKSDB,
        f"{STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if hadoop_path(spark, checkpoint)[1].getScheme() == "file":
        settings[FILE_MANAGER] = PLAIN_FILES
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def write_batch(rows: DataFrame, root: str, batch_id: int) -> str:
    """Writes one micro-batch's rows, replacing an earlier attempt; returns their folder.

    The rows of a micro-batch are bounded by its messages, so they go to one file. Adaptive
    execution, which would merge small files, is off in a stream.
    """
    path = f"{root}/batch_id={batch_id}"
    rows.repartition(1).write.mode("overwrite").parquet(path)
    return path


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of all micro-batches with their ``batch_id``; none before the first batch."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0))
    return spark.read.schema(schema).option("basePath", root).parquet(f"{root}/batch_id=*")


def keep_current(totals: DataFrame, folder: StreamFolder, trigger: str | None = None) -> StreamingQuery:
    """Keeps a table of ``totals``, an aggregation over a stream, up to date.

    ``trigger`` is a processing-time interval; without one the query ends when all messages
    that are there have been read.
    """
    writer = totals.writeStream.outputMode("update").option("checkpointLocation", folder.checkpoint)
    writer = writer.trigger(processingTime=trigger) if trigger else writer.trigger(availableNow=True)
    writer = writer.foreachBatch(lambda batch, batch_id: write_batch(batch, folder.rows, batch_id) and None)
    with query_settings(totals.sparkSession, folder.checkpoint):
        return writer.start()


def current_rows(spark: SparkSession, totals: DataFrame, folder: StreamFolder, keys: list[str]) -> DataFrame:
    """The table that ``keep_current`` keeps for ``totals``, whose grouping columns are ``keys``."""
    values = [c for c in totals.columns if c not in keys]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_row")
    return read_batches(spark, folder.rows, totals.schema).groupBy(*keys).agg(newest).select(
        *[c if c in keys else f"_row.{c}" for c in totals.columns]
    )
