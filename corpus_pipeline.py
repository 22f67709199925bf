"""Cleans a web corpus for training, stage by stage over the documents table.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents the stage before it
kept. All but the last return the columns of ``documents``; the last adds how many copies of
each document enter the training mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm.decontamination import benchmark_overlaps
from basketflow.llm.lines import drop_common_lines
from basketflow.llm.mixing import mix_sources
from basketflow.llm.near_duplicates import near_duplicates
from basketflow.llm.quality import judge, measure
from basketflow.session import run_folder
from basketflow.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject.

    The measured documents are written once, because the rules read them twice: for the
    limits and for the verdicts.
    """
    path = f"{run_folder(spark, 'quality_rules')}/measured"
    measure(docs).write.parquet(path)
    return judge(spark.read.parquet(path)).filter("kept").select(docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops lines that many documents share, and keeps ``n_chars`` true."""
    return drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each class of near duplicates.

    Rows that share a doc_id stay or go together; rows without one stay.
    """
    others = near_duplicates(docs).filter("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold benchmark items."""
    leaks = benchmark_overlaps(docs, read_table(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``copies``, how often each document enters the mix, and drops those that do not.

    Rows that share a doc_id, or have none, enter equally often.
    """
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("copies")).filter("copies > 0")
    return docs.drop("copies").join(copies, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicate_removal),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder.

    Every stage's result is written to the shared work folder, so a lost executor costs at
    most the stage it was working on.
    """
    docs = read_table(spark, data_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
