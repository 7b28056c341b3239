"""From raw documents to a mixed training corpus.

Each stage works on all that the one before it kept, and its result is written
as Parquet and read again, so a lost executor or a rerun repeats one stage at
most. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.llm.decontamination import without_leaks
from taxlens.llm.mixing import mix_sources
from taxlens.llm.near_duplicates import without_near_duplicates
from taxlens.llm.secret_scan import without_secrets
from taxlens.llm.texts import read_table
from taxlens.llm.toxicity import THRESHOLD, score_toxicity, toxicity_model
from taxlens.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir), out="__toxicity")
    return scored.where(F.col("__toxicity") < THRESHOLD).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials masked."""
    return without_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed to their target weights, in blocks."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each stage's table stays in the shared folder for inspection."""
    docs, out = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
