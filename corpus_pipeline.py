"""From raw documents to token files: rules, near-duplicates, benchmark passages, mix, tokens.

Each stage reads what the one before has written, so a run that breaks off
loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statemood.catalog import table_path
from statemood.llm import contamination, line_rules, mixing, simhash, tokens
from statemood.llm.texts import kept


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves or hold little but boilerplate; cut boilerplate lines."""
    return line_rules.clean_documents(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    return simhash.first_of_groups(spark, docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items, and drop documents that hold little else."""
    return contamination.clean_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw each source's share of the words; some documents come twice."""
    return mixing.mix_documents(spark, docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids to ORC files; where each document lies in them."""
    return tokens.encode_documents(spark, docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; every stage's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
