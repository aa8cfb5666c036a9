"""Access to the input tables, stored as one parquet table per name in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "scrape_runs", "dataset_status", "dataset_fetches", "tweet_items",
    "tweet_archive", "geo_hits", "us_states", "history_csv", "topic_messages",
    "noun_lexicon", "noun_exceptions", "labelled_posts",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy handles on the tables of one folder: ``Tables(spark, f).geo_hits``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
