"""Streams that move records: the raw topic feed and the CSV history replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from statemood.plans.backfill import as_records, backfill_messages
from statemood.sources.csv_posts import read_posts_csv
from statemood.sources.topics import FolderTopics, KafkaTopics


FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def readable_records(records: DataFrame) -> DataFrame:
    """Topic records with the value decoded from UTF-8 (null stays null)."""
    return records.select("topic", "partition", "offset", "timestamp",
                          F.col("value").cast("string").alias("value"))


def start_topic_copy(records: DataFrame, out_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Copy every topic record, value as text, to a parquet folder.

    Spark's file sink commits each micro-batch in its metadata log, and the
    source offsets in the checkpoint, so a restart continues after the last
    committed batch and no record is written twice.
    """
    return (readable_records(records).writeStream.queryName("topic-copy")
            .format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def start_csv_backfill(spark: SparkSession, csv_dir: str, states: DataFrame,
                       topics: FolderTopics | KafkaTopics, checkpoint: str,
                       files_per_batch: int = 1, trigger: dict | None = None) -> StreamingQuery:
    """Replay CSV files landing in ``csv_dir`` as post messages, a few files per batch.

    Consumed files are tracked in the checkpoint, so a restart neither skips
    nor repeats a file and files added later are picked up once. The stream
    itself carries only the files' paths; a batch reads its files by header.
    """
    stream = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
              .option("maxFilesPerTrigger", str(files_per_batch)).load(csv_dir).select("path"))

    def write(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r["path"] for r in batch.collect())
        messages = backfill_messages(read_posts_csv(spark, paths), states)
        topics.publish(as_records(messages), f"backfill-{batch_id:012d}")

    return (stream.writeStream.queryName("csv-backfill").foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())
