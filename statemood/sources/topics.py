"""Message topics: a Kafka cluster, or a folder that stands in for one.

A topic record is ``(topic, partition, offset, timestamp, key, value)`` with
binary key and value, as Spark's Kafka source produces. ``FolderTopics``
keeps the same records as parquet files, one folder per write, so jobs and
tests run without a broker; ``KafkaTopics`` is the production binding (it
needs the spark-sql-kafka connector on the classpath).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemood.sources.storage import move_folder, path_exists

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType()),
])

OUT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def _as_binary(c):
    return F.when(F.col(c).isNotNull(), F.col(c).cast("binary")).alias(c)


@dataclass
class FolderTopics:
    """Topics kept as parquet record files below ``root``.

    ``publish`` writes one folder per write id. It gets its name only once it is
    whole, and the first whole write under an id stands, so a batch that failed
    after its write and runs again changes nothing that readers may have seen.
    """
    root: str

    def publish(self, records: DataFrame, write_id: str) -> None:
        """Write (topic, key, value) records; key and value may be text or binary."""
        spark, root = records.sparkSession, self.root.rstrip("/")
        target = f"{root}/write={write_id}"
        if path_exists(spark, target):
            return
        staged = f"{root}/_staged/{write_id}-{uuid.uuid4().hex[:12]}"
        records.select("topic", _as_binary("key"), _as_binary("value")).write.parquet(staged)
        move_folder(spark, staged, target)

    def read(self, spark: SparkSession) -> DataFrame:
        """All records written so far: topic, key, value, write."""
        return spark.read.schema(OUT_SCHEMA).parquet(self.root)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """A stream of the records: topic, key, value."""
        return (spark.readStream.schema("topic string, key binary, value binary")
                .option("recursiveFileLookup", "true").parquet(self.root))


@dataclass
class KafkaTopics:
    """Topics on a Kafka cluster, written and read with Spark's Kafka connector."""
    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame, write_id: str) -> None:
        out = records.select("topic", _as_binary("key"), _as_binary("value"))
        (out.write.format("kafka")
            .option("kafka.bootstrap.servers", self.bootstrap_servers)
            .options(**self.options).save())

    def subscribe(self, spark: SparkSession, topics: list[str],
                  starting_offsets: str = "earliest",
                  max_offsets_per_trigger: int | None = None) -> DataFrame:
        """A stream of records of ``topics``.

        ``starting_offsets`` applies to the first start only; afterwards the
        query's checkpoint decides. ``max_offsets_per_trigger`` bounds the
        records one micro-batch takes, so a backlog is worked off in steps.
        """
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", self.bootstrap_servers)
                  .option("subscribe", ",".join(topics))
                  .option("startingOffsets", starting_offsets))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.options(**self.options).load()


def record_files_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of topic records landed as parquet files in ``folder``.

    The file source tracks consumed files in the query checkpoint, so a
    restart continues after the last committed micro-batch.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
