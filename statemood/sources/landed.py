"""Landed scraper output: run listings and dataset item arrays as JSON files.

Run listings are JSON documents ``{"data": {"items": [...]}}``, one per poll,
named ``<poll_id>.json`` in a folder per subject (``name=<subject>``).
Dataset items are JSON arrays, one file ``<dataset_id>.json`` per dataset;
the position in the array is part of a post's identity. Elements are counted per
part of a file first, so that each task knows the position of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemood.operators.joins import measured

RUN_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("startedAt", T.StringType()), T.StructField("defaultDatasetId", T.StringType()),
])
LISTING_SCHEMA = T.StructType([T.StructField("data", T.StructType([
    T.StructField("total", T.IntegerType()),
    T.StructField("items", T.ArrayType(RUN_SCHEMA)),
]))])

AUTHOR_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("userName", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("createdAt", T.StringType()), T.StructField("followers", T.IntegerType()),
    T.StructField("location", T.StringType()),
])
ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("createdAt", T.StringType()),
    T.StructField("text", T.StringType()), T.StructField("likeCount", T.IntegerType()),
    T.StructField("retweetCount", T.IntegerType()), T.StructField("author", AUTHOR_SCHEMA),
])


def read_run_listings(spark: SparkSession, path: str) -> DataFrame:
    """One row per listed run, in order: poll_id, name, item_index, dataset_id, run_status."""
    docs = (spark.read.schema(LISTING_SCHEMA).option("multiLine", "true").json(path)
            .select("name", "data", F.col("_metadata.file_name").alias("_file")))
    poll_id = F.regexp_extract("_file", r"^([0-9]+)\.json$", 1).try_cast("bigint")
    runs = docs.where(F.col("data").isNotNull()).select(
        poll_id.alias("poll_id"), "name",
        F.posexplode(F.col("data.items")).alias("item_index", "run"))
    return runs.select("poll_id", "name", F.col("item_index").cast("int").alias("item_index"),
                       F.col("run.defaultDatasetId").alias("dataset_id"),
                       F.col("run.status").alias("run_status"))


def dataset_file_id(file_name) -> F.Column:
    return F.regexp_extract(file_name, r"^(.*)\.json$", 1)


def _lines(spark: SparkSession, path: str, wanted: DataFrame | None, modified_after: str | None) -> DataFrame:
    """Lines of the dataset files: dataset_id, block (where the task's part of the file starts), row, value.

    ``row`` rises by one from line to line of a block.
    """
    reader = spark.read.option("lineSep", "\n")
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    lines = reader.text(path).select(
        dataset_file_id(F.col("_metadata.file_name")).alias("dataset_id"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"), "value")
    return lines if wanted is None else lines.join(wanted.select("dataset_id").distinct(), "dataset_id", "left_semi")


def _element() -> Column:
    """A line without the array's own brackets and commas."""
    return F.btrim("value", F.lit("[], \t\r"))


def _blocks(lines: DataFrame) -> DataFrame:
    """Each block's first element row and position, and whether its file has one element a line (``by_line``).

    Such a file opens and closes one array, has a comma between elements, and
    each of its elements is a JSON object of its own.
    """
    around = F.when(_element() == "", F.col("value")).otherwise(F.concat(
        F.regexp_extract("value", r"^[\[,\s]*", 0), F.regexp_extract("value", r"[\],\s]*$", 0)))
    alone = F.from_json(F.concat(F.lit("["), _element(), F.lit("]")), "array<struct<id:string>>")
    marks = lines.select("dataset_id", "block", F.when(_element() != "", F.col("row")).alias("row"),
                         F.coalesce(F.size(alone) == 1, F.lit(False)).alias("whole"),
                         *[(F.length(around) - F.length(F.replace(around, F.lit(mark), F.lit("")))).alias(name)
                           for name, mark in (("opened", "["), ("closed", "]"), ("commas", ","))])
    blocks = marks.groupBy("dataset_id", "block").agg(
        F.min("row").alias("first_row"), F.max("row").alias("last_row"), F.count("row").alias("elements"),
        F.bool_and(F.col("whole") | F.col("row").isNull()).alias("whole"),
        *[F.sum(name).alias(name) for name in ("opened", "closed", "commas")])
    file = Window.partitionBy("dataset_id")
    n = F.sum("elements").over(file)
    no_gaps = (F.col("elements") == 0) | (F.col("last_row") - F.col("first_row") + 1 == F.col("elements"))
    by_line = (F.bool_and(F.col("whole") & no_gaps).over(file) & (F.sum("opened").over(file) == 1)
               & (F.sum("closed").over(file) == 1) & (F.sum("commas").over(file) == F.greatest(n - 1, F.lit(0))))
    before = F.sum("elements").over(file.orderBy("block")) - F.col("elements")
    return blocks.select("dataset_id", "block", "first_row", before.alias("first_pos"), by_line.alias("by_line"))


def _whole_files(lines: DataFrame, blocks: DataFrame) -> DataFrame:
    """dataset_id and items of the files that don't have one element a line; items are null where it is no JSON array."""
    others = blocks.where("NOT by_line").select("dataset_id").distinct()
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "row", "value"))),
                                    lambda line: line["value"]), "\n")
    return (lines.join(others, "dataset_id", "left_semi").groupBy("dataset_id").agg(text.alias("text"))
            .select("dataset_id", F.from_json("text", T.ArrayType(ITEM_SCHEMA)).alias("items")))


def broken_datasets(spark: SparkSession, path: str, wanted: DataFrame | None = None,
                    modified_after: str | None = None) -> DataFrame:
    """dataset_id of the files that are no whole JSON array, such as truncated ones.

    Leave their fetches out of an ingest run (``successful_fetches``), and the
    datasets stay pending until their files are downloaded again.
    """
    lines = _lines(spark, path, wanted, modified_after)
    return _whole_files(lines, _blocks(lines)).where("items IS NULL").select("dataset_id")


def successful_fetches(fetches: DataFrame, broken: DataFrame) -> DataFrame:
    """The fetch log without the datasets whose files turned out broken."""
    return fetches.join(broken.distinct(), "dataset_id", "left_anti")


def read_dataset_items(spark: SparkSession, path: str, wanted: DataFrame | None = None,
                       modified_after: str | None = None) -> DataFrame:
    """Posts of the dataset files at ``path``, in array order, author flattened.

    ``wanted`` (a ``dataset_id`` column) limits the result to those datasets.
    ``modified_after`` (such as '2024-02-01T00:00:00') skips older files before
    they are opened. Broken files give no posts; ``broken_datasets`` lists them.

    Files with one element a line, as scrapers write them, are read in parts by
    several tasks; others are put together in one.
    """
    lines = _lines(spark, path, wanted, modified_after)
    blocks, _ = measured(_blocks(lines), "dataset-blocks")
    by_line = lines.where(_element() != "").join(blocks.where("by_line"), ["dataset_id", "block"]).select(
        "dataset_id", (F.col("first_pos") + F.col("row") - F.col("first_row")).alias("pos"),
        F.from_json(_element(), ITEM_SCHEMA).alias("item"))
    elements = by_line.unionByName(_whole_files(lines, blocks).select(
        "dataset_id", F.posexplode("items").alias("pos", "item")))
    a = "item.author."
    return elements.select(
        "dataset_id", F.col("pos").cast("int").alias("pos"),
        F.col("item.id").alias("id"), F.col("item.createdAt").alias("createdAt"),
        F.col("item.text").alias("text"), F.col("item.likeCount").alias("likeCount"),
        F.col("item.retweetCount").alias("retweetCount"),
        F.col(a + "id").alias("author_id"), F.col(a + "userName").alias("author_userName"),
        F.col(a + "name").alias("author_name"),
        F.col(a + "description").alias("author_description"),
        F.col(a + "createdAt").alias("author_createdAt"),
        F.col(a + "followers").alias("author_followers"),
        F.col(a + "location").alias("author_location"))


def nested_items(flat: DataFrame) -> DataFrame:
    """Flattened dataset items back in the raw shape (author as a struct)."""
    author = F.struct(*[F.col(f"author_{f.name}").alias(f.name) for f in AUTHOR_SCHEMA.fields])
    has_author = reduce(lambda a, b: a | b, [F.col(f"author_{f.name}").isNotNull()
                                             for f in AUTHOR_SCHEMA.fields])
    return flat.select("dataset_id", "pos", "id", "createdAt", "text", "likeCount",
                       "retweetCount", F.when(has_author, author).alias("author"))
