"""Historical posts from CSV files, read by header name.

Quoted cells may hold commas, quotes and newlines, so files are parsed whole
(multi-line mode parallelises per file); plain files beyond ``PART_BYTES`` are
read in parts, whose quotes tell where records start. Files may order their columns
differently and have any number of them: the header line of each file is read
first, and files with the same header are read together with a schema of that
header's columns, all text. So every file is parsed once, and nothing is
joined or inferred.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statemood.config import new_run_dir
from statemood.sources.storage import data_files, first_line, plain_bytes

MESSAGE_COLUMNS = ("tweet", "state", "state_code")

PART_BYTES = 1 << 30

CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
               "mode": "PERMISSIVE", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def header_of(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Column names of a CSV file; a byte-order mark, as spreadsheets write it, is left out."""
    line = first_line(spark, path).removeprefix("﻿")
    return tuple(next(csv.reader([line]), []))


def _read_in_parts(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """Rows of CSV files and their ``file_name``, each file read by several tasks.

    A line starts a record if an even number of quotes stands before it in the
    file. Quotes are added up per part of a file first, so no task sees a whole
    file. Cells with quotes must be quoted themselves, as CSV writers do. Where
    lines end with a carriage return and a newline, cells get plain newlines,
    as they do when the file is read whole.
    """
    lines = spark.read.option("lineSep", "\n").text(files).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("row"), "value",
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    parts = Window.partitionBy("path").orderBy("part")
    before = lines.groupBy("path", "part").agg(F.sum("quotes").alias("own")).select(
        "path", "part", (F.sum("own").over(parts) - F.col("own")).alias("before"))
    so_far = Window.partitionBy("path", "part").orderBy("row")
    outside = (F.col("before") + F.sum("quotes").over(so_far) - F.col("quotes")) % 2 == 0
    folder = new_run_dir(spark, "csv-lines")
    (lines.join(before, ["path", "part"]).withColumn("start", F.when(outside, F.struct("part", "row")))
     .withColumn("start", F.last("start", ignorenulls=True).over(so_far))
     .drop("quotes", "before").write.parquet(folder))
    marked = spark.read.parquet(folder)
    # The first lines of a part may continue a record of an earlier one.
    starts = marked.groupBy("path", "part").agg(
        F.max("start").alias("last"), F.min("start").alias("first"),
        F.min_by(F.endswith("value", F.lit("\r")), "row").alias("returns")).select(
        "path", "part", F.min("first").over(Window.partitionBy("path")).alias("header"),
        F.first("returns").over(parts).alias("returns"),
        F.last("last", ignorenulls=True).over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "row", "value"))),
                                    lambda line: line["value"]), "\n")
    records = (marked.join(starts, ["path", "part"]).withColumn("start", F.coalesce("start", "earlier"))
               .where("start != header").groupBy("path", "file_name", "start", "returns")
               .agg(F.regexp_replace(text, r"\r\z", "").alias("record")).where("record != ''")
               .withColumn("record", F.when(F.col("returns"), F.replace("record", F.lit("\r\n"), F.lit("\n")))
                           .otherwise(F.col("record"))))
    names = ", ".join(f"{f.name} string" for f in schema)
    return records.select("file_name", F.from_csv("record", names, CSV_OPTIONS).alias("cells")).select(
        "file_name", "cells.*")


def read_posts_csv(spark: SparkSession, path: str | list[str], columns=MESSAGE_COLUMNS,
                   part_bytes: int = PART_BYTES) -> DataFrame:
    """CSV posts at ``path`` (a file, a folder or a list of files): file_name and ``columns``.

    A column that a file lacks is null there, and so are empty cells. Of
    columns with the same name the first counts.
    """
    files = path if isinstance(path, list) else data_files(spark, path)
    alike: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for file in files:
        if header := header_of(spark, file):
            alike[header].append(file)

    def cell(header: tuple[str, ...], name: str) -> Column:
        if name not in header:
            return F.lit(None).cast("string").alias(name)
        return F.nullif(F.col(f"_c{header.index(name)}"), F.lit("")).alias(name)

    parts = []
    for header, group in alike.items():
        schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
        cells = [cell(header, name) for name in columns]
        large = [file for file in group if plain_bytes(spark, file) > part_bytes]
        if large:
            parts.append(_read_in_parts(spark, large, schema).select("file_name", *cells))
        if rest := [file for file in group if file not in large]:
            rows = spark.read.schema(schema).options(**CSV_OPTIONS).csv(rest)
            parts.append(rows.select(F.col("_metadata.file_name").alias("file_name"), *cells))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in ("file_name", *columns)))
    return reduce(DataFrame.unionByName, parts)
