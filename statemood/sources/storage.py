"""Folder-level helpers shared by the sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` committed (its _SUCCESS marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_parquet_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The parquet table at ``path``, or an empty one with ``schema`` if absent."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path``, sorted; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The file at ``path`` or all those below it, without hidden files and folders."""
    fs, p = _fs_path(spark, path)
    root = fs.getFileStatus(p).getPath().toString()
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        file = files.next().getPath().toString()
        if not any(part.startswith(("_", ".")) for part in file.removeprefix(root).split("/")):
            found.append(file)
    return sorted(found)


def _codec(spark: SparkSession, p):
    """The codec of a packed file, by its name; None for a plain one."""
    return spark.sparkContext._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        spark.sparkContext._jsc.hadoopConfiguration()).getCodec(p)


def plain_bytes(spark: SparkSession, path: str) -> int:
    """Length of a file that tasks can read in parts; 0 if it is packed."""
    fs, p = _fs_path(spark, path)
    return 0 if _codec(spark, p) else fs.getFileStatus(p).getLen()


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a UTF-8 file, packed or not, without its line end; '' if it is empty."""
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    codec = _codec(spark, p)
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
        codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Give a written folder its final name; a folder that has the name already stays."""
    fs, p = _fs_path(spark, target)
    fs.mkdirs(p.getParent())
    if not fs.exists(p) and not fs.rename(_fs_path(spark, source)[1], p):
        raise OSError(f"can't move {source} to {target}")


def create_file(spark: SparkSession, path: str):
    """A new file's output stream, which takes byte arrays."""
    fs, p = _fs_path(spark, path)
    return fs.create(p)


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    create_file(spark, path).close()
