"""Console output of streams, with a copy that can be read back."""

from __future__ import annotations

import sys
import threading
from typing import TextIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.sources.storage import create_file


def print_rows(rows: DataFrame, console: TextIO | None = None) -> None:
    """Print every row as a line of JSON, fetching one partition at a time."""
    for row in rows.select(F.to_json(F.struct("*"))).toLocalIterator():
        # One call a line, as several streams may share the console.
        (console or sys.stdout).write(f"{row[0]}\n")


class RecordedConsole:
    """A console whose text also goes to a file at ``path``; close it before reading the file."""

    BLOCK = 1 << 20  # characters held back before they are written to the file

    def __init__(self, spark: SparkSession, path: str, screen: TextIO | None = None):
        self.screen = screen or sys.stdout
        self.file = create_file(spark, path)
        self.lock = threading.Lock()
        self.waiting: list[str] = []
        self.size = 0

    def write(self, text: str) -> None:
        with self.lock:
            self.screen.write(text)
            self.waiting.append(text)
            self.size += len(text)
            if self.size >= self.BLOCK:
                self._save()

    def _save(self) -> None:
        self.file.write(bytearray("".join(self.waiting).encode()))
        self.waiting, self.size = [], 0

    def __enter__(self) -> RecordedConsole:
        return self

    def __exit__(self, *error: object) -> None:
        with self.lock:
            self._save()
            self.file.close()
