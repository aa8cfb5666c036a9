"""URL allow and block lists, matched through a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statemood.catalog import table_path

# The trie is broadcast, so the list that it is built from has a limit.
MAX_RULES = 1_000_000

EXAMPLE_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"),
                 ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


@dataclass
class _Node:
    children: dict[str, _Node] = field(default_factory=dict)
    # Path rules of this host: a trie of whole segments; at each segment node,
    # what the next segment must start with, and the rule that says so.
    paths: _Node | None = None
    endings: dict[str, tuple[str, str]] = field(default_factory=dict)


class UrlTrie:
    """Rules by reversed host labels, then path segments; the longest fitting rule wins.

    A rule fits its host and every subdomain if the path starts with the
    rule's path. A longer host is a longer match than any path; of rules with
    the same host and path, block wins.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = _Node()
        for verdict, host, path in rules:
            if verdict not in ("allow", "block"):
                raise ValueError(f"verdict must be allow or block, not {verdict!r}")
            node = self.root
            for label in reversed(host.split(".")):
                node = node.children.setdefault(label, _Node())
            node.paths = node.paths or _Node()
            node = node.paths
            *whole, last = path.split("/")
            for segment in whole:
                node = node.children.setdefault(segment, _Node())
            if node.endings.get(last, ("", "allow"))[1] == "allow":
                node.endings[last] = (host + path, verdict)

    def match(self, host: str, path: str) -> tuple[str, str] | None:
        """The winning rule as (text, verdict), or None."""
        node, found = self.root, []
        for label in reversed(host.split(".")):
            node = node.children.get(label)
            if node is None:
                break
            if node.paths:
                found.append(node.paths)
        segments = path.split("/")
        for start in reversed(found):
            if rule := self._match_path(start, segments):
                return rule
        return None

    @staticmethod
    def _match_path(node: _Node, segments: list[str]) -> tuple[str, str] | None:
        best = None
        for segment in segments:
            fits = [e for e in node.endings if segment.startswith(e)]
            if fits:
                best = node.endings[max(fits, key=len)]
            node = node.children.get(segment)
            if node is None:
                break
        return best


def url_host(url: Column) -> Column:
    """Between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]],
               default: str = "allow", url: str = "url") -> DataFrame:
    """Add host, path, rule and verdict to every row; columns of those names are replaced.

    ``rules`` are (allow or block, host, path). Where no rule fits, ``rule`` is
    null and ``verdict`` is ``default``; so it is for a null url and for a text
    without ``://``, whose host and path are empty. Repeated rows stay.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be broadcast")
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        match = trie.value.match
        return pd.DataFrame([match(h, p) or (None, default) for h, p in zip(hosts, paths)],
                            columns=["rule", "verdict"])

    return (pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
            .withColumn("_judged", judged("host", "path"))
            .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")})
            .drop("_judged"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the example list for the url of every page."""
    pages = spark.read.parquet(table_path(folder, "pages")).select("page_id", "url")
    return judge_urls(pages, EXAMPLE_RULES).select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
  FROM pages),
ruled AS (
  SELECT *, CASE
    WHEN ('.' || host) LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
    WHEN ('.' || host) LIKE '%.net' AND path LIKE '/%' THEN 'net/'
    WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
    WHEN ('.' || host) LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/' END AS rule
  FROM parts)
SELECT page_id, host, path, rule,
       CASE WHEN rule IN ('net/', 'example.com/de/') THEN 'block' ELSE 'allow' END AS verdict
FROM ruled
"""
