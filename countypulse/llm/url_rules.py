"""URL allow and block rules in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.llm.shared import id_schema

#: Verdict, host and path of every rule. A path is a prefix and may end within a segment.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_TEXT, _END = "text", "end"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


class RuleTrie:
    """Finds the longest rule for a host and path.

    Hosts are walked label by label from the right, so a rule also holds for
    subdomains; below each host lies a trie of path segments. A longer host
    takes precedence over a longer path, and of two rules for the same host and
    path, block wins.
    """

    def __init__(self, rules: Iterable[Sequence[str]]):
        self.root: dict = {}
        for rule in (Rule(*r) for r in rules):
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.setdefault(label, {})
            node = node.setdefault((_TEXT,), {})
            *segments, rest = rule.path.split("/")
            for segment in segments:
                node = node.setdefault(segment, {})
            ends = node.setdefault((_END,), {})
            if rest not in ends or rule.verdict == "block":
                ends[rest] = rule

    def find(self, host: str, path: str) -> Rule | None:
        node, best = self.root, None
        for label in reversed(host.split(".")):
            node = node.get(label)
            if node is None:
                break
            best = self._longest(node.get((_TEXT,)), path) or best
        return best

    @staticmethod
    def _longest(node: dict | None, path: str) -> Rule | None:
        best = None
        for segment in path.split("/") if node is not None else ():
            fitting = [rest for rest in node.get((_END,), ()) if segment.startswith(rest)]
            if fitting:
                best = node[(_END,)][max(fitting, key=len)]
            node = node.get(segment)
            if node is None:
                break
        return best


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Iterable[Sequence[str]] = RULES, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, host, path, the longest fitting rule and its verdict.

    Without a fitting rule ``rule`` is null and the verdict is ``default``. Null
    urls and urls without ``://`` have an empty host and path, which no rule
    fits. Repeated rows are judged again; an empty table gives no rows. Only the
    id and url are read. The rules are a list of fixed size that every worker gets.
    """
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.find(h, p) for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist(), strict=True)]
            rule = pa.array([r and r.host + r.path for r in found], pa.string())
            verdict = pa.array([r.verdict if r else default for r in found], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, rule, verdict], [*batch.schema.names, "rule", "verdict"])

    rows = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    schema = id_schema(pages, id_col, "host string, path string, rule string, verdict string")
    return rows.mapInArrow(judge, schema).withColumnRenamed("id", id_col)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page by the standing rules."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
