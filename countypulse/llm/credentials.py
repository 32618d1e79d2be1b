"""Secrets in texts, including weak ones that only their surroundings give away.

Three kinds stand for themselves: ``assign`` (a password-like name given a value
of 12 or more characters), ``access`` (an access key id) and ``hex`` (a long
hexadecimal string). A shorter value is a weak candidate. It is reported as
``linked`` only when the parts that make it usable, an account or key id and an
endpoint, lie within the same scope around it. Everything is a column
expression; each document is searched where it lies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "linked")
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
ACCOUNT = r"""AKIA[A-Z0-9]{8,}|(?i:user|username|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.@-]+"""
ENDPOINT = r"[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+"
LONG, WEAK = 12, 6
SCOPE = 300
_BLOCK = 64
#: Steps of a binary search; a text of the largest possible size has fewer parts than their sum.
_HALVES = [1 << k for k in range(28, -1, -1)]


def _matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` from left to right, and the lengths of the texts between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    return F.struct(found.alias("found"), F.transform(between, lambda x: F.length(x)).alias("between"))


def _steps(matches: Column) -> Column:
    """Per match, how far its start lies from the previous match's start."""
    found, between = matches["found"], matches["between"]
    return F.transform(found, lambda _, i: F.get(between, i) + F.when(i > 0, F.length(F.get(found, i - 1))).otherwise(0))


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda a, b: a + b)


def _blocks(step: Column) -> Column:
    """Sums of consecutive blocks of steps; adding up by blocks keeps the work nearly linear."""
    n = F.ceil(F.size(step) / _BLOCK).cast("int")
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), lambda b: _total(F.slice(step, b * _BLOCK + 1, _BLOCK)))).otherwise(F.array().cast("array<int>"))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often lambdas in ``body`` use it."""
    return F.get(F.transform(F.array(value), body), 0)


def _spans(kind: str, found: Column, step: Column, before: Column) -> Column:
    def place(steps: Column, sums: Column) -> Callable[[Column, Column], Column]:
        def span(text: Column, i: Column) -> Column:
            block = F.floor(i / _BLOCK).cast("int")
            start = F.get(sums, block) + _total(F.slice(steps, block * _BLOCK + 1, i % _BLOCK + 1))
            return F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), (start + F.length(text)).alias("end"), text.alias("text"))

        return span

    return _bound(step, lambda steps: _bound(before, lambda sums: F.transform(found, place(steps, sums))))


def _located(rows: DataFrame, patterns: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add a column of spans per name; each pattern is searched only where its condition holds."""
    kinds = {n: n if n in KINDS else "linked" for n in patterns}
    # One projection per step, so that no step is computed twice.
    rows = rows.withColumns({f"{n}_at": F.when(c, _matches(F.col("text"), p)) for n, (p, c) in patterns.items()})
    rows = rows.withColumns({f"{n}_step": _steps(F.col(f"{n}_at")) for n in patterns})
    rows = rows.withColumns({f"{n}_sums": _blocks(F.col(f"{n}_step")) for n in patterns})
    rows = rows.withColumns({f"{n}_sums": F.transform(f"{n}_sums", _before(n)) for n in patterns})
    none = F.array().cast("array<struct<start:int,rank:int,end:int,text:string>>")
    rows = rows.withColumns({n: F.coalesce(_spans(kinds[n], F.col(f"{n}_at")["found"], F.col(f"{n}_step"), F.col(f"{n}_sums")), none) for n in patterns})
    return rows.drop(*(f"{n}_{x}" for n in patterns for x in ("at", "step", "sums")))


def _before(name: str):
    return lambda _, i: _total(F.slice(f"{name}_sums", 1, i))


def find_credentials(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and an array of spans with kind, start and end.

    Positions are code points, ends exclusive, in order of start, then kind.
    Null and empty texts have no spans, repeated rows are searched again, and
    an empty table gives no rows. Other columns are not read.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = _located(rows, {"assign": (ASSIGN, F.lit(True)), "access": (ACCESS, text.contains("AKIA")), "hex": (HEX, F.lit(True))})
    value = lambda s: F.length(F.regexp_extract(s["text"], ASSIGN, 2))
    rows = rows.withColumns({"assign": F.filter("assign", lambda s: value(s) >= LONG), "weak": F.filter("assign", lambda s: value(s).between(WEAK, LONG - 1))})
    some = F.size("weak") > 0
    rows = _located(rows, {"account": (ACCOUNT, some), "endpoint": (ENDPOINT, some)})
    near = lambda accounts, endpoints: F.filter("weak", lambda w: _meets(accounts, w, scope) & _meets(endpoints, w, scope))
    linked = _bound(F.col("account"), lambda a: _bound(F.col("endpoint"), lambda e: near(a, e)))
    linked = F.transform(linked, lambda s: s.withField("rank", F.lit(KINDS.index("linked"))))
    spans = F.array_sort(F.concat("assign", "access", "hex", linked))
    kind = F.array(*map(F.lit, KINDS))
    spans = F.transform(spans, lambda s: F.struct(F.get(kind, s["rank"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.select(F.col("id").alias(id_col), spans.alias("spans"))


def _meets(parts: Column, weak: Column, scope: int) -> Column:
    """Whether one of ``parts``, which are in order and apart, reaches into the scope around ``weak``.

    A binary search finds how many parts start before the scope's end. The last of them reaches furthest.
    """
    starts_before = lambda n: F.coalesce(F.get(parts, n - 1)["start"] < weak["end"] + scope, F.lit(False))
    count = F.aggregate(F.array(*map(F.lit, _HALVES)), F.lit(0), lambda n, half: F.when(starts_before(n + half), n + half).otherwise(n))
    return F.coalesce(F.get(parts, count - 1)["end"] > weak["start"] - scope, F.lit(False))


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = find_credentials(spark.read.parquet(f"{data_dir}/documents.parquet"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    return found.select(
        "doc_id", *(_count(kind) for kind in KINDS[:3]),
        F.sha2(F.array_join(F.transform(F.filter("spans", lambda s: s["kind"] != "linked"), place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
    )


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
