"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Kinds, in the order in which spans are listed:

* ``email``: an address with a dotted domain,
* ``ip``: four numbers of at most 255,
* ``card``: 13 to 19 digits that pass the Luhn check,
* ``phone``: an international number of 9 to 15 digits,
* ``iban``: a bank account number of its country's length whose remainder modulo 97 is 1,
* ``local``: a phone number without country code.

Spans of the first four kinds are always reported once their own check holds.
The others must reach a minimum score. A local number has no checksum, so only
words such as "phone" or "call" near it lift it over the minimum.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countypulse.llm.shared import id_schema

KINDS = ("email", "ip", "card", "phone", "iban", "local")
BASE = KINDS[:4]
#: Beginnings of words near a span that speak for its kind.
CONTEXT = {
    "email": ("email", "mail", "contact", "write"),
    "ip": ("ip", "address", "host", "server"),
    "card": ("card", "visa", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "local": ("phone", "call", "tel", "mobile", "fax"),
}
#: Lengths of account numbers by country, as the public IBAN registry lists them.
ACCOUNT_LENGTHS = dict(
    AD=24, AE=23, AL=28, AT=20, AZ=28, BA=20, BE=16, BG=22, BH=22, BI=27, BR=29, BY=28, CH=21, CR=22, CY=28, CZ=24,
    DE=22, DJ=27, DK=18, DO=28, EE=20, EG=29, ES=24, FI=18, FK=18, FO=18, FR=27, GB=22, GE=22, GI=23, GL=18, GR=27,
    GT=28, HN=28, HR=21, HU=28, IE=22, IL=23, IQ=23, IS=26, IT=27, JO=30, KW=30, KZ=20, LB=28, LC=32, LI=21, LT=20, LU=20,
    LV=21, LY=25, MC=27, MD=24, ME=22, MK=19, MN=20, MR=27, MT=31, MU=30, NI=28, NL=18, NO=15, OM=23, PK=24, PL=28,
    PS=29, PT=25, QA=29, RO=24, RS=22, RU=33, SA=24, SC=31, SD=18, SE=24, SI=19, SK=24, SM=27, SO=23, ST=25, SV=28,
    TL=23, TN=24, TR=26, UA=29, VA=22, VG=24, XK=20, YE=30,
)
#: Scores before context: confirmed by a checksum, or by form alone.
CHECKED, FORM, NEARBY = 0.8, 0.6, 0.2
REACH = 40

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_NUMBER = re.compile(r"(?<![\w+.,/-])0[0-9 ()/.-]{5,}[0-9](?!\w)")
_COUNTRY = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}")
_ACCOUNT = {length: re.compile(rf"(?: ?[A-Z0-9]){{{length - 4}}}(?![A-Za-z0-9])") for length in set(ACCOUNT_LENGTHS.values())}
_WORDS = {kind: re.compile(rf"\b(?:{'|'.join(words)})", re.IGNORECASE) for kind, words in CONTEXT.items()}


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number's remainder modulo 97 is 1, letters counting from 10."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # From each @ outwards, which stays linear on texts with long runs of address characters.
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for m in _COUNTRY.finditer(text):
        length = ACCOUNT_LENGTHS.get(m[0][:2])
        rest = _ACCOUNT[length].match(text, m.end()) if length and m.start() >= free else None
        if rest and mod97(text[m.start() : rest.end()].replace(" ", "")):
            free = rest.end()
            yield m.start(), free


def _local_numbers(text: str, others: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    # Digits that belong to another span are blanked out first.
    at, parts = 0, []
    for start, end in sorted(others):
        if end > at:
            parts += text[at:start], "_" * (end - max(start, at))
            at = end
    for m in _LOCAL_NUMBER.finditer("".join(parts) + text[at:]):
        if 7 <= len(_digits(m[0])) <= 13:
            yield m.span()


def find_spans(text: str, min_score: float = 0.7) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in a text, in code points, by kind and start."""
    found = [("email", s, e, FORM) for s, e in _emails(text)]
    found += [("ip", *m.span(), FORM) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span(), CHECKED) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span(), FORM) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    found += [("iban", s, e, CHECKED) for s, e in _accounts(text)]
    if _WORDS["local"].search(text):
        found += [("local", s, e, FORM) for s, e in _local_numbers(text, [f[1:3] for f in found])]
    scored = []
    for kind, start, end, score in found:
        near = text[max(start - REACH, 0) : start] + " " + text[end : end + REACH]
        score = round(min(score + NEARBY * bool(_WORDS[kind].search(near)), 1.0), 2)
        if kind in BASE or score >= min_score:
            scored.append((kind, start, end, score))
    return scored


def find_personal_data(docs: DataFrame, min_score: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and an array of spans with kind, start, end and score.

    Positions are code points, ends exclusive. Null and empty texts have no
    spans, repeated rows are searched again, and an empty table gives no rows.
    Other columns are not read.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(t.as_py() or "", min_score)] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, pa.list_(span))], ["id", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = id_schema(docs, id_col, "spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, places and scores of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE))
    return found.select(
        "doc_id",
        *(_count(kind) for kind in BASE),
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("spans", place), ",").alias("spans"),
        F.array_join(F.transform("spans", lambda s: s["score"].cast("string")), ",").alias("scores"),
    )
