"""Personal data spans against plain left-to-right pattern searches."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from countypulse.llm.personal_data import BASE, find_personal_data, find_spans, luhn, mod97, personal_data_report
from tests.conftest import data_dir

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(int(p) > 255 for p in m[0].split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


#: Made-up addresses and numbers; none belongs to anybody.
TEXT = "Écrire: jo.doe+x@mail.example.org, a@b@c.de_x@y.z.. call +49 (30) 1234-567. card 4111 1111 1111 1111 or 4111-1111-1111-1112; 10.0.0.256 1.2.3.4.5.6.7.8 001.02.3.4 IBAN DE89 3704 0044 0532 0130 00."


def test_made_up_text():
    spans = find_spans(TEXT)
    assert [s[:3] for s in spans if s[0] in BASE] == plain(TEXT)
    assert [TEXT[s[1] : s[2]] for s in spans if s[0] == "iban"] == ["DE89 3704 0044 0532 0130 00"]
    assert {s[0]: s[3] for s in spans}["card"] == 1.0
    assert luhn("79927398713") and not luhn("79927398710")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765431")


def test_account_numbers_between_capitals_and_digits():
    # Made-up texts around the usual sample numbers.
    for text, want in (
        ("IBAN DE89 3704 0044 0532 0130 00 BIC COBADEFFXXX", ["DE89 3704 0044 0532 0130 00"]),
        ("DE89370400440532013000 EUR 250", ["DE89370400440532013000"]),
        ("REF AB12 DE89370400440532013000", ["DE89370400440532013000"]),
        ("DE89370400440532013000 GB82 WEST 1234 5698 7654 32 OK", ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]),
        ("REF DE40 X1 GB82 WEST", []),  # part numbers of another length
        ("NO9386011117947 AB9386011117947", ["NO9386011117947"]),
        ("XDE89370400440532013000 DE89370400440532013001", []),
    ):
        assert [text[s:e] for kind, s, e, _ in find_spans(text) if kind == "iban"] == want


def test_context_decides_on_local_numbers():
    # Made-up numbers.
    local = lambda text: [text[s:e] for kind, s, e, _ in find_spans(text) if kind == "local"]
    assert local("Call me: 030 1234-567, or fax (040) 99") == ["030 1234-567"]
    assert local("part 030 1234-567 of the hotel") == []
    assert local("phone " + "far away " * 10 + "030 1234-567") == []
    assert local("call +49 (30) 1234-567 or 10.0.0.1 on 2020-01-02") == []
    assert find_spans("tel 0301234567", min_score=0.9) == []


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab1290.@-_+ ()é\n", max_size=60))
def test_any_text_matches_plain_patterns(text):
    assert [s[:3] for s in find_spans(text) if s[0] in BASE] == plain(text)


def test_long_runs_stay_linear():
    for unit in ("a", "1", "@", "a@", "1.", "+", "+1", "1 ", "AB12 ", "DE12 ", "tel 0 ", "tel 0123456 ", "0("):
        find_spans("tel " + unit * 200_000)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a@b.cd", "x"), (3, "a@b.cd", "x"), (None, "a@b.cd", "x")], "doc_id int, text string, spans string")
    got = find_personal_data(docs).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in got) == [(0, 1), (1, 0), (2, 0), (3, 1), (3, 1)]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_all_documents(spark):
    folder = data_dir("sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = personal_data_report(spark, folder).collect()
    assert len(rows) == len(docs) and sum(r.n_email + r.n_card for r in rows) > 0
    for r in rows:
        spans = [s for s in r.spans.split(",") if s.split(":")[0] in BASE]
        assert spans == [":".join(map(str, s)) for s in plain(docs[r.doc_id])]
