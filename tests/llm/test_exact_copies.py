"""Exact copies against SQL and small made-up tables."""

import duckdb
import pytest

from countypulse.llm.exact_copies import DOCUMENT_COPIES_SQL, document_copies, drop_copies, mark_copies
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_documents_match_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_dir(folder)}/documents.parquet'")
    got = sorted(map(tuple, document_copies(spark, data_dir(folder)).collect()))
    assert got == sorted(con.execute(DOCUMENT_COPIES_SQL).fetchall())


ROWS = [(3, "a", 1), (1, "a", 2), (2, "A", 3), (4, None, 4), (5, "", 5), (1, "a", 2), (None, "a", 6), (None, "b", 7), (6, "a ", 8)]


def test_made_up_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id int, text string, keep_id int")
    marked = {(r.doc_id, r.text_sha256[:4]): (r.keep_id, r.group_size, r.kept) for r in mark_copies(docs).collect()}
    assert sorted(marked.values(), key=str) == sorted([(1, 4, False), (1, 4, True), (1, 4, False), (2, 1, True), (4, 2, True), (4, 2, False), (None, 1, True), (6, 1, True)], key=str)
    assert sorted(map(tuple, drop_copies(docs).collect()), key=str) == sorted([(1, "a", 2), (2, "A", 3), (4, None, 4), (None, "b", 7), (6, "a ", 8)], key=str)
    assert {r.doc_id for r in drop_copies(docs, "largest").collect()} == {3, 2, 5, None, 6}
    assert drop_copies(docs).schema.names == docs.columns
    assert mark_copies(docs.limit(0)).count() == drop_copies(docs.limit(0)).count() == 0
