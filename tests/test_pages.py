"""Directory page extraction on pages made up for the test."""

from __future__ import annotations

from countypulse.sources.pages import directory_links, extract_links

# Pages made up for the test: headings with tables, a heading repeated, a
# heading followed by a paragraph, head rows and unclosed markup.
PAGE = """
<html><body>
<h5> Alpha </h5>
<table><thead><tr><th><a href="/r/skip">skip</a></th></tr></thead>
<tbody><tr><td><a href="/r/one/"> One </a></td><td><a>no href</a></td></tr>
<tr><td><a href="/r/two">Two</a></td></tr></tbody></table>
<h5>Beta</h5><p><a href="/r/not">not a table</a></p>
<table><tbody><tr><td><a href="/r/late">late</a></td></tr></tbody></table>
<h5>Gamma</h5>
<table><tbody><tr><td><a href="/r/g1">G1</a></td></tr></tbody></table>
<h5>Alpha</h5>
<table><tbody><tr><td><a href="/r/three">Three<td><a href="/r/four">Four
</tbody></table>
</body></html>
"""


def test_extract_links_rules():
    assert extract_links(PAGE) == [
        ("Gamma", "/r/g1", "G1"),
        ("Alpha", "/r/three", "Three"),
        ("Alpha", "/r/four", "Four"),
    ]
    assert extract_links("<p>nothing here</p>") == []
    assert extract_links(None) == []


def test_heading_inside_a_headings_table():
    # A page made up for the test: the inner heading has its own table.
    page = ('<h5>Outer</h5><table><tbody><tr><td><a href="/r/a">A</a><h5>Inner</h5><table><tbody><tr><td>'
            '<a href="/r/b">B</a></td></tr></tbody></table></td></tr></tbody></table>')
    assert extract_links(page) == [("Outer", "/r/a", "A"), ("Outer", "/r/b", "B"), ("Inner", "/r/b", "B")]


def test_directory_links_on_spark(spark):
    pages = spark.createDataFrame([(1, "x", PAGE), (2, "y", "<h5>A</h5>"), (3, "z", None)],
                                  "page_id long, url string, html string")
    rows = [tuple(r) for r in directory_links(pages).orderBy("page_id", "ord").collect()]
    assert rows == [(1, 0, "Gamma", "/r/g1", "G1"), (1, 1, "Alpha", "/r/three", "Three"),
                    (1, 2, "Alpha", "/r/four", "Four")]
