"""Column expressions for ids, codes, names and ratios.

Every helper returns a native Spark ``Column`` so it stays inside
whole-stage code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_prefix(c: ColumnOrName) -> Column:
    """Drop the 3-character type prefix of a forum id (``t2_``, ``t5_``).

    The first three characters go whatever they are; null stays null.
    """
    return F.substring(_col(c), 4, 1 << 30)


def pad_fips(c: ColumnOrName) -> Column:
    """Normalise raw FIPS text to a 5-character code.

    A trailing ``.0`` (a float that went through a spreadsheet) is dropped,
    shorter codes are left-padded with zeros and longer ones are never cut.
    Null, empty or digit-free text gives null.
    """
    raw = F.regexp_replace(F.trim(_col(c)), r"\.0$", "")
    return (
        F.when(~raw.rlike("[0-9]"), F.lit(None).cast("string"))
        .when(F.length(raw) >= 5, raw)
        .otherwise(F.lpad(raw, 5, "0"))
    )


def clean_county_name(c: ColumnOrName) -> Column:
    """County text without apostrophes and without a trailing ' County' or ' Parish'."""
    no_quote = F.regexp_replace(_col(c), "'", "")
    return F.regexp_replace(no_quote, r" (County|Parish)$", "")


def url_slug(c: ColumnOrName) -> Column:
    """Last non-empty path segment of a forum url such as ``/r/name/``."""
    parts = F.filter(F.split(_col(c), "/"), lambda s: s != F.lit(""))
    return F.try_element_at(parts, F.lit(-1))


def name_key(c: ColumnOrName, trim: bool = False) -> Column:
    """Comparison key for names that ignores case and accents.

    The value keeps the ``UNICODE_CI_AI`` collation, so grouping, joining and
    sorting on it compare names the way a person reading them would. Keep it
    collated: casting it to a plain string brings case and accents back.
    """
    c = _col(c)
    return F.collate(F.trim(c) if trim else c, "UNICODE_CI_AI")


def ratio4(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """``numerator / denominator`` rounded half up to 4 decimals; null for a zero divisor."""
    q = F.try_divide(_col(numerator).cast("decimal(38,10)"), _col(denominator))
    return F.round(q, 4).cast("double")


def daily_size(mean: ColumnOrName, var: ColumnOrName) -> Column:
    """Expected daily volume of a community: ``(mean + 2 * sqrt(var)) / 7``, nulls as 0."""
    m = F.coalesce(_col(mean), F.lit(0.0))
    v = F.coalesce(_col(var), F.lit(0.0))
    return (m + F.lit(2.0) * F.sqrt(v)) / F.lit(7.0)


def link_key(user: ColumnOrName, community: ColumnOrName, year: ColumnOrName) -> Column:
    """User, community and year joined without a separator (a stored uniqueness key).

    Different triples can give the same text, so joins use the three columns.
    """
    return F.concat(_col(user), _col(community), _col(year).cast("string"))


def node_key(fips: ColumnOrName, date: ColumnOrName) -> Column:
    """``<fips>-<yyyy-mm-dd>`` label of a county-day node."""
    return F.concat_ws("-", _col(fips), F.date_format(_col(date), "yyyy-MM-dd"))


def place_query(name: ColumnOrName, state: ColumnOrName) -> Column:
    """Gazetteer query text: the link text as stored, a space and the state."""
    return F.concat_ws(" ", _col(name), _col(state))


GEONAMES_SCHEMA = "struct<geonames: array<struct<geonameId: bigint>>>"


def first_hit(response_json: ColumnOrName) -> Column:
    """First ``geonameId`` of a stored JSON search response; null when there is no hit."""
    return F.get(F.from_json(_col(response_json), GEONAMES_SCHEMA)["geonames"], 0)["geonameId"]


def admin_name(response_xml: ColumnOrName) -> Column:
    """``adminName2`` (the county) of a stored XML place response; null when absent."""
    return F.nullif(F.xpath_string(_col(response_xml), F.lit("/geoname/adminName2")), F.lit("")).alias("admin_name")
