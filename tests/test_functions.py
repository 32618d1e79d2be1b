"""Column functions, CSV tables and merge operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from countypulse.functions import columns as C
from countypulse.functions import periods as P
from countypulse.operators.merge import insert_if_absent, update_from
from countypulse.plans.graph import edge_endpoints
from countypulse.sources.files import read_csv_table, read_dumps, write_csv_table


def test_week_numbers(spark):
    days = ["2019-12-31", "2020-01-01", "2020-01-07", "2020-01-08", "2020-12-30", "2021-01-05", "2021-01-06"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(F.to_date("d").alias("d"))
    got = [(r.y, r.w, r.w20) for r in df.select(
        P.week_year("d").alias("y"), P.week_of("d").alias("w"), P.week_of_in("d", 2020).alias("w20")).collect()]
    assert got == [(2019, 52, None), (2020, 1, 1), (2020, 1, 1), (2020, 2, 2), (2020, 53, 53),
                   (2020, 53, 53), (2021, 1, None)]


def test_bounds(spark):
    r = spark.range(1).select(
        P.week_bounds(F.lit(2020), F.lit(2)).alias("w"), P.day_bounds(F.lit(2020), F.lit(2)).alias("d"),
        P.year_bounds(F.lit(2020)).alias("y"),
    ).first()
    assert (r.w.start, r.w.end) == (dt.date(2020, 1, 8), dt.date(2020, 1, 15))
    assert (r.d.start, r.d.end) == (1577923200, 1578009600)
    assert (r.y.start, r.y.end) == (dt.date(2020, 1, 1), dt.date(2021, 1, 1))


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("t2_abc", "/r/Some_Place/", "O'Brien Parish", "1089.0", "Doña Ana")], "a string, u string, c string, f string, n string"
    )
    r = df.select(
        C.strip_prefix("a").alias("a"), C.url_slug("u").alias("u"), C.clean_county_name("c").alias("c"),
        C.pad_fips("f").alias("f"), C.link_key(F.lit("u1"), F.lit("c1"), F.lit(2020)).alias("lk"),
        C.node_key(F.lit("01089"), F.to_date(F.lit("2020-04-12"))).alias("nk"),
        C.place_query(F.lit("Obdale "), F.lit("Jajanoria")).alias("q"),
        C.ratio4(F.lit(2), F.lit(3)).alias("r"), C.daily_size(F.lit(7.0), F.lit(None)).alias("s"),
    ).first()
    assert tuple(r) == ("abc", "Some_Place", "OBrien", "01089", "u1c12020", "01089-2020-04-12",
                        "Obdale  Jajanoria", 0.6667, 1.0)
    keys = spark.createDataFrame([("Doña Ana",), ("DONA ANA",)], "n string").select(C.name_key("n").alias("k"))
    assert keys.distinct().count() == 1


def test_geocoder_responses(spark):
    # Responses made up for the test: one with two hits, one empty, one place without a county.
    df = spark.createDataFrame([
        ('{"geonames": [{"geonameId": 7}, {"geonameId": 9}]}', "<geoname><adminName2>Kent County</adminName2></geoname>"),
        ('{"geonames": []}', "<geoname><name>x</name></geoname>"),
    ], "j string, x string")
    got = [(r.h, r.a) for r in df.select(C.first_hit("j").alias("h"), C.admin_name("x").alias("a")).collect()]
    assert got == [(7, "Kent County"), (None, None)]


def test_csv_round_trip_keeps_codes(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    df = spark.createDataFrame([(1, "01089", None), (2, "1001", 3.5)], "id long, fips string, v double")
    write_csv_table(df, f"{folder}/t")
    back = read_csv_table(spark, f"{folder}/t", "id long, fips string, v double")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "01089", None), (2, "1001", 3.5)]


def test_read_dumps_with_index_column(spark):
    # Dump files made up for the test, with a leading unnamed index column.
    folder = tempfile.mkdtemp(prefix="dumps-")
    files = {
        "county": ";county_id;county_name;state;fips\n0;1;Kent;S;01001\n",
        "community": ";community_id;name;url;county_id;volume_mean;volume_var\n0;c1;One;/r/One/;1;2.5;\n",
        "residents": ";resident_id;author_id;author;year;period;home_id\n0;5;a1;A;2020;3;c1\n",
        "links": ";community_id;resident_id\n0;c9;5\n1;c9;5\n",
    }
    for name, text in files.items():
        with open(os.path.join(folder, f"{name}.csv"), "w") as fh:
            fh.write(text)
    t = read_dumps(spark, folder)
    assert t["county"].first().fips == "01001"
    assert t["community"].first().volume_var is None
    assert [tuple(r) for r in t["links"].select("resident_id", "community_id", "grain", "year", "period").collect()] \
        == [(5, "c9", "week", 2020, 3)] * 2


def test_insert_if_absent_and_update_from(spark):
    target = spark.createDataFrame([(1, "old"), (1, "old"), (2, "two")], "k long, v string")
    rows = spark.createDataFrame([(1, "new", 0), (3, "b", 2), (3, "a", 1)], "k long, v string, o long")
    once = insert_if_absent(target, rows.drop("o").withColumn("o", F.lit(0)).drop("o"), ["k"], ["v"])
    assert sorted(tuple(r) for r in once.collect()) == [(1, "old"), (1, "old"), (2, "two"), (3, "a")]
    twice = insert_if_absent(once, rows.select("k", "v"), ["k"], ["v"])
    assert twice.count() == once.count()
    changes = spark.createDataFrame([(2, "x", 1), (2, "y", 5), (9, "z", 1)], "k long, v string, pos long")
    upd = update_from(target.distinct(), changes, "k", ["v"], "pos")
    assert sorted(tuple(r) for r in upd.collect()) == [(1, "old"), (2, "y")]


def test_edge_endpoints(spark):
    adj = spark.createDataFrame([("a", "1001", "b", "1003"), ("b", "1003", "b", "1003"), ("c", "", "a", "1001.0")],
                                "county_name string, fipscounty string, neighbor_name string, fipsneighbor string")
    assert sorted(r.fips for r in edge_endpoints(adj).collect()) == ["01001", "01003"]
