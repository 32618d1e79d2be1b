"""Changes of a versioned table appear together or not at all."""

from countypulse.sources.versions import publish_version, read_current, write_version


def test_changes_appear_when_published(spark, scratch):
    path, by = f"{scratch}/versioned", ["year", "week"]

    def rows(*values):
        return spark.createDataFrame(list(values), "year int, week int, name string")

    def now():
        table = read_current(spark, path, by)
        return None if table is None else sorted((r.year, r.week, r.name) for r in table.collect())

    first = rows((2020, 1, "a"), (2020, 1, "b"), (2020, 2, "c"))
    write_version(first, path, 1, by)
    assert now() is None
    publish_version(first, path, 1, by)
    assert now() == [(2020, 1, "a"), (2020, 1, "b"), (2020, 2, "c")]
    second = rows((2020, 2, "d"), (2021, 1, "e"))
    write_version(second, path, 2, by)
    assert now() == [(2020, 1, "a"), (2020, 1, "b"), (2020, 2, "c")]
    for _ in range(2):  # publishing again changes nothing
        write_version(second, path, 2, by)
        publish_version(second, path, 2, by)
        assert now() == [(2020, 1, "a"), (2020, 1, "b"), (2020, 2, "d"), (2021, 1, "e")]
    # A partition without rows is empty from then on.
    write_version(rows(), path, 3, by)
    publish_version(rows((2020, 1, "")), path, 3, by)
    assert now() == [(2020, 2, "d"), (2021, 1, "e")]
