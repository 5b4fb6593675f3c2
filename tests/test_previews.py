"""First distinct rows across partitions, against a plain sort."""

import random

from marketlake.operators.previews import first_distinct


def test_first_distinct_with_copies_across_partitions(spark):
    rng = random.Random(7)
    keys = rng.sample([(f"f{f:02d}", line) for f in range(30) for line in range(50)], 400)
    rows = [(f, line, rng.random()) for f, line in keys]
    rows += rng.sample(rows, 150)  # made-up stored copies of earlier rows
    df = spark.createDataFrame(rows, "file string, line int, x double").repartition(5)
    got = [tuple(r) for r in first_distinct(df, ["file", "line"], 20).collect()]
    by_key = {}
    for r in rows:
        by_key.setdefault(r[:2], r)
    expected = [by_key[k] for k in sorted(by_key)[:20]]
    assert got == expected


def test_first_distinct_fewer_rows_than_asked(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "file string, line int").repartition(3)
    assert [tuple(r) for r in first_distinct(df, ["file", "line"], 20).collect()] == [("a", 1), ("b", 2)]


def test_first_distinct_null_keys_and_no_python(spark):
    df = spark.createDataFrame([("b", 2), (None, 1), (None, 1), ("a", None)], "file string, line int")
    first = first_distinct(df, ["file", "line"], 2)
    assert [tuple(r) for r in first.collect()] == [(None, 1), ("a", None)]
    assert "InPandas" not in first._jdf.queryExecution().toString()
