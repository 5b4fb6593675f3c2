"""The strict JSON classification against Python's parser, on made-up payloads."""

import pytest
from pyspark.sql import functions as F

from marketlake.functions import json as J
from marketlake.operators.payloads import parse_payloads
from tests.brute import kind

# Made-up payloads covering valid objects and the ways a payload goes wrong.
PAYLOADS = [
    '{"a":1}', ' {"a":1} \n', '\t{"a": [1, {"b": "x"}]}\r\n', '{"a":1} xyz', '{"a":1}}',
    '{"a":1} {"b":2}', '{"a":1}"s"', "{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1,}', '[1]', '7',
    '"x"', 'null', ' ', '{"a":1,"a":2}', '{"a":"\\u00e9"}', '{"a":"x\ty"}', '{"a":"q\\"}"}',
    '{"a":[[[[[[[[1]]]]]]]]}', '{"a":"}{"}', '{"a":1', '{"a":1}\x00', '{}', '{"a":"\\\\"}',
]


@pytest.fixture(scope="module")
def kinds(spark):
    df = spark.createDataFrame([(p.encode(),) for p in PAYLOADS] + [(None,), (b"",)], "value binary")
    text = J.payload_text(F.col("value"))
    rows = df.select("value", J.payload_kind(text).alias("k")).collect()
    return {(bytes(r.value) if r.value is not None else None): r.k for r in rows}


def test_payload_kind_matches_python_parser(kinds):
    for payload, got in kinds.items():
        assert got == kind(payload), payload


def test_number_text_as_written(spark):
    df = spark.createDataFrame([('{"p": 1.50, "q": 5.0, "r": "2.10", "s": -0.0}',)], "t string")
    v = J.parse_variant(F.col("t"))
    row = df.select(*[J.field_text(F.col("t"), v, f"$.{k}", k).alias(k) for k in "pqrs"]).first()
    assert (row.p, row.q, row.r, row.s) == ("1.50", "5.0", "2.10", "-0.0")


def test_decimal_and_instant(spark):
    df = spark.createDataFrame(
        [("1.0000000000000000005", "2024-01-02T03:04:05.123456999Z"), (" 12", "2024-01-02"),
         ("1e2", "2024-01-02T03:04:05Z"), ("123456789012345678901", "x")], "n string, t string")
    rows = df.select(J.decimal_18(F.col("n")).alias("d"), J.iso_instant(F.col("t")).alias("ts")).collect()
    assert str(rows[0].d) == "1.000000000000000001"
    assert rows[0].ts.microsecond == 123456
    assert rows[1].d is None and rows[1].ts is None
    assert rows[2].d == 100 and rows[2].ts is not None
    assert rows[3].d is None and rows[3].ts is None


def test_number_text_of_a_later_ticker(spark):
    payload = '{"events":[{"tickers":[{"price": 2.0},{"price": 1.50}]}]}'
    df = spark.createDataFrame([(payload,)], "t string")
    v = J.parse_variant(F.col("t"))
    row = df.select(
        J.field_text(F.col("t"), v, "$.events[0].tickers[0].price", "price").alias("a"),
        J.field_text(F.col("t"), v, "$.events[0].tickers[1].price", "price").alias("b"),
    ).first()
    assert (row.a, row.b) == ("2.0", "1.50")


def test_values_must_end_with_the_text(spark):
    df = spark.createDataFrame([("1.5", "2024-01-01T00:00:00.1234567890123Z"), ("1.5\n", "2024-01-01T00:00:00Z\n")], "n string, t string")
    good, bad = df.select(J.decimal_18(F.col("n")).alias("n"), F.unix_micros(J.iso_instant(F.col("t"))).alias("t")).collect()
    assert (float(good.n), good.t % 1_000_000) == (1.5, 123456)
    assert (bad.n, bad.t) == (None, None)


def test_close_numbers_keep_their_own_digits(spark):
    text = '{"a": [{"price": 0.123456789012345671}, {"price": 0.123456789012345679}, {"price": 1.50}]}'
    df = spark.createDataFrame([(text,)], "t string").withColumn("v", J.parse_variant(F.col("t")))
    row = df.select(*[J.field_text(F.col("t"), F.col("v"), f"$.a[{i}].price", "price") for i in range(3)]).first()
    assert tuple(row) == ("0.123456789012345671", "0.123456789012345679", "1.50")


def test_a_payload_is_checked_once_and_its_end_is_proved(spark):
    mark = J._END_MARK
    # Made-up payloads; most try to pass for one object that ends with the text.
    cases = [
        (' {"a": 1} ', J.OBJECT), ("[1]", J.NOT_OBJECT), ('{"a": 1} x', J.NOT_JSON), ('{"a": 1}, 2', J.NOT_JSON),
        ('{"a": 1}] [', J.NOT_JSON), (f'{{"a": 1}},{mark}] x', J.NOT_JSON), (f'{{"a": {mark}}}', J.OBJECT),
        (f'{{"a": 1}},"{mark[:-1]}\\u0033"] x', J.NOT_JSON), ('{"a": 1, "a": 2}', J.REPEATED_NAME), ("", J.EMPTY), (None, J.EMPTY),
    ]
    records = spark.createDataFrame([(i, None if t is None else t.encode()) for i, (t, _) in enumerate(cases)], "i INT, value BINARY")
    parsed = parse_payloads(records)
    rows = {r.i: r for r in parsed.select("i", "_kind", F.to_json("_v").alias("v")).collect()}
    assert [rows[i]._kind for i in range(len(cases))] == [k for _, k in cases]
    assert [rows[i].v for i in (0, 6)] == ['{"a":1}', f'{{"a":{mark}}}']
    assert all((r.v is not None) == (r._kind == J.OBJECT) for r in rows.values())
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    generator = next(line for line in plan.splitlines() if "Generate inline" in line)
    assert "regexp_replace" not in generator
