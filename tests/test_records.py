"""Record jobs against a plain-Python statement of the validity rules."""

import collections

import duckdb
import pytest

from marketlake.plans import records
from tests.brute import record_status


@pytest.fixture(scope="module")
def stored(base):
    return duckdb.connect().execute(
        f"SELECT \"partition\", \"offset\", key, value, timestamp FROM read_parquet('{base}/entity_records.parquet')"
    ).fetchall()


@pytest.fixture(scope="module")
def statuses(stored):
    distinct = {(p, o): (k, v, ts) for p, o, k, v, ts in stored}
    return {po: (record_status(v), ts) for po, (k, v, ts) in distinct.items()}


def test_valid_records(spark, base, statuses):
    expected = {po: (s[1], s[2]) for po, (s, _) in statuses.items() if s[0] == "valid"}
    rows = records.records_valid(spark, base).collect()
    assert {(r.partition, r.offset): (r.id, r.name) for r in rows} == expected
    assert all(r.message == (None if r.name is None else "This employee " + r.name) for r in rows)


def test_invalid_records_and_summary(spark, base, stored, statuses):
    expected = {po: s[0] for po, (s, _) in statuses.items() if s[0] not in ("valid", "empty")}
    got = {(r.partition, r.offset): r.reason for r in records.records_invalid(spark, base).collect()}
    assert got == expected
    summary = records.records_validation_summary(spark, base).first()
    counts = collections.Counter(s[0] for s, _ in statuses.values())
    assert summary.stored_rows == len(stored) and summary.records == len(statuses)
    for reason in ("empty", "valid", "not_json", "not_object", "bad_id", "bad_name"):
        assert getattr(summary, reason) == counts[reason]


def test_latest_and_history(spark, base, statuses):
    by_id = collections.defaultdict(list)
    for (p, o), (s, ts) in statuses.items():
        if s[0] == "valid":
            by_id[s[1]].append((ts, p, o, s[2]))
    latest = {r.id: (r.name, r.partition, r.offset, r.versions)
              for r in records.entity_latest_upsert(spark, base).collect()}
    assert latest == {i: (max(v)[3], max(v)[1], max(v)[2], len(v)) for i, v in by_id.items()}
    history = {(r.id, r.version): r.name for r in records.entity_history(spark, base).collect()}
    expected = {(i, n + 1): rec[3] for i, v in by_id.items() for n, rec in enumerate(sorted(v))}
    assert history == expected


def test_round_trip_and_publish(spark, base, statuses):
    valid = collections.Counter((s[1], s[2], str(s[1])) for s, _ in statuses.values() if s[0] == "valid")
    got = collections.Counter(tuple(r) for r in records.record_round_trip(spark, base).collect())
    assert got == valid
    published = records.entity_publish(spark, base).collect()
    assert len(published) == sum(valid.values())


def test_upsert_is_idempotent(spark, base, tmp_path):
    table = str(tmp_path / "entities")
    first = sorted(records.entity_latest_upsert(spark, base, table=table).collect())
    second = sorted(records.entity_latest_upsert(spark, base, table=table).collect())
    assert first == second
    h1 = sorted(records.entity_history(spark, base, table=str(tmp_path / "h")).collect())
    h2 = sorted(records.entity_history(spark, base, table=str(tmp_path / "h")).collect())
    assert h1 == h2


def test_history_of_a_hot_id_is_numbered_across_hours(spark):
    from pyspark.sql import functions as F

    from marketlake.operators import records as R

    # Made-up records: id 7 carries a third of them, spread over many hours.
    n = 30_000
    recs = spark.range(n).select(
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.format_string('{"id": %d, "name": "n%d"}',
                                 F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") + 100_000),
                                 F.col("id")), "UTF-8").alias("value"),
        F.lit("entities").alias("topic"),
        (F.col("id") % 4).cast("int").alias("partition"),
        F.col("id").alias("offset"),
        (F.lit("2024-01-01").cast("timestamp") + F.make_interval(secs=(F.col("id") * 37).cast("int"))).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    hot = R.name_history(R.valid_records_timed(recs)).where(F.col("id") == 7).orderBy("version").collect()
    assert [r.version for r in hot] == list(range(1, n // 3 + 1))
    assert all(a.valid_to == b.valid_from for a, b in zip(hot, hot[1:]))
    assert hot[-1].valid_to is None
    assert [r.name for r in hot] == [f"n{i}" for i in range(0, n, 3)]


# Made-up record payloads and the status each must get.
CASES = [
    ('{"id": 7, "name": "x"}', ("valid", 7, "x")),
    ('{"id": "7", "name": "x"}', ("valid", 7, "x")),
    ('{"id": "-007", "name": " y "}', ("valid", -7, " y ")),
    ('{"name": null, "id": 3, "extra": [1, 2]}', ("valid", 3, None)),
    (None, ("empty", None, None)),
    ("", ("empty", None, None)),
    (" ", ("not_json", None, None)),
    ('{"id": 7,', ("not_json", None, None)),
    ("{'id': 7}", ("not_json", None, None)),
    ('{"id": 7, "name": "x"} junk', ("not_json", None, None)),
    ("[1]", ("not_object", None, None)),
    ('"text"', ("not_object", None, None)),
    ('{"id": 1, "id": 2, "name": "a"}', ("not_object", None, None)),
    ("{}", ("bad_id", None, None)),
    ('{"id": "x", "name": "x"}', ("bad_id", None, None)),
    ('{"id": 7.5, "name": "x"}', ("bad_id", None, None)),
    ('{"id": 7.0, "name": "x"}', ("bad_id", None, None)),
    ('{"id": 7e0, "name": "x"}', ("bad_id", None, None)),
    ('{"id": 9223372036854775808, "name": "x"}', ("bad_id", None, None)),
    ('{"id": "9223372036854775807", "name": "x"}', ("valid", 9223372036854775807, "x")),
    ('{"id": null, "name": "x"}', ("bad_id", None, None)),
    ('{"id": 8}', ("bad_name", None, None)),
    ('{"id": 8, "name": 5}', ("bad_name", None, None)),
    ('{"id": 8, "name": ["a"]}', ("bad_name", None, None)),
]


def test_record_rules_on_made_up_payloads(spark):
    import datetime as dt

    from marketlake.operators import records as R

    rows = [(None, None if p is None else p.encode(), "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, (p, _) in enumerate(CASES)]
    df = spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )
    got = {r.offset: (r.status, r.id, r.name) for r in R.classify_records(df).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(CASES)}
    assert {i: record_status(None if p is None else p.encode()) for i, (p, _) in enumerate(CASES)} == got


def test_published_values_parse_to_the_record(spark, base, statuses):
    import json as pyjson

    valid = {po: (s[1], s[2]) for po, (s, _) in statuses.items() if s[0] == "valid"}
    published = records.entity_publish(spark, base).collect()
    assert len(published) == len(valid)
    for r in published:
        value = pyjson.loads(bytes(r.value).decode("utf-8"))
        assert set(value) == {"id", "name"}
        assert (value["id"], value["name"]) == valid[(r.source_partition, r.source_offset)]
        assert bytes(r.key).decode("utf-8") == str(value["id"])


def test_replay_quarantines_invalid_records(spark, base, statuses, tmp_path):
    quarantine = str(tmp_path / "q")
    valid = records.records_valid(spark, base, quarantine=quarantine).collect()
    bad = {(r.partition, r.offset): r.reason for r in spark.read.parquet(quarantine).collect()}
    assert bad == {po: s[0] for po, (s, _) in statuses.items() if s[0] not in ("valid", "empty")}
    assert len(valid) == sum(s[0] == "valid" for s, _ in statuses.values())
