"""Merge tables after new, late and repeated input, on records made up for the tests."""

import json
from datetime import datetime, timedelta

from marketlake.plans import records, ticks
from marketlake.sources.topic import TOPIC_SCHEMA

START = datetime(2024, 1, 1, 10)


def land(spark, folder, table, payloads):
    """Store (offset, minute, payload) rows as a landed topic and return its base folder."""
    rows = [
        (None, json.dumps(p).encode(), "made-up", 0, offset, START + timedelta(minutes=minute), 0)
        for offset, minute, p in payloads
    ]
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def person(i, name):
    return {"id": i, "name": name}


def test_merged_records_equal_a_single_run(spark, tmp_path):
    part = [(1, 60, person(7, "b")), (2, 61, person(8, "x"))]
    # A later record, an earlier one and a new id arrive after the first merge.
    whole = part + [(3, 200, person(7, "c")), (4, 5, person(7, "a")), (5, 5, person(9, "n"))]
    first = land(spark, tmp_path / "part", "entity_records", part)
    second = land(spark, tmp_path / "whole", "entity_records", whole)
    for job in (records.entity_history, records.entity_latest_upsert):
        table = str(tmp_path / job.__name__)
        job(spark, first, table=table)
        merged = sorted(job(spark, second, table=table).collect())
        assert merged == sorted(job(spark, second).collect())
        assert merged == sorted(job(spark, second, table=table).collect())
    history = records.entity_history(spark, second).where("id = 7").orderBy("version").collect()
    assert [(r.version, r.name) for r in history] == [(1, "a"), (2, "b"), (3, "c")]
    assert [r.valid_to for r in history] == [history[1].valid_from, history[2].valid_from, None]


def test_history_keeps_records_that_left_the_topic(spark, tmp_path):
    table = str(tmp_path / "history")
    old = land(spark, tmp_path / "old", "entity_records", [(1, 0, person(7, "a"))])
    new = land(spark, tmp_path / "new", "entity_records", [(2, 9, person(7, "b"))])
    records.entity_history(spark, old, table=table)
    rows = records.entity_history(spark, new, table=table).orderBy("version").collect()
    assert [(r.version, r.name, r.valid_to) for r in rows] == [(1, "a", rows[1].valid_from), (2, "b", None)]


def frame(sequence, price, second=30):
    ticker = {"type": "ticker", "product_id": "AAA-USD", "price": price}
    return {
        "channel": "ticker", "client_id": "", "timestamp": f"2024-01-01T10:00:{second}.000000000Z",
        "sequence_num": sequence, "events": [{"type": "update", "tickers": [ticker]}],
    }


def test_close_is_replaced_only_by_a_later_tick(spark, tmp_path):
    table = str(tmp_path / "closes")
    late = land(spark, tmp_path / "late", "feed_frames", [(1, 0, frame(10, "5"))])
    # Older ticks of the same instant, more of them than are stored.
    older = land(spark, tmp_path / "older", "feed_frames", [(2, 0, frame(9, "4")), (3, 0, frame(8, "3"))])
    whole = land(
        spark, tmp_path / "all", "feed_frames",
        [(1, 0, frame(10, "5")), (2, 0, frame(9, "4")), (3, 0, frame(8, "3")), (4, 1, frame(11, "6", 31))],
    )
    ticks.daily_close_from_ticks(spark, late, table=table)
    assert [int(r.close) for r in ticks.daily_close_from_ticks(spark, older, table=table).collect()] == [5]
    merged = ticks.daily_close_from_ticks(spark, whole, table=table).collect()
    assert merged == ticks.daily_close_from_ticks(spark, whole).collect()
    assert [(int(r.close), r.ticks) for r in merged] == [(6, 4)]
