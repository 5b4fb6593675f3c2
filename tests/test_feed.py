"""Feed jobs against plain-Python statements of their rules."""

import collections
import json

import duckdb
import pytest

from marketlake.operators import feed as feed_ops
from marketlake.plans import feed
from tests.brute import frame as obj
from tests.brute import frame_kind as kind


@pytest.fixture(scope="module")
def records(base):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT \"partition\", \"offset\", key, value, timestamp FROM read_parquet('{base}/feed_frames.parquet')"
    ).fetchall()
    return rows


def _text(x):
    if x is None:
        return None
    if isinstance(x, _Integer):
        return x.text
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (int, float)):
        return repr(x)
    return json.dumps(x, separators=(",", ":"))


def _first(seq):
    return seq[0] if isinstance(seq, list) and seq and isinstance(seq[0], dict) else {}


def test_ticker_flatten(spark, base, records):
    got = collections.Counter(tuple(r) for r in feed.ticker_flatten(spark, base).collect())
    assert got == _flat_rows(records)


def test_validation_summary_laws(spark, base, records):
    rows = feed.feed_validation_summary(spark, base).collect()
    kinds = collections.Counter(kind(v) for _, _, _, v, _ in records)
    assert sum(r.records for r in rows) == len(records)
    assert sum(r.empty for r in rows) == kinds["empty"]
    assert sum(r.parsed for r in rows) == kinds["object"]
    for r in rows:
        assert r.empty + r.malformed + r.parsed == r.records <= r.stored_rows
    tickers = 0
    for _, _, _, v, _ in records:
        j = obj(v)
        if j is not None and isinstance(j.get("events"), list):
            for e in j["events"]:
                if isinstance(e, dict) and isinstance(e.get("tickers"), list):
                    tickers += len(e["tickers"])
    assert sum(r.tickers for r in rows) == tickers


def test_malformed_and_sequence_gaps(spark, base, records):
    bad = {(p, o) for p, o, _, v, _ in records if kind(v) not in ("empty", "object")}
    got = {(r.partition, r.offset) for r in feed.malformed_frames(spark, base).collect()}
    assert got == bad
    seqs = sorted({obj(v)["sequence_num"] for _, _, _, v, _ in records
                   if obj(v) is not None and type(obj(v).get("sequence_num")) is int})
    gaps = {(a, b, b - a - 1) for a, b in zip(seqs, seqs[1:]) if b - a > 1}
    assert {tuple(r) for r in feed.sequence_gaps(spark, base).collect()} == gaps


def test_distinct_frames(spark, base, records):
    groups = collections.defaultdict(list)
    for p, o, _, v, ts in records:
        if v:
            groups[bytes(v)].append((ts, p, o))
    got = {r.payload.encode(): (r.records, r.first_partition, r.first_offset)
           for r in feed.distinct_frames(spark, base).collect()}
    assert got == {k: (len(g), min(g)[1], min(g)[2]) for k, g in groups.items()}


def test_typed_ticks_cover_every_ticker_object(spark, base, records):
    n = 0
    for _, _, _, v, _ in records:
        j = obj(v)
        if j and isinstance(j.get("events"), list):
            for e in j["events"]:
                if isinstance(e, dict) and isinstance(e.get("tickers"), list):
                    n += sum(1 for t in e["tickers"] if isinstance(t, dict))
    ticks = feed.typed_ticks(spark, base)
    assert ticks.count() == n
    assert ticks.select("partition", "offset", "event_index", "ticker_index").distinct().count() == n


def test_subscriptions(spark, base, records):
    subs = duckdb.connect().execute(
        f"SELECT DISTINCT channel, product_id FROM read_parquet('{base}/feed_subscriptions.parquet')").fetchall()
    expected = set()
    for p, o, _, v, _ in records:
        j = obj(v)
        if j is None:
            continue
        ch = j.get("channel") if isinstance(j.get("channel"), str) else None
        prod = _first(_first(j.get("events")).get("tickers")).get("product_id")
        if any(c == ch and (q is None or q == prod) for c, q in subs):
            expected.add((p, o))
    got = [(r.partition, r.offset) for r in feed.subscription_match(spark, base).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    cov = feed.subscription_coverage(spark, base).collect()
    assert len(cov) == len(subs)


def test_frames_to_records_keys(spark, base, records):
    expected = collections.Counter()
    for _, _, _, v, _ in records:
        j = obj(v)
        if j is not None and type(j.get("sequence_num")) is int:
            expected[(str(j["sequence_num"]).encode(), bytes(v))] += 1
    got = collections.Counter((bytes(r.key), bytes(r.value)) for r in feed.frames_to_records(spark, base).collect())
    assert got == expected


class _Number(str):
    """A JSON number kept as the text it was written with."""


class _Integer(int):
    """A JSON integer that also keeps its text."""


def _raw(value):
    def integer(text):
        n = _Integer(text)
        n.text = text
        return n

    return json.loads(bytes(value).decode("utf-8"), parse_float=_Number, parse_int=integer)


def _flat_rows(records):
    rows = collections.Counter()
    for _, _, _, value, _ in records:
        if obj(value) is None:
            rows[(None,) * 14] += 1
            continue
        j = _raw(value)
        e0 = _first(j.get("events"))
        t0 = _first(e0.get("tickers"))
        seq = j.get("sequence_num")
        seq = int(seq) if isinstance(seq, _Integer) and -(2**63) <= seq < 2**63 else None
        head = (_text(j.get("channel")), _text(j.get("client_id")), _text(j.get("timestamp")), seq)
        rest = (_text(e0.get("type")), _text(t0.get("type")), _text(t0.get("product_id")))
        rows[head + rest + tuple(_text(t0.get(k)) for k in feed_ops.NUMBER_FIELDS)] += 1
    return rows


def test_feed_filter(spark, base, records):
    products = {p for (p,) in duckdb.connect().execute(
        f"SELECT product_id FROM read_parquet('{base}/feed_subscriptions.parquet') WHERE product_id IS NOT NULL").fetchall()}
    expected = collections.Counter({
        row: n for row, n in _flat_rows(records).items()
        if row[0] in ("ticker", "heartbeats") and (row[6] is None or row[6] in products)
    })
    got = collections.Counter(tuple(r) for r in feed.feed_filter(spark, base).collect())
    assert got == expected


def test_feed_delay_hourly(spark, base, records):
    import datetime as dt
    import re

    iso = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})$")
    hours = collections.defaultdict(list)
    for _, _, _, value, broker in records:
        j = obj(value)
        m = iso.match(j.get("timestamp")) if j is not None and isinstance(j.get("timestamp"), str) else None
        if not m:
            continue
        frac = (m.group(7) or "").ljust(6, "0")[:6]
        tz = dt.timezone.utc if m.group(8) == "Z" else dt.timezone(
            (1 if m.group(8)[0] == "+" else -1) * dt.timedelta(hours=int(m.group(8)[1:3]), minutes=int(m.group(8)[4:6])))
        t = dt.datetime(*map(int, m.groups()[:6]), int(frac), tzinfo=tz).astimezone(dt.timezone.utc)
        b = broker.astimezone(dt.timezone.utc)
        delay = (b - t) // dt.timedelta(microseconds=1)
        hours[t.replace(minute=0, second=0, microsecond=0, tzinfo=None)].append(delay)
    expected = {h: (len(d), min(d), max(d), sum(x > 60_000_000 for x in d)) for h, d in hours.items()}
    got = {r.window_start: (r.records, r.min_delay_us, r.max_delay_us, r.delayed_over_60s)
           for r in feed.feed_delay_hourly(spark, base).collect()}
    assert got == expected


# Made-up frames with unusual shapes, for the flatten and typing rules.
ODD_FRAMES = [
    '{"channel":"ticker","timestamp":"2024-01-01T00:00:00Z","sequence_num":-5,"events":[{"type":"update","tickers":[{"product_id":"A","price":1.50,"volume_24_h":2e3}]}]}',
    '{"channel":"ticker","timestamp":"2024-01-01T00:00:00.5+01:00","sequence_num":"7","events":{"type":"x"}}',
    '{"channel":"ticker","sequence_num":8,"events":[{"tickers":[null,{"product_id":"B","price":"  3"},{"product_id":7,"price":"-0.000000000000000000500"}]}]}',
    '{"channel":5,"client_id":true,"timestamp":null,"sequence_num":9.0,"events":[]}',
    '{"channel":"ticker","a":1,"a":2}',
    '{"channel":"ticker","events":[]} trailing',
    '  {"channel":"heartbeats","sequence_num":10,"events":[{"current_time":"x","heartbeat_counter":3}]}\n',
    '{"channel":"ticker","sequence_num":99999999999999999999,"events":[{"type":"snapshot","tickers":[{"product_id":"C","price":"123456789012345678901"},{"product_id":"C","price":"1e-3"}]}]}',
]


def test_odd_frame_shapes(spark):
    import datetime as dt

    records = [(0, i, None, f.encode(), dt.datetime(2024, 1, 1)) for i, f in enumerate(ODD_FRAMES)]
    df = spark.createDataFrame(
        [(None, v, "t", p, o, ts, 0) for p, o, _, v, ts in records],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    got = collections.Counter(tuple(r) for r in feed_ops.flatten_records(df).collect())
    assert got == _flat_rows(records)
    ticks = {(r.offset, r.event_index, r.ticker_index): (r.product_id, r.price, r.volume_24_h, r.sequence_num)
             for r in feed_ops.typed_ticks(df).collect()}
    import decimal
    assert ticks == {
        (0, 0, 0): ("A", decimal.Decimal("1.5"), decimal.Decimal("2000"), -5),
        (2, 0, 1): ("B", None, None, 8),
        (2, 0, 2): ("7", decimal.Decimal("-1E-18"), None, 8),
        (7, 0, 0): ("C", None, None, None),
        (7, 0, 1): ("C", decimal.Decimal("0.001"), None, None),
    }


def test_validation_summary_figures(spark, base):
    rows = duckdb.connect().execute(
        f"SELECT \"partition\", \"offset\", value FROM read_parquet('{base}/feed_frames.parquet')").fetchall()
    stored = collections.Counter(p for p, _, _ in rows)
    expected = {}
    for (p, _), v in {(p, o): v for p, o, v in rows}.items():
        e = expected.setdefault(p, collections.Counter())
        e["records"] += 1
        e[{"empty": "empty", "object": "parsed"}.get(kind(v), "malformed")] += 1
        j = obj(v)
        if j is not None:
            e["ticker_frames"] += j.get("channel") == "ticker"
            e["heartbeat_frames"] += j.get("channel") == "heartbeats"
            for ev in j["events"] if isinstance(j.get("events"), list) else []:
                if isinstance(ev, dict) and isinstance(ev.get("tickers"), list):
                    e["tickers"] += len(ev["tickers"])
    got = {r.partition: r for r in feed.feed_validation_summary(spark, base).collect()}
    assert set(got) == set(expected)
    for p, e in expected.items():
        assert got[p].stored_rows == stored[p]
        for name in ("records", "empty", "malformed", "parsed", "ticker_frames", "heartbeat_frames", "tickers"):
            assert getattr(got[p], name) == e[name], (p, name)


def test_subscription_coverage_figures(spark, base, records):
    subs = duckdb.connect().execute(
        f"SELECT DISTINCT channel, product_id FROM read_parquet('{base}/feed_subscriptions.parquet')").fetchall()
    parsed = []
    for p, o, _, v, ts in records:
        j = obj(v)
        if j is not None:
            ch = j.get("channel") if isinstance(j.get("channel"), str) else None
            prod = _text(_first(_first(j.get("events")).get("tickers")).get("product_id"))
            parsed.append((ch, prod, ts))
    expected = {}
    for c, q in subs:
        hits = [ts for ch, prod, ts in parsed if ch == c and (q is None or prod == q)]
        expected[(c, q)] = (len(hits), max(hits).replace(tzinfo=None) if hits else None)
    got = {(r.channel, r.product_id): (r.matched_records, r.last_seen) for r in feed.subscription_coverage(spark, base).collect()}
    assert got == expected
