"""Tick-price jobs against a plain-Python computation from the same frames."""

import collections
import datetime as dt
import decimal
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlake.functions import json as J
from marketlake.operators import feed
from marketlake.plans import ticks
from tests.brute import obj

_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?Z$")


def _instant(text):
    m = _ISO.match(text) if isinstance(text, str) else None
    if not m:
        return None
    frac = (m.group(7) or "").ljust(6, "0")[:6]
    return dt.datetime(*map(int, m.groups()[:6]), int(frac))


def _price(x):
    if isinstance(x, bool) or x is None:
        return None
    text = x if isinstance(x, str) else repr(x)
    if not re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", text):
        return None
    d = decimal.Decimal(text).quantize(decimal.Decimal("1e-18"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < 10**20 else None


@pytest.fixture(scope="module")
def payload_ticks(base):
    values = duckdb.connect().execute(
        f"SELECT DISTINCT value FROM read_parquet('{base}/feed_frames.parquet') WHERE value IS NOT NULL").fetchall()
    out = []
    for (v,) in values:
        j = obj(v)
        if j is None or not isinstance(j.get("events"), list):
            continue
        seq = j.get("sequence_num") if type(j.get("sequence_num")) is int else None
        ts = _instant(j.get("timestamp"))
        for e, ev in enumerate(j["events"]):
            if not isinstance(ev, dict) or not isinstance(ev.get("tickers"), list):
                continue
            for t, tk in enumerate(ev["tickers"]):
                if not isinstance(tk, dict):
                    continue
                prod, price = tk.get("product_id"), _price(tk.get("price"))
                if isinstance(prod, str) and ts is not None and price is not None:
                    out.append((prod, ts, seq, e, t, price))
    return out


def _order(tick):
    _, ts, seq, e, t, _ = tick
    return (ts, (0, 0) if seq is None else (1, seq), e, t)


def test_minute_bars(spark, base, payload_ticks):
    groups = collections.defaultdict(list)
    for tk in payload_ticks:
        groups[(tk[0], tk[1].replace(second=0, microsecond=0))].append(tk)
    expected = {}
    for key, g in groups.items():
        g.sort(key=_order)
        prices = [x[5] for x in g]
        expected[key] = (g[0][5], max(prices), min(prices), g[-1][5], len(g))
    got = {(r.product_id, r.window_start): (r.open, r.high, r.low, r.close, r.ticks)
           for r in ticks.tick_bars_1m(spark, base).collect()}
    assert got == expected


def test_daily_closes_and_quantiles(spark, base, payload_ticks):
    groups = collections.defaultdict(list)
    for tk in payload_ticks:
        groups[(tk[0], tk[1].date())].append(tk)
    expected = {k: (max(g, key=_order)[5], len(g), max(x[1] for x in g)) for k, g in groups.items()}
    got = {(r.product_id, r.dt): (r.close, r.ticks, r.last_time)
           for r in ticks.daily_close_from_ticks(spark, base).collect()}
    assert got == expected
    for r in ticks.tick_price_quantiles_approx(spark, base).collect():
        prices = sorted(float(x[5]) for x in groups[(r.product_id, r.dt)])
        n = len(prices)
        assert r.ticks == n
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, p in enumerate(prices) if p == value]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_latest_ticker_and_merge_order(spark, base, tmp_path, payload_ticks):
    by_product = collections.defaultdict(list)
    for tk in payload_ticks:
        by_product[tk[0]].append(tk)
    expected = {p: max(g, key=_order)[1:3] + (max(g, key=_order)[5],) for p, g in by_product.items()}
    table = str(tmp_path / "current")
    first = ticks.latest_ticker_upsert(spark, base, table=table).collect()
    assert {r.product_id: (r.event_time, r.sequence_num, r.price) for r in first} == expected
    again = ticks.latest_ticker_upsert(spark, base, table=table).collect()
    assert sorted(again) == sorted(first)


def test_older_rows_never_replace_newer(spark, tmp_path):
    from marketlake.sources import tables

    path = str(tmp_path / "merge")
    newer = spark.createDataFrame([("a", 2, "new"), ("b", 1, "b1")], "k string, t int, v string")
    older = spark.createDataFrame([("a", 1, "old"), ("b", 3, "b3"), ("c", 0, "c0")], "k string, t int, v string")
    tables.merge_by_key(spark, path, newer, keys=["k"], order=["t"])
    merged = tables.merge_by_key(spark, path, older, keys=["k"], order=["t"])
    assert sorted(tuple(r) for r in merged.collect()) == [("a", 2, "new"), ("b", 3, "b3"), ("c", 0, "c0")]


def test_tick_basket_var(spark, base):
    rows = ticks.tick_basket_var(spark, base).collect()
    weights = duckdb.connect().execute(
        f"SELECT DISTINCT portfolio_id, symbol FROM read_parquet('{base}/portfolio_weights.parquet') WHERE weight IS NOT NULL"
    ).fetchall()
    products = {r.product_id for r in ticks.daily_close_from_ticks(spark, base).collect()}
    assert {r.portfolio_id for r in rows} == {p for p, s in weights if s in products}
    assert all(r.n_obs >= 1 and abs(r.var_10d_pct - r.var_1d_pct * 10 ** 0.5) < 1e-9 for r in rows)


def test_tick_basket_var_matches_statement(spark, base, tmp_path):
    from marketlake.plans.sql import load_sql
    from tests.compare import diff

    closes = ticks.daily_close_from_ticks(spark, base)
    prices = closes.selectExpr(
        "product_id AS symbol", "dt", "CAST(close AS DOUBLE) AS adj_close", "last_time AS fetched_at")
    prices.write.parquet(str(tmp_path / "closes"))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW daily_prices AS SELECT * FROM read_parquet('{tmp_path}/closes/*.parquet')")
    con.execute(f"CREATE VIEW portfolio_weights AS SELECT * FROM read_parquet('{base}/portfolio_weights.parquet')")
    expected = con.execute(load_sql()["portfolio_var"]).fetchall()
    assert not diff(ticks.tick_basket_var(spark, base).collect(), expected)


def test_feed_products_daily(spark, base):
    values = duckdb.connect().execute(
        f"SELECT DISTINCT value FROM read_parquet('{base}/feed_frames.parquet') WHERE value IS NOT NULL").fetchall()
    groups = collections.defaultdict(list)
    for (v,) in values:
        j = obj(v)
        if j is None or not isinstance(j.get("events"), list):
            continue
        seq = j.get("sequence_num") if type(j.get("sequence_num")) is int else None
        ts = _instant(j.get("timestamp"))
        for ev in j["events"]:
            if isinstance(ev, dict) and isinstance(ev.get("tickers"), list):
                for tk in ev["tickers"]:
                    if isinstance(tk, dict) and isinstance(tk.get("product_id"), str) and ts is not None:
                        groups[(tk["product_id"], ts.date())].append((ts, seq, _price(tk.get("price"))))
    expected = {}
    for k, g in groups.items():
        seqs = [s for _, s, _ in g if s is not None]
        expected[k] = (len(g), sum(p is not None for _, _, p in g), min(t for t, _, _ in g),
                       max(t for t, _, _ in g), min(seqs, default=None), max(seqs, default=None))
    got = {(r.product_id, r.dt): tuple(r)[2:] for r in ticks.feed_products_daily(spark, base).collect()}
    assert got == expected


def test_merge_survives_a_failed_write(spark, tmp_path):
    from marketlake.sources import tables

    path = tmp_path / "merge"
    first = spark.createDataFrame([("a", 1, "x")], "k string, t int, v string")
    tables.merge_by_key(spark, str(path), first, keys=["k"], order=["t"])
    (path / "v00000002").mkdir()  # made-up leftover of a merge that failed half way
    (path / "v00000002" / "part-0.parquet").write_bytes(b"not parquet")
    second = spark.createDataFrame([("a", 2, "y")], "k string, t int, v string")
    merged = tables.merge_by_key(spark, str(path), second, keys=["k"], order=["t"])
    assert [tuple(r) for r in merged.collect()] == [("a", 2, "y")]
    assert [tuple(r) for r in tables.read_merge_table(spark, str(path)).collect()] == [("a", 2, "y")]


def test_fields_are_typed_once_before_ticks_are_filtered(spark):
    rows = [("A", "2024-01-01 00:00:00", "1.5"), ("B", "2024-01-01 00:00:00", "none"), (None, "2024-01-01 00:00:00", "2")]
    texts = spark.createDataFrame(rows, "product_id string, time_text string, price_text string")
    typed = texts.select(
        "product_id", F.col("time_text").try_cast("timestamp").alias("event_time"), J.decimal_18(F.col("price_text")).alias("price")
    )
    priced = feed.priced_ticks(typed)
    assert [r.product_id for r in priced.collect()] == ["A"]
    plan = priced._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "price_text" in line]


def test_minute_bars_read_each_time_once(spark):
    from marketlake.operators import ticks as bars

    rows = [
        ("A", "1969-12-31 23:59:59.999999", 1, 3), ("A", "1969-12-31 23:59:00", 2, 1), ("A", "1970-01-01 00:00:00", 3, 2), ("A", "none", 4, 9),
    ]
    texts = spark.createDataFrame(rows, "product_id string, time_text string, sequence_num long, price int")
    typed = texts.select(
        "product_id", F.col("time_text").try_cast("timestamp").alias("event_time"), "sequence_num",
        F.lit(0).alias("event_index"), F.lit(0).alias("ticker_index"), F.col("price").cast("decimal(38,18)").alias("price"),
    )
    result = bars.minute_bars(typed)
    seconds = [F.unix_seconds(c).alias(c) for c in ("window_start", "window_end")]
    got = result.select(*seconds, *[F.col(c).cast("int") for c in ("open", "high", "low", "close", "ticks")]).collect()
    assert sorted(map(tuple, got)) == [(-60, 0, 1, 3, 1, 3, 2), (0, 60, 2, 2, 2, 2, 1)]
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "time_text" in line]
