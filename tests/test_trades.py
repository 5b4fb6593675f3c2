"""Trade jobs against plain-Python statements of their rules."""

import bisect
import collections
import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlake.operators import feed, trades as ops
from marketlake.plans import feed as feed_plans
from marketlake.plans import trades
from tests.brute import kind


def _number(value):
    try:
        return Decimal(str(value)) if isinstance(value, (str, Decimal, int)) and not isinstance(value, bool) and str(value) else None
    except ArithmeticError:
        return None


def first_prints(base):
    rows = duckdb.connect().execute(
        f'SELECT DISTINCT timestamp, "partition", "offset", value FROM read_parquet(\'{base}/trade_frames.parquet\')').fetchall()
    found = {}
    for at, partition, offset, value in rows:
        frame = json.loads(bytes(value), parse_float=Decimal) if kind(value) == "object" else {}
        if frame.get("channel") != "market_trades":
            continue
        for e, event in enumerate(frame.get("events") or []):
            for t, trade in enumerate(event.get("trades") or []):
                product, name, time = (trade.get(k) for k in ("product_id", "trade_id", "time"))
                price, size = _number(trade.get("price")), _number(trade.get("size"))
                if not (isinstance(product, str) and product and isinstance(name, str) and name and time and price and size):
                    continue
                if 0 < price < 10**12 and 0 < size < 10**12:
                    time = dt.datetime.fromisoformat(time.replace("Z", "+00:00")).replace(tzinfo=None)
                    print_ = ((at, partition, offset, e, t), (time, price, size, trade.get("side")))
                    found[product, name] = min(found.get((product, name), print_), print_, key=lambda p: p[0])
    return {key: row for key, (_, row) in found.items()}


@pytest.fixture(scope="module")
def expected(base):
    return first_prints(base)


def test_trade_prints(spark, base, expected):
    got = {(r.product_id, r.trade_id): (r.trade_time, r.price, r.size, r.side) for r in trades.trade_prints(spark, base).collect()}
    assert len(got) > 1000 and got == expected


def test_merges_keep_the_first_print(spark, sf0001, tmp_path):
    """Prints made up for the test: a later one, an earlier one dated another day, and a new trade."""
    path = str(tmp_path / "trades")
    stored = {r.asDict()["trade_id"] for r in trades.trade_prints(spark, sf0001, table=path).collect()}
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "trades").rglob("*.parquet")}
    trades.trade_prints(spark, sf0001, table=path)
    assert files == {f: f.stat().st_mtime_ns for f in (tmp_path / "trades").rglob("*.parquet")}
    one = spark.read.parquet(path).drop("_place").orderBy("broker_time").first().asDict()
    day = dt.timedelta(days=1)
    rows = [
        {**one, "broker_time": one["broker_time"] - day, "trade_time": one["trade_time"] - 3 * day, "side": "FIRST"},
        {**one, "trade_id": "new", "side": "NEW"},
    ]
    for update in (rows, [{**one, "broker_time": one["broker_time"] + day, "side": "LATE"}]):
        table = spark.createDataFrame(update, spark.read.parquet(path).drop("_place").schema)
        from marketlake.sources import tables

        tables.merge_first(spark, path, table, ["product_id", "trade_id"], ops.ARRIVAL, F.to_date("trade_time"))
    after = spark.read.parquet(path).collect()
    assert len(after) == len(spark.read.parquet(path).select("product_id", "trade_id").distinct().collect())
    assert {r.side for r in after if r.trade_id == one["trade_id"] and r.product_id == one["product_id"]} == {"FIRST"}
    assert {r.trade_id for r in after} == stored | {"new"}
    assert sum(f in files and f.stat().st_mtime_ns == files[f] for f in (tmp_path / "trades").rglob("*.parquet")) > 0


def test_bars(spark, base, expected):
    products = collections.defaultdict(list)
    for (product, name), (time, price, size, _) in expected.items():
        products[product].append((time, name.encode(), price, size))
    bars, minutes = {}, {}
    for product, rows in products.items():
        before = Decimal(0)
        for time, _, price, size in sorted(rows):
            value = (price * size).quantize(Decimal("0.000001"), ROUND_HALF_UP)
            bars.setdefault((product, int(before // 10_000)), []).append((time, price, size, value))
            minutes.setdefault((product, time.replace(second=0, microsecond=0)), []).append((time, price, size, value))
            before += value

    def shape(rows):
        prices = [r[1] for r in rows]
        return prices[0], max(prices), min(prices), prices[-1], sum(r[2] for r in rows), len(rows)

    got = trades.trade_volume_bars(spark, base).collect()
    assert {(r.product_id, r.bar): (r.open, r.high, r.low, r.close, r.volume, r.trades) for r in got} == {k: shape(v) for k, v in bars.items()}
    assert all((r.start_time, r.end_time, r.value) == (b[0][0], b[-1][0], sum(x[3] for x in b)) for r in got for b in [bars[r.product_id, r.bar]])
    candles = trades.trade_bars_1m(spark, base).collect()
    assert {(r.product_id, r.window_start): (r.open, r.high, r.low, r.close, r.volume, r.trades) for r in candles} == {k: shape(v) for k, v in minutes.items()}
    for r in candles:
        rows = minutes[r.product_id, r.window_start]
        assert r.vwap == pytest.approx(float(sum(x[1] * x[2] for x in rows) / sum(x[2] for x in rows)))


def test_last_ticker(spark, base, expected):
    ticks = collections.defaultdict(list)
    low = -(2**63)
    for r in feed.priced_ticks(feed_plans.typed_ticks(spark, base)).collect():
        place = (low if r.sequence_num is None else r.sequence_num, r.event_index, r.ticker_index)
        ticks[r.product_id].append((r.event_time, *place, r.price))
    for rows in ticks.values():
        rows.sort()
    got = trades.trades_with_last_ticker(spark, base).collect()
    assert len(got) == len(expected)
    for r in got:
        rows = ticks[r.product_id]
        at = bisect.bisect_right(rows, r.trade_time, key=lambda t: t[0]) - 1
        want = (rows[at][0], rows[at][4]) if at >= 0 else (None, None)
        assert (r.ticker_time, r.ticker_price) == want
        if at >= 0:
            assert r.age_us == (r.trade_time - r.ticker_time) // dt.timedelta(microseconds=1)
            assert r.diff_pct == pytest.approx(100 * (float(r.price) / float(r.ticker_price) - 1), abs=1e-9)


def test_a_tick_days_before_its_trade(spark):
    """A tick and trades made up for the test."""
    day = dt.datetime(2024, 1, 1)
    ticks = spark.createDataFrame([("A", day, 1, 0, 0, Decimal(5))], "product_id string, event_time timestamp, sequence_num long, event_index int, ticker_index int, price decimal(38,18)")
    rows = [("A", "1", day + dt.timedelta(days=9), Decimal(6)), ("A", "2", day - dt.timedelta(seconds=1), Decimal(6)), ("A", "3", day, Decimal(5))]
    table = spark.createDataFrame(rows, "product_id string, trade_id string, trade_time timestamp, price decimal(38,18)")
    got = {r.trade_id: (r.age_us, r.diff_pct) for r in ops.with_last_ticker(table, ticks).collect()}
    assert got == {"1": (9 * 86_400_000_000, pytest.approx(20)), "2": (None, None), "3": (0, 0.0)}
