"""Trades from ``market_trades`` frames: clean prints, bars, and the ticker before each.

Snapshots and retries repeat trades; a trade is named by product and trade id, and its
first usable print counts. A busy product's trades are never put into one task: work
that depends on what came before runs within short time ranges, and each range takes
over a small summary of all earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import json as J
from marketlake.operators import feed
from marketlake.operators.payloads import parse_payloads

TRADE_COLUMNS = ["product_id", "trade_id", "trade_time", "price", "size", "side"]
# Where a print arrived; the first one of a trade counts.
ARRIVAL = ["broker_time", "partition", "offset", "event_index", "trade_index"]
# What with_last_ticker reads of a tick.
TICK_COLUMNS = ["product_id", "event_time", "sequence_num", "event_index", "ticker_index", "price"]
LARGEST = 10**12
# Length of a time range, and traded value of a volume bar.
RANGE_SECONDS, BAR_VALUE = 600, 10_000


def usable_prints(records: DataFrame) -> DataFrame:
    """Every usable print in the frames of a trade topic, with its place of arrival.

    A print is usable if it has a product, a trade id and a time, and if its price and
    size are above 0 and below 10^12. Stored copies of a record give equal rows, which
    change nothing in :func:`first_prints`, so payloads are not shuffled to drop them."""
    parsed = parse_payloads(records)
    events = parsed.where(J.json_string(J.field(F.col("_v"), "$.channel")) == "market_trades").select(
        F.col("timestamp").alias("broker_time"), "partition", "offset", "_text",
        F.posexplode(F.try_variant_get(F.col("_v"), "$.events", "array<variant>")).alias("event_index", "_event"),
    )
    trades = events.select(
        *ARRIVAL[:4], "_text",
        F.posexplode(F.try_variant_get(F.col("_event"), "$.trades", "array<variant>")).alias("trade_index", "_trade"),
    )
    trade = F.col("_trade")
    named = trades.select(
        *ARRIVAL, "_text", "_trade",
        J.json_string(J.field(trade, "$.product_id")).alias("product_id"),
        J.json_string(J.field(trade, "$.trade_id")).alias("trade_id"),
        J.iso_instant(J.json_string(J.field(trade, "$.time"))).alias("trade_time"),
    ).where((F.length("product_id") > 0) & (F.length("trade_id") > 0) & F.col("trade_time").isNotNull())
    keep = [*ARRIVAL, "product_id", "trade_id", "trade_time"]
    texts = J.with_field_texts(named, "_text", [(n, "_trade", f"$.{n}", n) for n in ("price", "size", "side")], keep=keep)
    typed = texts.select(*keep, *[J.decimal_18(F.col(n)).alias(n) for n in ("price", "size")], "side")
    return typed.where(" AND ".join(f"{n} > 0 AND {n} < {LARGEST}" for n in ("price", "size")))


def first_prints(prints: DataFrame) -> DataFrame:
    """The first print of each trade, with its place of arrival."""
    row = F.struct(*ARRIVAL, "trade_time", "price", "size", "side")
    first = prints.groupBy("product_id", "trade_id").agg(F.min_by(row, F.struct(*ARRIVAL)).alias("_r"))
    return first.select("product_id", "trade_id", "_r.*").select(*TRADE_COLUMNS, *ARRIVAL)


def _time_range(time: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(time) / (seconds * 1_000_000))


def _trade_order() -> Column:
    return F.struct("trade_time", "trade_id")


def _bar_columns() -> list[Column]:
    order = _trade_order()
    return [
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("size").cast("decimal(38,18)").alias("volume"),
    ]


def minute_candles(trades: DataFrame) -> DataFrame:
    """Open, high, low, close, volume, trades and volume-weighted price per product and
    UTC minute."""
    minute = F.window("trade_time", "1 minute").alias("w")
    worth = F.sum(F.col("price").cast("double") * F.col("size").cast("double"))
    bars = trades.groupBy("product_id", minute).agg(
        *_bar_columns(), F.count("*").alias("trades"), (worth / F.sum("size").cast("double")).alias("vwap")
    )
    return bars.select(
        "product_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "open", "high", "low", "close", "volume", "trades", "vwap",
    )


def volume_bars(trades: DataFrame, bar_value: int = BAR_VALUE, seconds: int = RANGE_SECONDS) -> DataFrame:
    """Bars of equal traded value. A trade belongs to the bar in which it starts: the
    exact value of all earlier trades of its product over ``bar_value``, rounded down.

    Values are summed per time range first. A trade then needs the sum of the ranges
    before its own, one row per range, and that of earlier trades within it."""
    # Spark rounds this product half up to six decimals.
    valued = trades.withColumn("value", F.col("price") * F.col("size")).withColumn("range", _time_range("trade_time", seconds))
    keys = ["product_id", "range"]
    earlier = Window.partitionBy("product_id").orderBy("range")
    within = Window.partitionBy(*keys).orderBy("trade_time", "trade_id").rowsBetween(Window.unboundedPreceding, 0)
    sums = valued.groupBy(*keys).agg(F.sum("value").alias("sum"))
    bases = sums.select(*keys, (F.sum("sum").over(earlier) - F.col("sum")).alias("base"))
    placed = valued.withColumn("before", F.sum("value").over(within) - F.col("value")).join(bases, keys)
    return placed.withColumn("bar", F.expr(f"(base + before) div {bar_value}")).groupBy("product_id", "bar").agg(
        F.min("trade_time").alias("start_time"), F.max("trade_time").alias("end_time"), *_bar_columns(),
        F.sum("value").cast("decimal(38,6)").alias("value"), F.count("*").alias("trades"),
    )


def with_last_ticker(trades: DataFrame, ticks: DataFrame, seconds: int = RANGE_SECONDS) -> DataFrame:
    """Each trade beside the latest tick of its product at or before its time, however
    old, with the tick's age in microseconds and the price difference in percent.

    Trades and ticks of a product are sorted together within time ranges. A trade that
    has no earlier tick in its range takes the last one of the ranges before."""
    keys = ["product_id", "range"]
    order = ["sequence_num", "event_index", "ticker_index"]
    seen = F.struct(F.col("event_time").alias("time"), F.col("price").alias("price"))
    priced = feed.priced_ticks(ticks).select(
        "product_id", F.col("event_time").alias("time"), F.lit(0).alias("is_trade"), *order, seen.alias("tick"),
        *[F.lit(None).cast(trades.schema[c].dataType).alias(c) for c in ("trade_id", "price")],
    )
    asked = trades.select(
        "product_id", F.col("trade_time").alias("time"), F.lit(1).alias("is_trade"),
        *[F.lit(None).cast(ticks.schema[c].dataType).alias(c) for c in order],
        F.lit(None).cast(priced.schema["tick"].dataType).alias("tick"), "trade_id", "price",
    )
    both = priced.unionByName(asked).withColumn("range", _time_range("time", seconds))
    so_far = Window.partitionBy(*keys).orderBy("time", "is_trade", *order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("product_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    lasts = both.groupBy(*keys).agg(
        F.max_by("tick", F.when(F.col("is_trade") == 0, F.struct("time", *order))).alias("tick")
    )
    carried = lasts.select(*keys, F.last("tick", ignorenulls=True).over(before).alias("carried"))
    found = both.withColumn("last", F.last("tick", ignorenulls=True).over(so_far)).where("is_trade = 1")
    matched = found.join(carried, keys).withColumn("last", F.coalesce("last", "carried"))
    ratio = F.try_divide(F.col("price").cast("double"), F.col("last.price").cast("double"))
    return matched.select(
        "product_id", "trade_id", F.col("time").alias("trade_time"), "price",
        F.col("last.time").alias("ticker_time"), F.col("last.price").alias("ticker_price"),
        (F.unix_micros("time") - F.unix_micros("last.time")).alias("age_us"), (100 * (ratio - 1)).alias("diff_pct"),
    )
