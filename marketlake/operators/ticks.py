"""Prices from feed ticks: latest ticker per product, one-minute bars, daily
closes and approximate price quantiles.

All are keyed aggregations over the ticks of distinct payloads (see
:func:`marketlake.operators.feed.payload_ticks`).
They use ``max_by``/``min_by`` and sketches, which aggregate partially before the
shuffle, so a product carrying a large share of the ticks is reduced on the map
side rather than sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import json as J
from marketlake.operators import feed

LATEST_COLUMNS = ["product_id", "event_time", "sequence_num"] + feed.NUMBER_FIELDS
# The latest tick with the positions that complete its order, for merges.
LATEST_ORDERED_COLUMNS = LATEST_COLUMNS + ["event_index", "ticker_index"]
CLOSE_COLUMNS = ["product_id", "dt", "close", "ticks", "last_time"]
# Which close of a day is the later one: the order of ticks.
CLOSE_ORDER = ["last_time", "sequence_num", "event_index", "ticker_index"]


def latest_ticker(ticks: DataFrame) -> DataFrame:
    """The latest tick of each product by (event time, sequence number, event
    index, ticker index), nulls lowest, with its event and ticker index."""
    row = F.struct(*[c for c in LATEST_ORDERED_COLUMNS if c != "product_id"])
    return (
        feed.priced_ticks(ticks)
        .groupBy("product_id")
        .agg(F.max_by(row, feed.tick_order()).alias("_r"))
        .select("product_id", "_r.*")
        .select(*LATEST_ORDERED_COLUMNS)
    )


def _bucketed(ticks: DataFrame, bucket: str) -> DataFrame:
    return feed.priced_ticks(ticks).withColumn("_bucket", F.col(bucket))


MINUTE_MICROS = 60_000_000


def minute_bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close and tick count per product and UTC minute.

    Spark sorts the ticks by the grouping columns here, as the order of ticks is a
    struct. The minute is a plain number and comes first, so that nearly all comparisons
    are of two numbers. It is taken from ticks whose time is known: a time window would
    check that for itself, and read each frame's time twice.
    """
    micros = F.unix_micros("event_time")
    unique = feed.priced_ticks(ticks).withColumn("_minute", micros - F.pmod(micros, F.lit(MINUTE_MICROS)))
    order = feed.tick_order()
    return unique.groupBy("_minute", "product_id").agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    ).select(
        "product_id",
        F.timestamp_micros("_minute").alias("window_start"),
        F.timestamp_micros(F.col("_minute") + MINUTE_MICROS).alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        "ticks",
    )


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Close (price of the last tick), tick count and last tick time per product
    and UTC date, with the positions that complete the last tick's order."""
    unique = _bucketed(ticks.withColumn("_d", J.utc_date(F.col("event_time"))), "_d")
    last = F.struct(
        F.col("price").alias("close"), F.col("event_time").alias("last_time"), "sequence_num", "event_index", "ticker_index"
    )
    return (
        unique.groupBy("product_id", F.col("_bucket").alias("dt"))
        .agg(F.max_by(last, feed.tick_order()).alias("_r"), F.count(F.lit(1)).alias("ticks"))
        .select("product_id", "dt", "ticks", "_r.*")
        .select(*CLOSE_COLUMNS, "sequence_num", "event_index", "ticker_index")
    )


def daily_price_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of traded price per product and
    UTC date, with the exact tick count."""
    unique = _bucketed(ticks.withColumn("_d", J.utc_date(F.col("event_time"))), "_d")
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.95], accuracy)
    return unique.groupBy("product_id", "_bucket").agg(
        F.count(F.lit(1)).alias("ticks"), q.alias("_q")
    ).select(
        "product_id",
        F.col("_bucket").alias("dt"),
        "ticks",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
    )


def daily_product_activity(ticks: DataFrame) -> DataFrame:
    """Per product and UTC date: ticks, ticks with a usable price, first and last
    tick time, and the lowest and highest sequence number, to spot products that
    went silent or stopped pricing. One partial aggregation."""
    timed = feed.with_known(ticks, "product_id", "event_time")
    return timed.groupBy("product_id", J.utc_date(F.col("event_time")).alias("dt")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count("price").alias("priced_ticks"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.min("sequence_num").alias("min_sequence_num"),
        F.max("sequence_num").alias("max_sequence_num"),
    )


def close_prices(closes: DataFrame) -> DataFrame:
    """Daily closes in the shape of a price history, as the risk operators read it."""
    return closes.select(F.col("product_id").alias("symbol"), "dt", F.col("close").cast("double").alias("adj_close"))
