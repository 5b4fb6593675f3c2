"""Jobs over a landed trade topic (``trade_frames``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import json as J
from marketlake.operators import feed, trades
from marketlake.session import new_location
from marketlake.sources import tables, topic


def trade_prints(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge the first print of every trade into a trade table. A print that arrived
    earlier than the stored one replaces it, and only the days of changed trades are
    written again."""
    records = topic.replay_topic(spark, tables.table_path(base_dir, "trade_frames"))
    first = trades.first_prints(trades.usable_prints(records))
    path = table or new_location(spark, "trades")
    merged = tables.merge_first(
        spark, path, first, keys=["product_id", "trade_id"], order=trades.ARRIVAL, place=J.utc_date(F.col("trade_time"))
    )
    return merged.select(*trades.TRADE_COLUMNS)


def trade_bars_1m(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute candles with volume and volume-weighted price per product."""
    return trades.minute_candles(trade_prints(spark, base_dir))


def trade_volume_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars of equal traded value per product."""
    return trades.volume_bars(trade_prints(spark, base_dir))


def trades_with_last_ticker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade beside the ticker price last seen before it.

    The ticks are read more than once to match them, so they are stored first. Parsing
    follows the shuffle that makes payloads distinct, which spreads it over tasks however
    few files hold the frames."""
    frames = topic.replay_topic(spark, tables.table_path(base_dir, "feed_frames"))
    ticks = feed.priced_ticks(feed.payload_ticks(frames)).select(*trades.TICK_COLUMNS)
    stored = tables.write_table(ticks, new_location(spark, "priced_ticks"))
    return trades.with_last_ticker(trade_prints(spark, base_dir), stored)
