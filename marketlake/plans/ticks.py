"""Jobs that price products from the feed itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.operators import feed, risk, ticks
from marketlake.session import new_location
from marketlake.sources import tables, topic


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.replay_topic(spark, tables.table_path(base_dir, "feed_frames"))


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.typed_ticks(_records(spark, base_dir))


def _payload_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.payload_ticks(_records(spark, base_dir))


def latest_ticker_upsert(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge the latest tick of each product into a current-ticker table; an
    older tick never replaces a newer one, whatever the order of arrival.

    The table also keeps each tick's event and ticker index, so that later
    merges compare ticks by their full order."""
    latest = ticks.latest_ticker(_ticks(spark, base_dir))
    path = table or new_location(spark, "current_tickers")
    order = ["event_time", "sequence_num", "event_index", "ticker_index"]
    merged = tables.merge_by_key(spark, path, latest, keys=["product_id"], order=order)
    return merged.select(*ticks.LATEST_COLUMNS)


def tick_bars_1m(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-minute OHLC bars and tick counts per product."""
    return ticks.minute_bars(_payload_ticks(spark, base_dir))


def daily_close_from_ticks(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Daily closes per product, merged into a close table keyed by (product, date);
    a re-run replaces a day only with a later close, by the full order of ticks."""
    closes = ticks.daily_closes(_payload_ticks(spark, base_dir))
    path = table or new_location(spark, "daily_closes")
    merged = tables.merge_by_key(spark, path, closes, keys=["product_id", "dt"], order=ticks.CLOSE_ORDER, largest=["ticks"])
    return merged.select(*ticks.CLOSE_COLUMNS)


def tick_price_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate daily median and 95th percentile of each product's price."""
    return ticks.daily_price_quantiles(_payload_ticks(spark, base_dir))


def tick_basket_var(spark: SparkSession, base_dir: str) -> DataFrame:
    """Historical VaR of portfolios holding feed products, priced by daily
    closes built from the feed."""
    clean = ticks.close_prices(ticks.daily_closes(_payload_ticks(spark, base_dir)))
    holdings = risk.clean_holdings(tables.read_table(spark, base_dir, "portfolio_weights"))
    daily = risk.daily_portfolio_pct(clean, holdings)
    return risk.historical_var(daily)


def feed_products_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product and UTC day: ticks, priced ticks, first and last tick time and
    sequence-number range, over ticks of distinct payloads."""
    return ticks.daily_product_activity(_payload_ticks(spark, base_dir))
