"""Feed jobs over a landed feed topic (``feed_frames``) and the wanted
subscriptions (``feed_subscriptions``) under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import json as J
from marketlake.operators import feed, frames
from marketlake.session import new_location
from marketlake.sources import tables, topic


def _frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return topic.replay_topic(spark, tables.table_path(base_dir, "feed_frames"))


def _subscriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.read_table(spark, base_dir, "feed_subscriptions")


def ticker_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill of the main feed job: every landed record's header and first
    ticker as 14 flat text columns, written to a durable table."""
    flat = feed.flatten_records(_frames(spark, base_dir))
    return tables.write_table(flat, new_location(spark, "ticker_flatten"))


def typed_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ticker of every event with typed numbers and time, written to a
    durable table partitioned by UTC date of event time."""
    ticks = feed.typed_ticks(_frames(spark, base_dir)).withColumn(
        "event_date", J.utc_date(F.col("event_time"))
    )
    # Rebalanced by date before the partitioned write: each date is written by
    # few tasks (few files), and adaptive execution splits a date that holds a
    # large share of the ticks and merges small ones.
    balanced = ticks.hint("rebalance", "event_date")
    stored = tables.write_table(balanced, new_location(spark, "typed_ticks"), partition_by=["event_date"])
    return stored.select(*feed.TYPED_TICK_COLUMNS)


def feed_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat rows of the ticker and heartbeat channels whose product is null or
    among the subscribed products of any channel."""
    flat = feed.flatten_records(_frames(spark, base_dir))
    return frames.select_feed(flat, frames.FEED_CHANNELS, _subscriptions(spark, base_dir))


def subscription_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed records that match a subscription pair (a null product names the
    whole channel)."""
    return frames.match_subscriptions(_frames(spark, base_dir), _subscriptions(spark, base_dir))


def subscription_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched records and last broker time for every wanted pair, zero included."""
    return frames.subscription_coverage(_frames(spark, base_dir), _subscriptions(spark, base_dir))


def feed_validation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic partition: stored rows, records, empty, malformed and parsed
    frames, channels and tickers."""
    return frames.validation_summary(_frames(spark, base_dir))


def malformed_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of records whose payload is present but not a JSON object,
    written to a quarantine table."""
    bad = frames.malformed_frames(_frames(spark, base_dir))
    return tables.write_table(bad, new_location(spark, "frame_quarantine"))


def distinct_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct payload with its record count and first arrival."""
    return frames.distinct_payloads(_frames(spark, base_dir))


def sequence_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranges of sequence numbers missing between consecutive received frames."""
    return frames.sequence_gaps(_frames(spark, base_dir))


def feed_delay_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of envelope time, how long frames took to reach the topic."""
    return frames.frame_delays_hourly(_frames(spark, base_dir))


def frames_to_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feed bridge: frames keyed by sequence number, published to a topic
    and returned as replayed from it."""
    out = frames.frames_to_records(_frames(spark, base_dir))
    target = new_location(spark, "feed_topic")
    topic.write_topic(out, target, topic="feed")
    return topic.replay_topic(spark, target).select("key", "value")
