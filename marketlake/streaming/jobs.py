"""Structured Streaming jobs.

Each job reads a stream, applies the same operators as its batch counterpart,
and writes to a sink with a checkpoint, so a restart resumes where the last
committed micro-batch ended. ``trigger`` defaults to ``availableNow``: process
what is there and stop; pass ``{"processingTime": "1 minute"}`` (or any
``DataStreamWriter.trigger`` keywords) to run until stopped, and ``timeout`` to
bound the run. Jobs over a topic take the source's ``options``, such as starting
offsets, and a ``limit`` on each micro-batch (see
:func:`marketlake.sources.topic.stream_topic`).
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions import json as J
from marketlake.functions import text as TX
from marketlake.operators import feed, frames, risk, ticks
from marketlake.session import new_location
from marketlake.sources import files, tables, topic
from marketlake.streaming.copies import drop_copies

AVAILABLE_NOW: Mapping[str, object] = {"availableNow": True}

# Declared schema of landed activity files.
ROLE_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("role", T.StringType()),
    ]
)

# Table of the live risk monitor.
BASKET_RISK_SCHEMA = "portfolio_id long, dt date, as_of timestamp, pct double, n_prior long, var_1d_pct double, breach boolean"


def run(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Wait for a query to finish, or stop it after ``timeout`` seconds."""
    if timeout is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout):
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def read_records(
    spark: SparkSession, source: str, fmt: str, topic_name: str | None, options: Mapping[str, str] | None, limit: int | None
) -> DataFrame:
    """A topic as a stream of distinct records; Kafka never repeats an offset."""
    records = topic.stream_topic(spark, source, fmt=fmt, topic=topic_name, options=options, limit=limit)
    return records if fmt == "kafka" else drop_copies(records)


def _writer(df: DataFrame, mode: str, checkpoint: str, trigger: Mapping[str, object] | None):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return w.trigger(**dict(trigger or AVAILABLE_NOW))


# Session setting that fixes the number of state partitions of new streams.
STATE_PARTITIONS_CONF = "spark.marketlake.statePartitions"


def state_partitions(spark: SparkSession) -> int:
    """Partitions for a new stream's stateful operators.

    ``spark.marketlake.statePartitions`` if set; else the session's shuffle
    partitions, capped in local mode at the task slots (every micro-batch
    visits every state partition, so more only adds waves of small tasks). On a
    cluster the slots seen at start-up may be few under dynamic allocation, and
    the count is fixed in the checkpoint for the life of the stream, so there
    the session's setting is kept.
    """
    configured = spark.conf.get(STATE_PARTITIONS_CONF, None)
    if configured:
        return int(configured)
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if spark.sparkContext.master.startswith("local"):
        return max(1, min(shuffle, spark.sparkContext.defaultParallelism))
    return shuffle


def _start(spark: SparkSession, writer) -> StreamingQuery:
    """Start a query with its stateful operators sized by :func:`state_partitions`.

    A streaming query runs on a copy of the session taken when it starts, and
    the number of state partitions is then fixed in its checkpoint, so the
    setting is changed only while the query starts.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions(spark)))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def _new_version_each_batch(path: str):
    """foreachBatch sink that stores each complete result as the next version of a merge
    table, so that a reader never meets half a result. Of the versions it has written
    itself, it keeps the last two."""
    written: list[str] = []

    def write(batch: DataFrame, _batch_id: int) -> None:
        written.append(tables.next_version(batch.sparkSession, path))
        batch.write.parquet(written[-1])
        if len(written) > 2:
            tables.drop_folder(batch.sparkSession, written.pop(0))

    return write


def _newest(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The last complete result in a table of versions; empty before the first one."""
    stored = tables.read_merge_table(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored


def to_console(
    stream: DataFrame,
    mode: str = "append",
    checkpoint: str | None = None,
    trigger: Mapping[str, object] | None = None,
    rows: int = 20,
) -> StreamingQuery:
    """Start printing a stream's output on the console of the driver, for
    inspection; returns the running query (see :func:`run`)."""
    checkpoint = checkpoint or new_location(stream.sparkSession, "console_checkpoint")
    writer = (
        _writer(stream, mode, checkpoint, trigger)
        .format("console")
        .option("numRows", str(rows))
        .option("truncate", "false")
    )
    return _start(stream.sparkSession, writer)


def to_live_table(
    stream: DataFrame,
    name: str,
    mode: str = "complete",
    checkpoint: str | None = None,
    trigger: Mapping[str, object] | None = None,
) -> StreamingQuery:
    """Start writing a stream's output to a named in-memory table that SQL can
    query while the stream runs. The table lives on the driver, so it suits
    small results such as windowed counts; durable tables use a file sink."""
    checkpoint = checkpoint or new_location(stream.sparkSession, "live_table_checkpoint")
    return _start(stream.sparkSession, _writer(stream, mode, checkpoint, trigger).format("memory").queryName(name))


# ---------------------------------------------------------------- feed streams


def ticker_flatten_stream(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    checkpoint: str | None = None,
    fmt: str = "parquet",
    trigger: Mapping[str, object] | None = None,
    timeout: float | None = None,
    topic_name: str | None = None,
    options: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Main feed job: stream the topic from the earliest offset, parse each frame
    with the declared envelope schema and append header plus first ticker as
    flat rows to a durable Parquet table; returns the table."""
    table = table or new_location(spark, "ticker_stream_table")
    checkpoint = checkpoint or new_location(spark, "ticker_stream_checkpoint")
    records = read_records(spark, source, fmt, topic_name, options, limit)
    flat = feed.flatten_first_ticker(feed.parse_frames(records)).select(*feed.FLAT_COLUMNS)
    query = _start(spark, _writer(flat, "append", checkpoint, trigger).format("parquet").option("path", table))
    run(query, timeout)
    return spark.read.schema(flat.schema).parquet(table)


def topic_decode_stream(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    checkpoint: str | None = None,
    fmt: str = "parquet",
    trigger: Mapping[str, object] | None = None,
    timeout: float | None = None,
    topic_name: str | None = None,
    options: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Stream the topic and append each record's key and value as text."""
    table = table or new_location(spark, "topic_decode_table")
    checkpoint = checkpoint or new_location(spark, "topic_decode_checkpoint")
    records = read_records(spark, source, fmt, topic_name, options, limit)
    decoded = topic.decode_records(records)
    query = _start(spark, _writer(decoded, "append", checkpoint, trigger).format("parquet").option("path", table))
    run(query, timeout)
    return spark.read.schema(decoded.schema).parquet(table)


def feed_bridge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checkpoint: str | None = None,
    fmt: str = "parquet",
    trigger: Mapping[str, object] | None = None,
    timeout: float | None = None,
    topic_name: str | None = None,
    options: Mapping[str, str] | None = None,
    limit: int | None = None,
    target_fmt: str = "parquet",
    target_topic: str = "feed",
    target_options: Mapping[str, str] | None = None,
) -> str:
    """Publish each frame to a topic as it arrives, keyed by its sequence number, and
    return the target. Frames without one are left out.

    A micro-batch is published under a name of its own, so that a landed topic gets it
    once though it may be tried again after a failure. Kafka may get it again."""
    target = target or new_location(spark, "bridged_topic")
    checkpoint = checkpoint or new_location(spark, "bridge_checkpoint")
    keyed = frames.keyed_frames(read_records(spark, source, fmt, topic_name, options, limit))
    stream = uuid.uuid5(uuid.NAMESPACE_URL, checkpoint).hex

    def publish(batch: DataFrame, batch_id: int) -> None:
        topic.write_topic(batch, target, target_topic, fmt=target_fmt, options=target_options, name=f"{stream}-{batch_id:09d}")

    run(_start(spark, _writer(keyed, "append", checkpoint, trigger).foreachBatch(publish)), timeout)
    return target


def live_basket_risk(
    spark: SparkSession,
    source: str,
    weights: DataFrame,
    closes: str | None = None,
    table: str | None = None,
    checkpoint: str | None = None,
    fmt: str = "parquet",
    trigger: Mapping[str, object] | None = None,
    timeout: float | None = None,
    topic_name: str | None = None,
    options: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Live risk monitor: revalue portfolios of feed products as ticks arrive and flag
    those that lose more today than their Value at Risk; returns the risk table.

    Each micro-batch merges its ticks into a table of daily closes (``closes``), where
    the latest tick of a day wins, and revalues the portfolios that hold one of its
    products from all their closes. So a late tick corrects the day it belongs to, and
    neither copies, the order of arrival nor a micro-batch tried again after a failure
    change the result. Pass ``closes``, ``table`` and ``checkpoint`` again to resume.
    """
    closes = closes or new_location(spark, "live_closes")
    table = table or new_location(spark, "live_risk")
    checkpoint = checkpoint or new_location(spark, "live_risk_checkpoint")
    holdings = risk.clean_holdings(weights)
    written: dict[str, list[str]] = {closes: [], table: []}

    def keep_two(path: str, version: str) -> None:
        # Only versions of this run go; a reader may still be in the one before.
        written[path].append(version)
        if len(written[path]) > 2:
            tables.drop_folder(spark, written[path].pop(0))

    def refresh(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        parsed = new_location(session, "arrived_closes")
        arrived = tables.write_table(ticks.daily_closes(feed.payload_ticks(batch)), parsed)
        if not arrived.isEmpty():
            revalue(session, arrived)
        tables.drop_folder(session, parsed)

    def revalue(session: SparkSession, arrived: DataFrame) -> None:
        version = tables.next_version(session, closes)
        merged = tables.merge_by_key(session, closes, arrived, keys=["product_id", "dt"], order=ticks.CLOSE_ORDER, largest=["ticks"])
        keep_two(closes, version)
        moved = holdings.join(arrived.select(F.col("product_id").alias("symbol")).distinct(), "symbol", "left_semi")
        touched = moved.select("portfolio_id").distinct()
        figures = risk.basket_risk(merged, holdings.join(touched, "portfolio_id", "left_semi"))
        stored = tables.read_merge_table(session, table)
        if stored is not None:
            figures = figures.unionByName(stored.join(touched, "portfolio_id", "left_anti"))
        version = tables.next_version(session, table)
        tables.write_version(session, table, figures)
        keep_two(table, version)

    records = topic.stream_topic(spark, source, fmt=fmt, topic=topic_name, options=options, limit=limit)
    run(_start(spark, _writer(records, "append", checkpoint, trigger).foreachBatch(refresh)), timeout)
    return _newest(spark, table, BASKET_RISK_SCHEMA)


def product_hourly_counts(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    checkpoint: str | None = None,
    fmt: str = "parquet",
    trigger: Mapping[str, object] | None = None,
    timeout: float | None = None,
    topic_name: str | None = None,
    options: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Running count of flat feed rows per product and UTC hour of envelope
    time, complete output refreshed into a table each micro-batch. Late frames
    always count: the state of a window is never evicted."""
    table = table or new_location(spark, "product_hourly_table")
    checkpoint = checkpoint or new_location(spark, "product_hourly_checkpoint")
    records = read_records(spark, source, fmt, topic_name, options, limit)
    flat = feed.flatten_first_ticker(feed.parse_frames(records))
    timed = flat.select("product_id", J.iso_instant(F.col("timestamp")).alias("event_time")).where(
        F.col("product_id").isNotNull() & F.col("event_time").isNotNull()
    )
    counts = timed.groupBy("product_id", F.window("event_time", "1 hour").alias("w")).count().select(
        "product_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "count",
    )
    query = _start(spark, _writer(counts, "complete", checkpoint, trigger).foreachBatch(_new_version_each_batch(table)))
    run(query, timeout)
    return _newest(spark, table, counts.schema)


def tick_bars_watermarked(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    checkpoint: str | None = None,
    delay: str = "10 minutes",
    fmt: str = "parquet",
    trigger: Mapping[str, object] | None = None,
    timeout: float | None = None,
    topic_name: str | None = None,
    options: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """One-minute bars as a stream with an event-time watermark: state is kept
    for ``delay`` behind the newest tick, each finished minute is appended once,
    and ticks later than the watermark are not counted."""
    table = table or new_location(spark, "tick_bars_table")
    checkpoint = checkpoint or new_location(spark, "tick_bars_checkpoint")
    records = topic.stream_topic(spark, source, fmt=fmt, topic=topic_name, options=options, limit=limit).select(
        "value", F.sha2(F.col("value"), 256).alias("payload_digest")
    )
    typed = feed.explode_tickers(feed.parse_frames(records), keep=["payload_digest"])
    priced = feed.priced_ticks(typed).withWatermark("event_time", delay)
    # Republished frames are byte-identical: a tick is identified by the digest
    # of its payload and its position, and copies share their event time.
    unique = priced.dropDuplicatesWithinWatermark(["payload_digest", "event_index", "ticker_index"])
    order = feed.tick_order()
    bars = unique.groupBy("product_id", F.window("event_time", "1 minute").alias("w")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.count(F.lit(1)).alias("ticks"),
    ).select(
        "product_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        "ticks",
    )
    query = _start(spark, _writer(bars, "append", checkpoint, trigger).format("parquet").option("path", table))
    run(query, timeout)
    return spark.read.schema(bars.schema).parquet(table)


# ---------------------------------------------------------------- text and activity streams


def word_count(
    spark: SparkSession,
    source: str,
    table: str | None = None,
    checkpoint: str | None = None,
    fmt: str = "parquet",
    trigger: Mapping[str, object] | None = None,
    timeout: float | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running word count over a stream of text lines (text files, or Parquet
    files with a ``value`` column), complete output refreshed into a table each
    micro-batch. Words are the pieces between single spaces, empty ones included."""
    table = table or new_location(spark, "word_count_table")
    checkpoint = checkpoint or new_location(spark, "word_count_checkpoint")
    lines = files.read_lines(spark, source, fmt=fmt, files_per_batch=max_files_per_trigger)
    counts = TX.word_counts(lines)
    query = _start(spark, _writer(counts, "complete", checkpoint, trigger).foreachBatch(_new_version_each_batch(table)))
    run(query, timeout)
    return _newest(spark, table, counts.schema)


def read_landed_events(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Landed JSON-lines activity files as a stream with the declared schema (no
    inference), at most ``files_per_batch`` files per micro-batch, oldest first."""
    return files.read_json_stream(spark, landing, ROLE_EVENT_SCHEMA, files_per_batch)


def hourly_role_counts(events: DataFrame) -> DataFrame:
    """Lines per role (as stored, null its own group) and UTC hour of event time."""
    return (
        events.where(F.col("event_time").isNotNull())
        .groupBy("role", F.window("event_time", "1 hour"))
        .count()
    )


def role_counts_live(
    spark: SparkSession,
    landing: str,
    name: str | None = None,
    checkpoint: str | None = None,
    trigger: Mapping[str, object] | None = None,
    timeout: float | None = None,
) -> tuple[StreamingQuery, str]:
    """Start the live hourly role count: complete output to a named in-memory
    table that SQL can query while the stream runs. State is never evicted, so
    late lines always count. Returns the running query and the table name."""
    name = name or f"role_counts_{uuid.uuid4().hex[:12]}"
    checkpoint = checkpoint or new_location(spark, "role_counts_checkpoint")
    counts = hourly_role_counts(read_landed_events(spark, landing))
    return to_live_table(counts, name, "complete", checkpoint, trigger), name


def live_counts_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name).select(
        "role",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "count",
    )


def hourly_report(spark: SparkSession, name: str) -> DataFrame:
    """SQL report over a live count table: hour labelled by its end in UTC
    (e.g. ``Feb-01 00:00``), role and count, largest count first."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    label = f"date_format(convert_timezone('{tz}', 'UTC', CAST(window.end AS TIMESTAMP_NTZ)), 'MMM-dd HH:mm')"
    return spark.sql(f"SELECT {label} AS time, role, count FROM {name} ORDER BY count DESC")


def role_counts_watermarked(
    spark: SparkSession,
    landing: str,
    table: str | None = None,
    checkpoint: str | None = None,
    delay: str = "48 hours",
    trigger: Mapping[str, object] | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Hourly role counts with an event-time watermark and append output: each
    hour is written once, after the watermark passes its end, and its state is
    then dropped. Lines later than ``delay`` behind the newest are not counted."""
    table = table or new_location(spark, "role_counts_table")
    checkpoint = checkpoint or new_location(spark, "role_counts_wm_checkpoint")
    events = read_landed_events(spark, landing).where(F.col("event_time").isNotNull())
    counts = (
        events.withWatermark("event_time", delay)
        .groupBy("role", F.window("event_time", "1 hour").alias("w"))
        .count()
        .select("role", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )
    query = _start(spark, _writer(counts, "append", checkpoint, trigger).format("parquet").option("path", table))
    run(query, timeout)
    return spark.read.schema(counts.schema).parquet(table)


def role_distinct_names(
    spark: SparkSession,
    landing: str,
    table: str | None = None,
    checkpoint: str | None = None,
    rsd: float = 0.02,
    trigger: Mapping[str, object] | None = None,
    timeout: float | None = None,
) -> DataFrame:
    """Per role and hour: exact line count and a HyperLogLog++ estimate of
    distinct names, complete output refreshed into a table each micro-batch."""
    table = table or new_location(spark, "role_names_table")
    checkpoint = checkpoint or new_location(spark, "role_names_checkpoint")
    events = read_landed_events(spark, landing).where(F.col("event_time").isNotNull())
    agg = events.groupBy("role", F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("name", rsd).alias("names_approx")
    ).select("role", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "names_approx")
    query = _start(spark, _writer(agg, "complete", checkpoint, trigger).foreachBatch(_new_version_each_batch(table)))
    run(query, timeout)
    return _newest(spark, table, agg.schema)
