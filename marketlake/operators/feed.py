"""Feed frames: parse, validate, flatten and type market-data messages.

A feed frame is one JSON envelope ``{channel, client_id, timestamp, sequence_num,
events[]}``; ticker events carry ``tickers[]``. Frames arrive as topic records
(see :mod:`marketlake.sources.topic`). Every operator here is a projection,
generator or aggregation over DataFrames and works the same in batch and in a
stream.

The fields read are declared in :data:`ENVELOPE_SCHEMA`. Frames are parsed into
a VARIANT rather than with ``from_json`` and this schema, because ``from_json``
accepts non-standard JSON and text after the object, and turns numbers sent as
JSON numbers into re-formatted text; the declared fields are then read from the
VARIANT one by one, so one malformed field never nulls the others.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import json as J
from marketlake.operators.payloads import parse_payloads
from marketlake.sources import topic

# The declared feed envelope: the fields every feed job reads, with the types
# they are read as. Numbers of a ticker are kept as text, as sent.
TICKER_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("volume_24_h", T.StringType()),
        T.StructField("low_24_h", T.StringType()),
        T.StructField("high_24_h", T.StringType()),
        T.StructField("low_52_w", T.StringType()),
        T.StructField("high_52_w", T.StringType()),
        T.StructField("price_percent_chg_24_h", T.StringType()),
    ]
)
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("tickers", T.ArrayType(TICKER_SCHEMA)),
    ]
)
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("sequence_num", T.LongType()),
        T.StructField("events", T.ArrayType(EVENT_SCHEMA)),
    ]
)

HEADER_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields if f.name != "events"]
HEADER_TEXT_FIELDS = [f.name for f in ENVELOPE_SCHEMA.fields if f.dataType == T.StringType()]
# The seven number fields of a ticker, in envelope order.
NUMBER_FIELDS = [f.name for f in TICKER_SCHEMA.fields if f.name not in ("type", "product_id")]
FLAT_COLUMNS = HEADER_COLUMNS + ["event_type", "ticker_type", "product_id"] + NUMBER_FIELDS


def parse_frames(records: DataFrame) -> DataFrame:
    """Parse feed frames once: see :func:`marketlake.operators.payloads.parse_payloads`.
    A frame may repeat a field name."""
    return parse_payloads(records, repeated=ENVELOPE_SCHEMA)


def _ticker_fields(ticker: str) -> list[tuple[str, str, str, str]]:
    """(output name, variant column, path, key) of each declared ticker field."""
    names = {"type": "ticker_type"}
    return [(names.get(f.name, f.name), ticker, f"$.{f.name}", f.name) for f in TICKER_SCHEMA.fields]


def _flat_fields(v: str, ticker: str) -> list[tuple[str, str, str, str]]:
    fields = [(c, v, f"$.{c}", c) for c in HEADER_TEXT_FIELDS]
    fields.append(("event_type", v, "$.events[0].type", "type"))
    return fields + _ticker_fields(ticker)


def flatten_first_ticker(parsed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One flat row per frame: header and first ticker, 14 text columns.

    Frames that are not strict JSON objects give a row of nulls; heartbeats and
    empty events keep their header with nulls after it. The first ticker is
    located once and its fields are read relative to it.
    """
    keep = list(keep)
    located = parsed.select(
        *keep,
        "_text",
        "_v",
        J.json_integer(J.field(F.col("_v"), "$.sequence_num")).alias("sequence_num"),
        J.field(F.col("_v"), "$.events[0].tickers[0]").alias("_ticker"),
    )
    flat = J.with_field_texts(
        located, "_text", _flat_fields("_v", "_ticker"), keep=keep + ["sequence_num"]
    )
    return flat.select(*keep, *FLAT_COLUMNS)


def flatten_records(records: DataFrame) -> DataFrame:
    """Distinct topic records to the 14 flat columns, one row per record.

    Stored copies are removed first, so parsing runs on the shuffled records
    with the parallelism of the shuffle, whatever the layout of the input files.
    """
    distinct = topic.distinct_records(records)
    return flatten_first_ticker(parse_frames(distinct)).select(*FLAT_COLUMNS)


def explode_tickers(parsed: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """One row per JSON object in ``events[e].tickers[t]`` of each parsed frame,
    with ``event_index`` and ``ticker_index`` counted from 0."""
    keep = list(keep)
    events = parsed.select(
        *keep,
        "_text",
        J.json_integer(J.field(F.col("_v"), "$.sequence_num")).alias("sequence_num"),
        J.iso_instant(J.json_string(J.field(F.col("_v"), "$.timestamp"))).alias("event_time"),
        F.posexplode(F.try_variant_get(F.col("_v"), "$.events", "array<variant>")).alias(
            "event_index", "_event"
        ),
    )
    tickers = events.select(
        *keep,
        "_text",
        "sequence_num",
        "event_time",
        F.col("event_index").cast("int").alias("event_index"),
        J.field_text(F.col("_text"), F.col("_event"), "$.type", "type").alias("event_type"),
        F.posexplode(F.try_variant_get(F.col("_event"), "$.tickers", "array<variant>")).alias(
            "ticker_index", "_ticker"
        ),
    )
    # Only an object has a product, which is quicker to find than the types of all fields.
    is_object = J.field(F.col("_ticker"), "$.product_id").isNotNull() | J.json_type(F.col("_ticker")).startswith("OBJECT")
    tickers = tickers.where(is_object)
    fields = _ticker_fields("_ticker")
    base = keep + ["event_index", "ticker_index", "sequence_num", "event_time", "event_type"]
    texts = J.with_field_texts(
        tickers.withColumn("ticker_index", F.col("ticker_index").cast("int")), "_text", fields, keep=base + ["_ticker"]
    )
    return texts.select(
        *base, "ticker_type", "product_id", *[J.decimal_18(F.col(n)).alias(n) for n in NUMBER_FIELDS]
    )


TYPED_TICK_COLUMNS = [
    "partition",
    "offset",
    "event_index",
    "ticker_index",
    "sequence_num",
    "event_time",
    "event_type",
    "ticker_type",
    "product_id",
] + NUMBER_FIELDS


def typed_ticks(records: DataFrame) -> DataFrame:
    """Every ticker of every event of each distinct record, with typed numbers
    (DECIMAL(38,18)) and event time (TIMESTAMP, microseconds)."""
    distinct = topic.distinct_records(records)
    return explode_tickers(parse_frames(distinct), keep=["partition", "offset"]).select(*TYPED_TICK_COLUMNS)


def payload_ticks(records: DataFrame) -> DataFrame:
    """Typed ticks of each distinct payload, byte for byte: republished frames
    and stored copies count once. The payloads are made distinct before
    parsing, which also spreads the parsing over the shuffle's partitions."""
    return explode_tickers(parse_frames(topic.distinct_payloads(records))).select(*TYPED_TICK_COLUMNS[2:])


def with_known(ticks: DataFrame, *names: str) -> DataFrame:
    """Ticks in which the columns ``names`` are not null.

    They come out of a one-row generator, as in
    :func:`marketlake.operators.payloads.parse_payloads`: a filter on the plain columns
    is pushed below the steps that compute them, and would there repeat each sub-value
    of a ticker in every branch that reads it."""
    others = [c for c in ticks.columns if c not in names]
    once = ticks.select(*others, F.inline(F.array(F.struct(*names))))
    return once.where(reduce(and_, [F.col(c).isNotNull() for c in names])).select(*ticks.columns)


def priced_ticks(ticks: DataFrame) -> DataFrame:
    """Ticks usable for prices: product, time and price present."""
    return with_known(ticks, "product_id", "event_time", "price")


def tick_order() -> Column:
    """Order of ticks: event time, sequence number, event index, ticker index;
    nulls lowest, as struct comparison treats them."""
    return F.struct("event_time", "sequence_num", "event_index", "ticker_index")


def record_product(v: Column, text: Column) -> Column:
    """The product a frame is about: ``events[0].tickers[0].product_id``."""
    return J.field_text(text, v, "$.events[0].tickers[0].product_id", "product_id")
