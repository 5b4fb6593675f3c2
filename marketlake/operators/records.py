"""Keyed entity records ``{"id": n, "name": s}``: validation, quarantine,
entity upserts and history, and encoding for a clean topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import json as J
from marketlake.operators.payloads import parse_payloads
from marketlake.sources import topic

# Reasons a present payload is invalid, in the order they are tested.
REASONS = ["not_json", "not_object", "bad_id", "bad_name"]


def _record_id(v: Column) -> Column:
    """``id`` as BIGINT: a JSON integer literal, or a string of an optional minus
    and ASCII digits, within BIGINT; null otherwise."""
    sub = J.field(v, "$.id")
    t = J.json_type(sub)
    as_text = F.try_variant_get(sub, "$", "string")
    return (
        F.when(t.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(sub, "$", "bigint"))
        .when((t == "STRING") & as_text.rlike("^-?[0-9]+\\z"), as_text.try_cast("bigint"))
    )


def _name_ok(v: Column) -> Column:
    sub = J.field(v, "$.name")
    return sub.isNotNull() & (J.json_type(sub).isin("STRING", "VOID"))


def classify_records(records: DataFrame, with_copies: bool = False) -> DataFrame:
    """Distinct (partition, offset) records with ``_text``, ``id``, ``name`` and
    ``status``: ``empty``, ``valid`` or the first reason that applies; with
    ``with_copies`` also the number of stored ``copies`` of each record."""
    with_kind = parse_payloads(topic.distinct_records(records, with_copies=with_copies))
    v = F.col("_v")
    rid = _record_id(v)
    status = (
        F.when(F.col("_kind") == J.EMPTY, F.lit("empty"))
        .when(F.col("_kind") == J.NOT_JSON, F.lit("not_json"))
        .when(F.col("_kind") != J.OBJECT, F.lit("not_object"))
        .when(rid.isNull(), F.lit("bad_id"))
        .when(~_name_ok(v), F.lit("bad_name"))
        .otherwise(F.lit("valid"))
    )
    return with_kind.select(
        "partition",
        "offset",
        "key",
        "timestamp",
        "_text",
        *(["copies"] if with_copies else []),
        status.alias("status"),
        F.when(status == "valid", rid).alias("id"),
        F.when(status == "valid", J.json_string(J.field(v, "$.name"))).alias("name"),
    )


def valid_of(classified: DataFrame) -> DataFrame:
    """Valid records of :func:`classify_records` output, with id, name and the
    message built from the name."""
    c = classified.where(F.col("status") == "valid")
    return c.select(
        "partition",
        "offset",
        "id",
        "name",
        F.concat(F.lit("This employee "), F.col("name")).alias("message"),
    )


def invalid_of(classified: DataFrame) -> DataFrame:
    """Present but invalid records of :func:`classify_records` output, kept
    whole with the reason."""
    c = classified.where(F.col("status").isin(*REASONS))
    return c.select(
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("_text").alias("payload"),
        F.col("status").alias("reason"),
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Valid records with id, name and the message built from the name."""
    return valid_of(classify_records(records))


def valid_records_timed(records: DataFrame) -> DataFrame:
    """Valid records with their broker timestamp, for ordering versions."""
    c = classify_records(records).where(F.col("status") == "valid")
    return c.select("partition", "offset", "timestamp", "id", "name")


def invalid_records(records: DataFrame) -> DataFrame:
    """Present but invalid records, kept whole with the reason."""
    return invalid_of(classify_records(records))


def validation_summary(records: DataFrame) -> DataFrame:
    """One row: stored rows, records, empty, valid and each invalid reason, from
    one aggregation over the distinct records and their stored copies."""
    c = classify_records(records, with_copies=True)
    return c.agg(
        F.sum("copies").alias("stored_rows"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.count_if(F.col("status") == "valid").alias("valid"),
        *[F.count_if(F.col("status") == r).alias(r) for r in REASONS],
    )


def latest_per_id(valid: DataFrame) -> DataFrame:
    """One row per id from its latest valid record by (broker time, partition,
    offset), with the number of valid records of the id.

    A hash aggregation with map-side partial aggregation: an id holding a large
    share of the records is reduced before the shuffle.
    """
    order = F.struct("timestamp", "partition", "offset")
    row = F.struct("name", "timestamp", "partition", "offset")
    agg = valid.groupBy("id").agg(F.max_by(row, order).alias("_r"), F.count(F.lit(1)).alias("versions"))
    return agg.select(
        "id",
        F.col("_r.name").alias("name"),
        F.col("_r.timestamp").alias("updated_at"),
        F.col("_r.partition").alias("partition"),
        F.col("_r.offset").alias("offset"),
        "versions",
    )


def name_history(valid: DataFrame) -> DataFrame:
    """Every valid record as a version of its id's name, with the interval in
    which it held: [its broker time, the next version's broker time).

    Versions are numbered without putting all records of one id into one task:
    records are grouped by (id, hour of broker time), numbered within the group,
    and shifted by the count of the id's records in earlier hours. The last
    version of an hour takes the next hour's first time as its end. The record's
    partition and offset are kept, so that a history can be rebuilt with new records.
    """
    timed = valid.withColumn("_b", F.date_trunc("hour", "timestamp"))
    w = Window.partitionBy("id", "_b").orderBy("timestamp", "partition", "offset")
    within = timed.withColumn("_rn", F.row_number().over(w)).withColumn(
        "_next", F.lead("timestamp").over(w)
    )
    buckets = timed.groupBy("id", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.min("timestamp").alias("_first")
    )
    bw = Window.partitionBy("id").orderBy("_b")
    buckets = buckets.select(
        "id",
        "_b",
        F.coalesce(
            F.sum("_n").over(bw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_before"),
        F.lead("_first").over(bw).alias("_next_first"),
    )
    joined = within.join(buckets, ["id", "_b"])
    return joined.select(
        "id",
        (F.col("_before") + F.col("_rn")).cast("int").alias("version"),
        "name",
        F.col("timestamp").alias("valid_from"),
        F.coalesce("_next", "_next_first").alias("valid_to"),
        "partition",
        "offset",
    )


def extend_history(stored: DataFrame | None, valid: DataFrame) -> DataFrame:
    """The history of all records of a stored history and of ``valid``. A record
    in both counts once, and one older than stored versions takes its place among
    them, so versions and intervals are those of a single run over everything."""
    if stored is not None:
        earlier = stored.select("partition", "offset", F.col("valid_from").alias("timestamp"), "id", "name")
        valid = earlier.unionByName(valid).dropDuplicates(["partition", "offset"])
    return name_history(valid)


def encode_entities(valid: DataFrame) -> DataFrame:
    """Clean keyed records: key = id as decimal text, value = JSON object of id
    and name (a null name written as JSON null), both UTF-8."""
    value = F.to_json(F.struct("id", "name"), {"ignoreNullFields": "false"})
    return valid.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.encode(F.col("id").cast("string"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )


def decode_entities(records: DataFrame) -> DataFrame:
    """Replayed clean records back to (id, name, key text)."""
    v = J.parse_variant(F.col("value").cast("string"))
    return records.select(
        J.json_integer(J.field(v, "$.id")).alias("id"),
        J.json_string(J.field(v, "$.name")).alias("name"),
        F.col("key").cast("string").alias("key"),
    )
