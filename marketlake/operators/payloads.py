"""Parsing of topic payloads (the ``value`` bytes of records) into JSON values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import json as J


def parse_payloads(records: DataFrame, repeated: T.StructType | None = None) -> DataFrame:
    """Add the payload text ``_text``, its parsed VARIANT ``_v`` (null unless the
    payload is strict JSON with an object at the top level) and its kind ``_kind``
    (see :func:`marketlake.functions.json.payload_kind`).

    An object in which a field name repeats has no VARIANT. It is left out, or, with a
    schema given as ``repeated``, read by that schema, the last of equal names counting.

    Nearly every payload is one JSON value, which a single parse proves. Only for the
    others is the text searched for what is wrong with it.

    The three columns come out of a one-row generator. Catalyst pushes a filter
    on a projected column below the projection by inlining its expression, so a
    later filter on a parsed field would parse every payload a second time (and
    before a shuffle); a filter is never pushed below a generator whose output it
    reads, so each payload is parsed exactly once. The steps before it are projections
    of their own, as a generator computes an expression again wherever it is used.
    """
    text, value, kind = F.col("_t"), F.col("_sole"), F.col("_k")
    staged = records.withColumn("_t", J.payload_text(F.col("value"))).withColumn("_marked", J.with_end_mark(text))
    staged = staged.withColumn("_sole", J.sole_value(text, F.col("_marked"))).drop("_marked")
    is_object = F.when(J.starts_object(text), F.lit(J.OBJECT)).otherwise(F.lit(J.NOT_OBJECT))
    staged = staged.withColumn("_k", F.when(value.isNotNull(), is_object).otherwise(J.payload_kind(text)))
    # An object may still come without a value here, if it holds the digits of the mark.
    value = F.coalesce(value, F.when(kind == J.OBJECT, J.parse_variant(text)))
    if repeated is not None:
        again = (kind == J.REPEATED_NAME) & J.starts_object(text)
        value = F.when(again, J.parse_variant(F.to_json(F.from_json("_t", repeated)))).otherwise(value)
        kind = F.when(again, F.lit(J.OBJECT)).otherwise(kind)
    parsed = F.struct(text.alias("_text"), kind.alias("_kind"), F.when(kind == J.OBJECT, value).alias("_v"))
    return staged.select(*records.columns, F.inline(F.array(parsed)))
