"""Previews: the first rows of a table in a given order."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_distinct(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """The first ``n`` rows by ``keys`` (ascending), one row per key, for tables
    where rows repeating a key are copies.

    Only the keys of the table are shuffled, to make them distinct; the rows of the
    first ``n`` keys are then picked with a broadcast of those ``n`` keys.
    """
    first = df.select(*keys).distinct().orderBy(*keys).limit(n).toDF(*[f"_first_{k}" for k in keys])
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_first_{k}")) for k in keys])
    return df.join(F.broadcast(first), same, "left_semi").dropDuplicates(list(keys)).orderBy(*keys)
