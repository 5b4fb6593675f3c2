"""Text functions: splitting lines into words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """Split at every single space, keeping case and empty pieces: ``"a  B "``
    gives ``["a", "", "B", ""]`` and an empty line gives ``[""]``."""
    return F.split(line, " ", -1)


def words(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per word of each line."""
    return lines.select(F.explode(tokens(F.col(column))).alias("word"))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Count of each distinct word; a partial aggregation, so frequent words are
    combined before the shuffle."""
    return words(lines, column).groupBy("word").count()
