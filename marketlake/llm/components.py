"""Connected components of a link table, by alternating star contractions.

Each round is two joins and two aggregations over the links, and its result is
written to the shared output folder, so lineage stays short and a lost executor
costs one round at most. The number of rounds grows with the logarithm of the
longest chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import new_location
from marketlake.sources.tables import write_table


def spanning_pairs(a, b) -> list[tuple[int, int]]:
    """Those of the given pairs that join two groups not joined by earlier ones."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    kept = []
    for x, y in zip(a, b):
        rx, ry = root(x), root(y)
        if rx != ry:
            parent[max(rx, ry)] = min(rx, ry)
            kept.append((x, y))
    return kept


def thin_links(links: DataFrame) -> DataFrame:
    """Drop links (a, b) that others of the same batch imply. A dense group's
    pairs shrink to about one per member before they are shuffled or stored."""

    def thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame(spanning_pairs(pdf["a"].tolist(), pdf["b"].tolist()), columns=["a", "b"])

    return links.select("a", "b").mapInPandas(thin, "a long, b long")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b) but the roots themselves;
    root is the smallest node reachable. No links give an empty table."""
    spark = links.sparkSession

    def store(df: DataFrame) -> tuple[DataFrame, tuple]:
        kept = write_table(df, new_location(spark, "components"))
        return kept, tuple(kept.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges, state = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    )
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.expr("if(v = m, u, v)").alias("u"), F.col("m").alias("v")).distinct()
        edges, after = store(small)
        if after == state:
            break
        state = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
