"""Exact search for the vectors with the highest inner products.

Vectors are split into shards, each with a ball tree. For a block of queries a
shard visits tree nodes in the order of their upper bound on the inner product and
leaves out every query whose k-th score already exceeds the bound. The k-th score
each query reaches on a small common sample travels with it to every shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.sources.tables import read_table, write_table
from marketlake.session import new_location

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS, SAMPLE_ROWS = 32768, 2048, 256, 1024


def _merge(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def ball_tree(vectors: np.ndarray) -> list[tuple]:
    """Nodes as (centre, radius, rows or None, left, right), the root first."""
    nodes: list = []

    def build(rows: np.ndarray) -> int:
        at = len(nodes)
        nodes.append(None)
        points = vectors[rows]
        centre = points.mean(axis=0)
        gaps = np.sqrt(((points - centre) ** 2).sum(axis=1))
        if len(rows) <= LEAF_ROWS:
            nodes[at] = (centre, gaps.max(), rows, 0, 0)
            return at
        far = points[gaps.argmax()]
        other = points[((points - far) ** 2).sum(axis=1).argmax()]
        order = np.argsort(points @ (far - other), kind="stable")
        half = len(rows) // 2
        nodes[at] = (centre, gaps.max(), None, build(rows[order[:half]]), build(rows[order[half:]]))
        return at

    build(np.arange(len(vectors)))
    return nodes


def search(queries: np.ndarray, own: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Best k (scores, ids) per query among vectors of other ids; -inf where fewer.
    ``floor`` is a k-th score known to be reached elsewhere. Coordinates are whole
    numbers, so double arithmetic is exact while sums stay under 2**53."""
    best = np.full((len(queries), k), -np.inf)
    names = np.full((len(queries), k), np.iinfo(np.int64).max)
    nodes = ball_tree(vectors)
    norms = np.sqrt((queries**2).sum(axis=1))

    def bounds(node: int) -> np.ndarray:
        centre, radius, *_ = nodes[node]
        return (queries @ centre + norms * radius) * 1.0 + 1e-6 * (1 + norms * (radius + np.abs(centre).sum()))

    first = bounds(0)
    heap = [(-first.max(), 0, first)]
    while heap:
        _, node, upper = heapq.heappop(heap)
        alive = np.nonzero(upper >= np.maximum(floor, best[:, -1]))[0]
        if not len(alive):
            continue
        _, _, rows, left, right = nodes[node]
        if rows is None:
            for child in (left, right):
                upper = bounds(child)
                heapq.heappush(heap, (-upper[alive].max(), child, upper))
            continue
        scores = queries[alive] @ vectors[rows].T
        scores[own[alive][:, None] == ids[rows][None, :]] = -np.inf
        better = scores.max(axis=1) >= np.maximum(floor, best[:, -1])[alive]
        alive, scores = alive[better], scores[better]
        best[alive], names[alive] = _merge(
            np.hstack([best[alive], scores]), np.hstack([names[alive], np.broadcast_to(ids[rows], scores.shape)]), k
        )
    return best, names


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query: query_id,
    rank, vec_id, score; ties go to the smaller vec_id.

    Both tables hold (vec_id, v), v an array of whole numbers of one length. A
    query never finds its own id, identical rows count once, and a query with fewer
    than ``k`` other vectors gets all of them. Empty tables give an empty result.
    """
    spark = vectors.sparkSession
    fields = "query_id long, vec_id long, score long"
    vectors, queries = vectors.dropDuplicates(), queries.dropDuplicates()
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    sample = np.array([r.v for r in rows], dtype=float)
    sample_ids = np.array([r.vec_id for r in rows], dtype=np.int64)

    def with_floor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                scores = np.stack(pdf["v"]).astype(float) @ sample.T
                scores[pdf["vec_id"].to_numpy()[:, None] == sample_ids[None, :]] = -np.inf
                enough = scores.shape[1] >= k
                pdf["floor"] = np.partition(scores, -k, axis=1)[:, -k] if enough else -np.inf
                yield pdf

    def find(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        own = left["vec_id"].to_numpy()
        scores, ids = search(
            np.stack(left["v"]).astype(float), own, left["floor"].to_numpy(),
            np.stack(right["v"]).astype(float), right["vec_id"].to_numpy(), k,
        )
        real = np.isfinite(scores)
        return pd.DataFrame(
            {"query_id": np.repeat(own, real.sum(axis=1)), "vec_id": ids[real], "score": scores[real].astype(np.int64)}
        )

    asked = (
        queries.mapInPandas(with_floor, "vec_id long, v array<long>, floor double")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    # Every block of queries meets every shard once.
    held = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("int")).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )
    found = asked.groupBy("block", "shard").cogroup(held.groupBy("block", "shard")).applyInPandas(find, fields)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(embeddings: DataFrame, scale: int = 256, keep: Sequence[str] = ()) -> DataFrame:
    """(vec_id, v) with every component x as floor(scale * x), and the columns of
    ``keep``. Vectors that are null, empty or hold null or non-finite components are
    left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", *keep, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best matches, among all embeddings, of those whose id divides by 50."""
    vectors = write_table(whole_vectors(read_table(spark, base_dir, "embeddings")), new_location(spark, "vectors"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), 5)
