"""Near-duplicate vectors found by a pivot-permutation index.

Every vector is described by its nearest pivots, reference points drawn from the
data. Inverted lists hold the vectors near each pivot; two vectors of a list that
share enough pivots are candidates, and their cosine in double precision decides.
Copies of a vector take part once. A long list is cut into blocks that are compared
pair by pair, so its size is not limited and no task holds it whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components
from marketlake.session import new_location
from marketlake.sources.tables import read_table, write_table

SAMPLE_ROWS, PIVOTS, NEAREST, MIN_SHARED, BLOCK_ROWS = 2048, 128, 8, 2, 1024
PIVOT_COSINE = 0.7


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors).astype(float)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def choose_pivots(sample: np.ndarray) -> np.ndarray:
    """The first ``PIVOTS`` unit vectors of a sample that lie apart from each other,
    so a large group of near copies cannot supply most of them."""
    chosen: list[np.ndarray] = []
    for row in sample:
        if not chosen or (np.array(chosen) @ row).max() < PIVOT_COSINE:
            chosen.append(row)
        if len(chosen) == PIVOTS:
            break
    return np.array(chosen)


def compare_block(a: pd.DataFrame, b: pd.DataFrame | None, pivot: int, min_cosine: float) -> pd.DataFrame:
    """Links between two blocks of a pivot's list, or within one if ``b`` is None:
    rows (a, null, n) count the links of a vector, rows (a, b, 0) connect it to the
    smallest one of its group. A pair sharing several pivots counts at the first."""
    same = b is None
    b = a if same else b
    near = [np.stack(side["pivots"]) for side in (a, b)]
    known = np.unique(np.concatenate([n.ravel() for n in near]))
    marks = [np.zeros((len(n), len(known)), dtype=np.float32) for n in near]
    for mark, n in zip(marks, near):
        np.put_along_axis(mark, np.searchsorted(known, n), 1, axis=1)
    earlier = known < pivot
    linked = marks[0] @ marks[1].T >= min(MIN_SHARED, near[0].shape[1])
    linked &= marks[0][:, earlier] @ marks[1][:, earlier].T == 0
    linked &= _unit(a["v"]) @ _unit(b["v"]).T >= min_cosine
    if same:
        np.fill_diagonal(linked, False)
    ids, others = a["node"].to_numpy(), b["node"].to_numpy()
    low, low_b = ids.copy(), others.copy()
    none = np.iinfo(np.int64).max
    while linked.any():
        new = np.minimum(low, np.where(linked, low_b[None, :], none).min(axis=1))
        new_b = new if same else np.minimum(low_b, np.where(linked, new[:, None], none).min(axis=0))
        if (new == low).all() and (new_b == low_b).all():
            break
        low, low_b = new, new_b
    parts = [(ids, low, linked @ b["copies"].to_numpy())]
    if not same:
        parts.append((others, low_b, a["copies"].to_numpy() @ linked))
    counts = pd.concat([pd.DataFrame({"a": i, "b": None, "n": n})[n > 0] for i, _, n in parts])
    joins = pd.concat([pd.DataFrame({"a": i, "b": l, "n": 0})[i != l] for i, l, _ in parts])
    return pd.concat([counts.astype({"b": "Int64"}), joins.astype({"b": "Int64"})])


def near_vectors(embeddings: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Groups of near-duplicate vectors with equal labels.

    ``embeddings`` holds (vec_id, embedding, label). Returns one row per input row:
    vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id reachable, itself included) and kept (whether that is its own). Vectors
    that are null, zero or hold null or non-finite components, and those without a
    label or id, link with nothing.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select("vec_id", "embedding", "label")
    usable = (
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    groups = write_table(
        rows.dropna().where(usable).groupBy("label", F.col("embedding").alias("v")).agg(
            F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies")
        ),
        new_location(spark, "vectors"),
    )
    drawn = groups.select("v", "node").orderBy(F.xxhash64("node"), "node").limit(SAMPLE_ROWS).toPandas()
    pivots = choose_pivots(_unit(drawn["v"])) if len(drawn) else np.zeros((0, 1))
    nearest = min(NEAREST, len(pivots))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                scores = _unit(pdf["v"]) @ pivots.T
                order = np.argpartition(-scores, nearest - 1, axis=1)[:, :nearest]
                yield pdf.assign(pivots=list(np.sort(order, axis=1).astype(np.int32)))

    fields = "label int, v array<float>, node long, copies long, pivots array<int>"
    described = write_table(
        groups.select("label", "v", "node", "copies").mapInPandas(describe, fields), new_location(spark, "vectors")
    )
    lists = described.withColumn("pivot", F.explode("pivots"))
    blocks = lists.groupBy("label", "pivot").agg(F.count("*").alias("size"))
    # A vector alone in a list has nothing to be compared with there.
    blocks = blocks.where("size > 1").withColumn("blocks", F.ceil(F.col("size") / BLOCK_ROWS).cast("int"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (
        lists.join(blocks, ["label", "pivot"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
    )

    def compare(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        _, pivot, low, high = key
        first, second = pdf[pdf["own"] == low], pdf[pdf["own"] == high]
        if first.empty or second.empty:
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        return compare_block(first, None if low == high else second, pivot, min_cosine)

    found = write_table(
        placed.groupBy("label", "pivot", "low", "high").applyInPandas(compare, "a long, b long, n long"),
        new_location(spark, "vectors"),
    )
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = connected_components(found.where("b is not null").select("a", "b"))
    results = (
        groups.join(counts, "node", "left")
        .join(roots, "node", "left")
        .select(
            F.col("label").alias("l"), "v",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"),
            F.coalesce("root", "node").alias("root"),
        )
    )
    linkable = rows.vec_id.isNotNull() & (rows.label == F.col("l")) & (rows.embedding == F.col("v"))
    return rows.join(results, linkable, "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("root", "vec_id"), F.lit(True)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
