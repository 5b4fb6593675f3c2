"""Mine hard negatives: vectors of another label that score close below a positive.

Scores are exact inner products by the Four Russians' method. A candidate's whole
numbers are packed into bit planes, one byte for eight dimensions. For an anchor, the
sums of every subset of eight of its numbers stand in a table of 256 entries, so one
lookup adds up eight dimensions of a plane, and shifting the sum from plane to plane
gives the full product.

Candidates are packed once and dealt to shards, each held by one task. Anchors stream
past every shard in small batches, first those of their own label to find their
positives, then all to find the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.topk import whole_vectors
from marketlake.session import new_location
from marketlake.sources.tables import write_table

# Rows of a shard, anchors scored together, and rows scored at a time.
SHARD_ROWS, ANCHOR_ROWS, SCORED_ROWS = 1 << 17, 128, 1 << 12
LANES = 8


def pack_planes(vectors: np.ndarray, planes: int) -> np.ndarray:
    """Bytes (row, plane, group) of whole numbers in two's complement, lowest plane
    first; a byte holds one bit of each of eight neighbouring dimensions."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % LANES)))
    shifts = np.arange(planes, dtype=np.int64)
    bits = ((padded[:, None, :] >> shifts[None, :, None]) & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little")


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Table (group, byte, anchor) with the sum of the numbers a byte selects."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % LANES)))
    groups = padded.reshape(len(anchors), -1, LANES).transpose(1, 2, 0)
    table = np.zeros((groups.shape[0], 1, len(anchors)), dtype=anchors.dtype)
    for lane in range(LANES):
        table = np.concatenate([table, table + groups[:, lane : lane + 1]], axis=1)
    return table


def scores(packed: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor) from packed rows and the anchors' subset sums."""
    total = np.zeros((len(packed), table.shape[2]), dtype=table.dtype)
    found = np.empty_like(total)
    top = packed.shape[1] - 1
    for plane in range(top, -1, -1):
        total <<= 1
        for group in range(packed.shape[2]):
            np.take(table[group], packed[:, plane, group], axis=0, out=found, mode="clip")
            # The highest plane holds the signs and counts negative.
            (np.subtract if plane == top else np.add)(total, found, out=total)
    return total


def _pack(rows: DataFrame, planes: int) -> DataFrame:
    """(vec_id, label, planes as one binary) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf):
                packed = pack_planes(np.stack(pdf["v"]).astype(np.int64), planes)
                yield pd.DataFrame({"vec_id": pdf["vec_id"], "label": pdf["label"], "packed": [p.tobytes() for p in packed]})

    return rows.select("vec_id", "label", "v").mapInPandas(run, "vec_id long, label long, packed binary")


def _meet(held: DataFrame, asked: DataFrame, shards: int, planes: int, wide: bool, pick: Callable, fields: str) -> DataFrame:
    """Score every anchor of ``asked`` against the candidates of its shard in ``held``.

    Both have ``shard``. Within a task the rows of a shard come sorted, candidates
    first, so that they are held once while its anchors pass by. ``pick`` takes the
    anchors, the candidates' ids and labels, and the scores (row, anchor)."""
    rest = [c for c in asked.columns if c not in ("shard", "vec_id", "label")]
    types = dict(asked.dtypes)
    both = held.select("shard", "vec_id", "label", "packed", *[F.lit(None).cast(types[c]).alias(c) for c in rest]).unionByName(
        asked.withColumn("packed", F.lit(None).cast("binary"))
    )
    sorted_rows = both.repartition(shards, "shard").sortWithinPartitions("shard", F.col("packed").isNull(), "vec_id")
    kind = np.int64 if wide else np.int32

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, parts, packed = None, [], None
        ids = labels = None
        for batch in batches:
            for key, pdf in batch.groupby("shard"):
                if key != shard:
                    shard, parts, packed = key, [], None
                own = pdf["packed"].notna()
                if own.any():
                    parts.append(pdf.loc[own, ["vec_id", "label", "packed"]])
                anchors = pdf[~own]
                if anchors.empty or (packed is None and not parts):
                    continue
                if packed is None:
                    rows = pd.concat(parts)
                    parts = []
                    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
                    packed = np.frombuffer(b"".join(rows["packed"]), dtype=np.uint8).reshape(len(rows), planes, -1)
                for begin in range(0, len(anchors), ANCHOR_ROWS):
                    some = anchors.iloc[begin : begin + ANCHOR_ROWS]
                    table = subset_sums(np.stack(some["v"]).astype(kind))
                    for low in range(0, len(ids), SCORED_ROWS):
                        part = slice(low, low + SCORED_ROWS)
                        yield from pick(some, ids[part], labels[part], scores(packed[part], table))

    return sorted_rows.mapInPandas(run, fields)


def _first(ids: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest values, ties to the smaller id."""
    if len(values) > count:
        limit = np.partition(values, -count)[-count]
        near = np.flatnonzero(values >= limit)
    else:
        near = np.arange(len(values))
    return near[np.lexsort((ids[near], -values[near]))[:count]]


def mine_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vectors`` and ``anchors`` hold (vec_id, label, v), v an array of whole numbers of
    one length; other columns are ignored. An anchor's positives are its ``positives``
    highest-scoring other vectors of the same label. Negatives are the ``negatives``
    highest-scoring vectors of other labels with a score from ``low`` to ``high``
    percent of the positive's; ties go to the smaller vec_id, and fewer are returned
    where there are fewer. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows with a null in any of the three columns take no part, identical rows count
    once, and empty tables give an empty result. Products must fit in 63 bits.
    """
    spark = vectors.sparkSession
    fields = ["vec_id", "label", "v"]
    vectors = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "v").dropna()
    anchors = anchors.select("vec_id", F.col("label").cast("long").alias("label"), "v").dropna().dropDuplicates(fields)
    largest = F.max(F.array_max(F.transform("v", F.abs)))
    size, reach, width = vectors.agg(F.count("*"), largest, F.max(F.size("v"))).first()
    asked_reach = anchors.agg(largest).first()[0]
    planes = int(reach or 0).bit_length() + 1
    wide = int(reach or 0) * int(asked_reach or 0) * (width or 1) >= 1 << 30
    held = write_table(_pack(vectors, planes).dropDuplicates(), new_location(spark, "negatives"))

    # A label's candidates fill as many shards as they need; small labels share one.
    shards = max(1, -(-size // SHARD_ROWS))
    parts = held.groupBy("label").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("long").alias("parts"))
    bucket = F.pmod(F.xxhash64("label"), F.lit(shards))
    own = held.join(parts, "label").withColumn("shard", F.xxhash64(bucket, F.pmod(F.xxhash64("vec_id"), F.col("parts"))))
    near = anchors.join(parts, "label").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    near = near.withColumn("shard", F.xxhash64(bucket, "part")).select("shard", *fields)

    def pick_positives(some: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, found: np.ndarray) -> Iterator[pd.DataFrame]:
        for at, (anchor, label) in enumerate(zip(some["vec_id"], some["label"])):
            others = np.flatnonzero((labels == label) & (ids != anchor))
            best = others[_first(ids[others], found[others, at], positives)]
            yield pd.DataFrame({"vec_id": anchor, "positive_id": ids[best], "score": found[best, at].astype(np.int64)})

    tasks = max(2 * shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    found = _meet(own, near, tasks, planes, wide, pick_positives, "vec_id long, positive_id long, score long")
    place = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("score"), "positive_id"))
    matched = found.withColumn("place", place).where(F.col("place") <= positives).groupBy("vec_id").agg(
        F.collect_list("positive_id").alias("positive_ids"), F.collect_list("score").alias("positive_scores")
    )
    matched = write_table(anchors.join(matched, "vec_id"), new_location(spark, "negatives"))

    spread = held.withColumn("shard", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)))
    everywhere = matched.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))

    def pick_negatives(some: pd.DataFrame, ids: np.ndarray, labels: np.ndarray, found: np.ndarray) -> Iterator[pd.DataFrame]:
        made = []
        for at, row in enumerate(some.itertuples(index=False)):
            wanted = [(p, s) for p, s in zip(row.positive_ids, row.positive_scores) if s >= 0]
            if not wanted:
                continue
            column = found[:, at].astype(np.int64)
            least, most = min(s for _, s in wanted), max(s for _, s in wanted)
            usable = np.flatnonzero((100 * column >= low * least) & (100 * column <= high * most) & (labels != row.label))
            column, names = column[usable], ids[usable]
            for positive, score in wanted:
                inside = np.flatnonzero((100 * column >= low * score) & (100 * column <= high * score))
                for best in inside[_first(names[inside], column[inside], negatives)]:
                    made.append((row.vec_id, positive, names[best], score, column[best]))
        if made:
            yield pd.DataFrame(made, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    pairs = _meet(
        spread, everywhere, tasks, planes, wide, pick_negatives,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives among ``embeddings`` (vec_id, embedding, label), with every
    component as a whole number of 256ths, for the vectors whose id divides by 50."""
    spark = embeddings.sparkSession
    vectors = write_table(whole_vectors(embeddings, keep=["label"]), new_location(spark, "vectors"))
    return mine_negatives(vectors, vectors.where("vec_id % 50 = 0"))
