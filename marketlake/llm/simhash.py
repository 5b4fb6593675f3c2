"""SimHash near-duplicate detection with a generalised pigeonhole search.

Every text gets a 64-bit fingerprint of its word shingles. To find fingerprints
at most ``max_distance`` bits apart, the bits are split into groups, correlated
bits together, and each group gets its own threshold: if the thresholds add up
to ``max_distance - groups + 1``, any pair within the distance is within the
threshold of at least one group. Dynamic programming picks the thresholds that
cost the fewest probes and candidates. The estimates come from a bounded sample
and decide the cost only; the result is exact for any choice.

Copies share a fingerprint and take part once, however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations
from math import comb, inf

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.components import connected_components, thin_links
from marketlake.session import new_location
from marketlake.sources.tables import read_table, write_table

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
HASH_SEED = 42
PLAN_SAMPLE = 2048
HASH_BLOCK = 1 << 16
# Relative cost of a shuffled probe and of comparing a candidate inside the join.
PROBE_COST, CANDIDATE_COST = 1.0, 0.05


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """Unsigned SimHash of a text: a bit is set if over half the shingle hashes
    set it. Without words (null, empty or blank text) it is zero."""
    words = WORD.findall((text or "").encode("utf-8", "replace").lower())
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, last, HASH_BLOCK):
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), HASH_SEED)
                for i in range(start, min(last, start + HASH_BLOCK))
            ],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp) of every row; fp is the fingerprint as a signed long."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in pdf["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": pdf["doc_id"].astype("Int64"), "fp": fps.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, fp long")


def group_bits(sample: np.ndarray, groups: int) -> list[list[int]]:
    """Split the 64 bit positions into groups of near-equal size, each grown from
    one bit by adding the bits most correlated with it."""
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0)
    norm = np.sqrt((bits**2).sum(axis=0))
    corr = np.abs(bits.T @ bits) / np.maximum(np.outer(norm, norm), 1e-9)
    free, result = list(range(64)), []
    for left in range(groups, 0, -1):
        size = len(free) // left
        group = [free.pop(0)]
        while len(group) < size:
            best = max(free, key=lambda b: corr[b, group].sum())
            free.remove(best)
            group.append(best)
        result.append(group)
    return result


def plan_search(sample: np.ndarray, total: int, max_distance: int) -> list[tuple[list[int], int]]:
    """Bit groups with their thresholds, at the least estimated cost. Groups whose
    threshold is -1 need no probe and are left out."""
    best_plan, best_cost = [], inf
    upper = np.triu_indices(len(sample), 1)
    for groups in range(2, max_distance + 2):
        options = []
        for bits in group_bits(sample, groups):
            mask = np.uint64(sum(1 << b for b in bits))
            near = np.bitwise_count((sample[:, None] ^ sample[None, :]) & mask)[upper]
            costs = {-1: 0.0}
            for t in range(max_distance + 1):
                ball = sum(comb(len(bits), d) for d in range(t + 1))
                if ball > 4096:
                    break
                share = max(float((near <= t).mean()) if len(near) else 0.0, ball / 2.0 ** len(bits))
                costs[t] = PROBE_COST * total * (ball + 1) + CANDIDATE_COST * share * total * total / 2
            options.append((bits, costs))
        table: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits, costs in options:
            grown: dict[int, tuple[float, list]] = {}
            for spent, (cost, plan) in table.items():
                for t, extra in costs.items():
                    if cost + extra < grown.get(spent + t, (inf,))[0]:
                        grown[spent + t] = (cost + extra, plan + [(bits, t)])
            table = grown
        cost, plan = table.get(max_distance - groups + 1, (inf, []))
        if cost < best_cost:
            best_plan, best_cost = [(b, t) for b, t in plan if t >= 0], cost
    return best_plan


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _probe_keys(part: int, key: Column, flips: list[int]) -> Column:
    """Every key within the group's threshold: the own one with bits flipped."""
    return F.transform(
        F.lit(flips).cast("array<bigint>"),
        lambda flip: F.struct(F.lit(part).alias("part"), key.bitwiseXOR(flip).alias("key")),
    )


def fingerprint_links(fps: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` at most
    ``max_distance`` bits apart. Links implied by others may be left out."""
    total = fps.count()
    rows = fps.orderBy(F.xxhash64("fp"), "fp").limit(PLAN_SAMPLE).collect()
    sample = np.array([r.fp for r in rows], dtype=np.int64).view(np.uint64)
    probes, index = [], []
    for part, (bits, threshold) in enumerate(plan_search(sample, total, max_distance)):
        key = F.col("fp").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        flips = [
            _signed(sum(1 << b for b in chosen))
            for d in range(threshold + 1)
            for chosen in combinations(bits, d)
        ]
        index.append(F.struct(F.lit(part).alias("part"), key.alias("key")))
        probes.append(_probe_keys(part, key, flips))
    left = fps.select(F.col("fp").alias("a"), F.explode(F.concat(*probes)).alias("k")).select("a", "k.*")
    right = fps.select(F.col("fp").alias("b"), F.explode(F.array(*index)).alias("k")).select("b", "k.*")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return thin_links(left.join(right, ["part", "key"]).where((F.col("a") < F.col("b")) & close))


def simhash_components(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Near-duplicate groups of ``docs`` (doc_id, text; other columns are ignored).

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id reachable over fingerprints at most
    ``max_distance`` bits apart. Repeated rows are repeated in the result; a null
    doc_id never names a component; texts without words share fingerprint zero.
    """
    spark = docs.sparkSession
    rows = write_table(fingerprints(docs, shingle_words), new_location(spark, "fingerprints"))
    groups = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(groups.select("fp"), max_distance))
    members = groups.join(roots, groups.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    names = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(members.join(names, "root").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, the one with the smallest doc_id, with
    the columns of ``docs``. Rows without a doc_id cannot be named and stay."""
    kept = simhash_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def simhash_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return simhash_components(read_table(spark, base_dir, "documents"))
