"""Assign documents to byte-limited shards by extendible hashing.

A directory maps hash prefixes to shards. It starts with one bucket, and only a
bucket over the byte limit is split on its next hash bit. Byte sums per prefix
decide the splits, so documents are never sorted or moved to find their shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_location
from marketlake.sources.tables import read_table, write_table

SHARD_BYTES = 32 << 20
STEP_BITS = 12
HASH_BITS = 60


def shard_directory(sizes: DataFrame, shard_bytes: int) -> DataFrame:
    """(depth, prefix, bytes) of every shard from (h, bytes) rows.

    Each pass sums bytes for the next ``STEP_BITS`` bits of the buckets still over
    the limit and keeps, on the way down, the first prefixes that fit. What is
    still too large with all bits used (one document, or equal rows) is a shard of
    its own.
    """
    spark = sizes.sparkSession
    shards, rest = None, sizes
    for base in range(0, HASH_BITS, STEP_BITS):
        deepest = base + STEP_BITS
        fine = rest.groupBy(F.shiftright("h", HASH_BITS - deepest).alias("fine")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("n")
        )
        levels = fine.select(
            "bytes", "n", F.explode(F.sequence(F.lit(0 if base == 0 else base + 1), F.lit(deepest))).alias("depth"), "fine"
        ).groupBy("depth", F.expr(f"shiftright(fine, {deepest} - depth)").alias("prefix")).agg(
            F.sum("bytes").alias("bytes"), F.sum("n").alias("n")
        )
        levels = write_table(levels, new_location(spark, "sharding"))
        final = (F.col("bytes") <= shard_bytes) | (F.col("n") == 1) | (F.col("depth") == HASH_BITS)
        parents = levels.where(~final).select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        first = levels.depth == (0 if base == 0 else base + 1)
        found = levels.where(final).withColumn("parent", F.shiftright("prefix", 1))
        fits = found.where(first).unionByName(found.where(~first).join(parents, ["depth", "parent"], "left_semi"))
        fits = fits.select("depth", "prefix", "bytes")
        shards = fits if shards is None else shards.unionByName(fits)
        over = levels.where(~final & (levels.depth == deepest)).select(F.col("prefix").alias("over"))
        if over.isEmpty():
            break
        rest = rest.join(over, F.shiftright(rest.h, HASH_BITS - deepest) == F.col("over"), "left_semi")
    return shards


def assign_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Shard of every row of ``docs`` (doc_id, text): doc_id, bytes (UTF-8 length,
    null text 0), shard (its hash prefix in binary, empty for a single shard) and
    shard_bytes. No shard exceeds the limit unless one document or a set of
    identical rows does. An empty table gives an empty one."""
    spark = docs.sparkSession
    sizes = write_table(
        docs.select(
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
            F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS).alias("h"),
        ),
        new_location(spark, "sharding"),
    )
    shards = write_table(shard_directory(sizes.select("h", "bytes"), shard_bytes), new_location(spark, "sharding"))
    depths = [r.depth for r in shards.select("depth").distinct().collect()]
    # One key per depth in use; exactly one of them is in the directory.
    keys = F.array(
        *[F.struct(F.lit(d).alias("depth"), F.shiftright("h", HASH_BITS - d).alias("prefix")) for d in sorted(depths)]
    ) if depths else F.expr("array(named_struct('depth', 0, 'prefix', 0L))")
    name = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    return (
        sizes.select("doc_id", F.col("bytes").alias("doc_bytes"), F.explode(keys).alias("k"))
        .select("doc_id", "doc_bytes", "k.*")
        .join(shards, ["depth", "prefix"])
        .select("doc_id", F.col("doc_bytes").alias("bytes"), name.alias("shard"), F.col("bytes").alias("shard_bytes"))
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shards of the documents table."""
    return assign_shards(read_table(spark, base_dir, "documents"))
