"""Mix document sources to target weights by hashed thresholds.

Every document has a fixed hash. Per source, sizes are summed by hash bucket; the
bucket in which the running sum passes the source's budget is refined by the next
hash bits until single documents remain. The outcome is one threshold per source,
and a plain filter on the hash applies it: nothing is sorted, a source may hold
any share of the rows, and a larger budget keeps all that a smaller one took.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.session import new_location
from marketlake.sources.tables import read_table, write_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_REPEATS = 2
LEVEL_BITS = 12
HASH_BITS = 60


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """(source, source_size, target) from (source, size) rows.

    Weights repeat over the sources in code-point order, null last. Sources share
    ``share`` times all sizes by weight; one whose part exceeds ``most`` times its
    size stops there and the rest is shared again. Sources stop in the order of
    size over weight, so running sums in that order give the final level at once.
    The windows run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    stops = most * F.col("source_size") / F.col("weight")
    order = Window.orderBy(stops, F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(most * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    budget = share * F.sum("source_size").over(Window.partitionBy())
    levels = weighted.withColumn("stop", stops).withColumn("level", (budget - before) / after)
    level = F.min(F.when(F.col("level") <= F.col("stop"), F.struct("stop", "level"))).over(Window.partitionBy())["level"]
    target = F.least((most * F.col("source_size")).cast("double"), F.col("weight") * F.coalesce(level, F.col("stop")))
    return levels.select("source", "source_size", target.alias("target"))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """(source, threshold): documents with a hash below the threshold sum up to the
    source's ``extra`` budget, to within half of the document at the boundary."""
    state = budgets.select("source", F.col("extra").alias("left"), F.lit(0).cast("long").alias("prefix"))
    for used in range(LEVEL_BITS, HASH_BITS + 1, LEVEL_BITS):
        keys = state.select(F.col("source").alias("s"), "left", "prefix")
        bucket = F.shiftright("h", HASH_BITS - used)
        inside = sizes.join(keys, sizes.source.eqNullSafe(F.col("s"))).where(
            F.shiftright(bucket, LEVEL_BITS) == F.col("prefix")
        )
        histogram = inside.groupBy("source", "left", bucket.alias("bucket")).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        # The boundary is the first bucket whose running sum passes what is left;
        # if none does, all documents are below the threshold.
        passed = F.struct("bucket", (F.col("left") - F.col("running") + F.col("size")).alias("left"), "size")
        state = (
            histogram.withColumn("running", running)
            .groupBy("source")
            .agg(
                F.min(F.when(F.col("running") > F.col("left"), passed)).alias("edge"),
                F.max("bucket").alias("top"),
            )
            .select(
                "source",
                F.coalesce("edge.left", F.lit(0.0)).alias("left"),
                F.coalesce("edge.bucket", F.col("top") + 1).alias("prefix"),
                F.coalesce("edge.size", F.lit(0)).alias("size"),
                F.col("edge").isNull().alias("all"),
            )
        )
        state = write_table(state, new_location(sizes.sparkSession, "mixing"))
        done = state.where("all").select("source", F.shiftleft("prefix", HASH_BITS - used).alias("threshold"))
        finished = done if used == LEVEL_BITS else finished.unionByName(done)
        state = state.where("not all")
    edge = F.col("prefix") + F.when(2 * F.col("left") >= F.col("size"), 1).otherwise(0)
    return finished.unionByName(state.select("source", edge.alias("threshold")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = MIX_SHARE,
    most: int = MAX_REPEATS,
) -> DataFrame:
    """Add to every row of ``docs`` (doc_id, text, source) a struct ``mix`` of size
    (words), source_size, target (the source's) and repeats, the number of times
    the mix takes the document, 0 to ``most``.

    A column ``mix`` that ``docs`` has already is replaced. A null text has size 0 and a null source is a source of its own. Identical rows
    share a hash and are taken or left together. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    sizes = write_table(
        docs.select("source", _size().alias("size"), _hash().alias("h")), new_location(spark, "mixing")
    )
    targets = write_table(source_targets(sizes, weights, share, most), new_location(spark, "mixing"))
    full = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    budgets = targets.withColumn("full", full).withColumn("extra", F.col("target") - F.col("full") * F.col("source_size"))
    limits = hash_thresholds(sizes, budgets)
    rules = budgets.join(limits.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.struct("source", "source_size", "target", "full", "threshold").alias("rule")
    )
    rules = write_table(rules, new_location(spark, "mixing"))
    rule = rules["rule"]
    repeats = F.least(F.lit(most), rule["full"] + (_hash() < rule["threshold"]).cast("int"))
    mix = F.struct(
        _size().alias("size"), rule["source_size"].alias("source_size"), rule["target"].alias("target"),
        repeats.cast("int").alias("repeats"),
    )
    columns = [docs[c] for c in docs.columns if c != "mix"]
    return docs.join(rules, docs.source.eqNullSafe(rule["source"])).select(*columns, mix.alias("mix"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        "mix.size",
        "mix.source_size",
        "mix.target",
        (F.col("mix.size") * F.col("mix.repeats")).alias("taken"),
    )
