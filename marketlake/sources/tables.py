"""Parquet tables: reading input tables, writing durable results, keyed merges.

A merge table is a folder of numbered versions (``v00000001`` ...). Each merge
reads the newest complete version, combines it with the incoming rows under a
rule that says which row of a key wins, and writes the next version. Readers
always see a complete version, a failed merge leaves the previous one in place,
and old versions stay for audit and time travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from marketlake.session import new_location


def table_path(base_dir: str, name: str) -> str:
    """Location of a named input table under a base folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write a result table as Parquet and return it read back from storage,
    so later steps start from the durable copy rather than the lineage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        reader = reader.option("basePath", path)
    return reader.parquet(path).select(*df.columns)


def _versions(spark: SparkSession, path: str, complete: bool = True) -> list[str]:
    """Version folders of a merge table, oldest first; with ``complete`` only
    those whose write finished (a ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    names = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not (name.startswith("v") and name[1:].isdigit()):
            continue
        marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if not complete or fs.exists(marker):
            names.append(name)
    return sorted(names)


def next_version(spark: SparkSession, path: str) -> str:
    """Folder for the next version, numbered after every earlier attempt, so a
    merge that failed half way never blocks the next one."""
    attempts = _versions(spark, path, complete=False)
    number = int(attempts[-1][1:]) + 1 if attempts else 1
    return f"{path}/v{number:08d}"


def read_merge_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of a merge table, or None if there is none."""
    versions = _versions(spark, path)
    if not versions:
        return None
    try:
        return spark.read.parquet(f"{path}/{versions[-1]}")
    except AnalysisException:
        return None


def write_version(spark: SparkSession, path: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as the next complete version of a merge table."""
    target = next_version(spark, path)
    rows.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def merge_by_key(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    largest: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into the merge table at ``path``.

    For each key the row with the greatest ``order`` tuple wins, comparing stored
    and incoming rows alike; on an exact tie the stored row stays. Re-running with
    the same input therefore leaves the table unchanged, and an older row never
    replaces a newer one whatever the order of arrival. Columns named in ``largest``
    are merged apart from that row: they keep the key's largest value, as counts
    that only grow do. One aggregation per merge,
    with map-side partial aggregation, so a key holding a large share of the
    incoming rows is reduced before the shuffle.
    """
    columns = updates.columns
    current = read_merge_table(spark, path)
    incoming = updates.withColumn("_stored", F.lit(1))
    if current is not None:
        incoming = current.select(*columns).withColumn("_stored", F.lit(2)).unionByName(incoming)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    rank = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], F.col("_stored").alias("_s"))
    payload = F.struct(*[F.col(c) for c in columns if c not in keys and c not in largest])
    merged = (
        incoming.groupBy(*keys)
        .agg(F.max_by(payload, rank).alias("_row"), *[F.max(c).alias(c) for c in largest])
        .select(*keys, "_row.*", *largest)
        .select(*columns)
    )
    return write_version(spark, path, merged)


def merge_first(
    spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], order: Sequence[str], place: Column
) -> DataFrame:
    """Merge ``updates``, one row per key, into the partitioned table at ``path``: of
    each key the row with the smallest ``order`` tuple stays.

    A key is stored in the partition ``place`` gave when it was first seen, and stays
    there when another row replaces it. Only partitions with new or replaced rows are
    written again; without any, as in a second run over the same input, none is.
    """
    columns = updates.columns
    incoming = updates.withColumn("_place", place)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        incoming.hint("rebalance", "_place").write.partitionBy("_place").parquet(path)
        return spark.read.parquet(path).select(*columns)
    schema = incoming.schema
    stored = spark.read.schema(schema).parquet(path)
    known = stored.select(*keys, F.struct(*order).alias("_known"), F.col("_place").alias("_kept"))
    newer = incoming.join(known, list(keys), "left").where(F.col("_known").isNull() | (F.struct(*order) < F.col("_known")))
    changed = write_table(
        newer.withColumn("_place", F.coalesce("_kept", "_place")).select(*columns, "_place"), new_location(spark, "merge_changes")
    )
    if not changed.isEmpty():
        touched = stored.join(changed.select("_place").distinct(), "_place", "left_semi")
        kept = touched.join(changed, list(keys), "left_anti").select(*columns, "_place")
        # Stored apart first, as the partitions read here are the ones replaced.
        whole = write_table(kept.unionByName(changed), new_location(spark, "merge_changes"))
        whole.hint("rebalance", "_place").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "_place"
        ).parquet(path)
    return spark.read.schema(schema).parquet(path).select(*columns)
