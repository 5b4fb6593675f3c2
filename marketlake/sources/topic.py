"""Keyed record topics: Kafka, or a landed copy of a topic in Parquet.

A landed topic has exactly the columns Spark's Kafka source gives: ``key``,
``value`` (both binary), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``. Every reader and writer here takes a ``fmt``: ``"kafka"`` uses
the Kafka connector with the given options, ``"parquet"`` uses a landed folder.
The same transforms then run on either.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.session import new_location
from marketlake.sources.files import folder_and_name
from marketlake.sources.tables import write_table

TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
TOPIC_COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]
# Folder of the partition ends that writes note; readers pass over its name.
ENDS = "_ends"


def replay_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    topic: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Bounded read of a topic from the earliest to the latest offset."""
    if fmt == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
        )
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    return _landed(spark, source)


def _landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").parquet(path)


def stream_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    topic: str | None = None,
    options: Mapping[str, str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """A topic as a stream, from the earliest offset unless ``options`` say otherwise.

    With ``fmt="kafka"`` this is Spark's Kafka source; otherwise the landed
    Parquet files are read as a file stream with the topic schema declared.
    ``limit`` bounds a micro-batch, in records of Kafka or in landed files;
    ``options`` are those of the source, such as ``startingOffsets`` or the
    security settings of a broker.
    """
    if fmt == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
        )
        if limit:
            reader = reader.option("maxOffsetsPerTrigger", str(limit))
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    folder, name = folder_and_name(spark, source)
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
    if name:
        reader = reader.option("pathGlobFilter", name)
    if limit:
        reader = reader.option("maxFilesPerTrigger", str(limit))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.parquet(folder)


def distinct_records(records: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per (partition, offset): a landed topic may store a record twice.
    With ``with_copies`` a ``copies`` column counts the stored rows of each.

    The records are hash-partitioned on their key into the session's number of
    shuffle partitions, and the copies are dropped within each partition. Keys
    are unique apart from the rare copies, so no partition is skewed and a
    partial aggregation before the shuffle would reduce nothing; the fixed
    partition count spreads the CPU-heavy parsing that follows.
    """
    keys = ["partition", "offset"]
    spread = records.repartition(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
    if not with_copies:
        return spread.dropDuplicates(keys)
    others = [c for c in records.columns if c not in keys]
    return spread.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    ).select(*records.columns, "copies")


def distinct_payloads(records: DataFrame) -> DataFrame:
    """Distinct non-empty payloads (``value``), byte for byte. Partial
    aggregation collapses a payload repeated many times before the shuffle."""
    values = records.select("value").where(F.col("value").isNotNull() & (F.length("value") > 0))
    return values.distinct()


def encode_records(df: DataFrame, key: str, value: str) -> DataFrame:
    """Key and value columns as UTF-8 bytes, the shape a topic sink takes."""
    return df.select(
        F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
        F.encode(F.col(value).cast("string"), "UTF-8").alias("value"),
    )


def decode_records(df: DataFrame, with_key: bool = True) -> DataFrame:
    """Key and value bytes as text, byte for byte."""
    cols = [F.col("value").cast("string").alias("value")]
    if with_key:
        cols.insert(0, F.col("key").cast("string").alias("key"))
    return df.select(*cols)


def write_topic(
    records: DataFrame,
    target: str,
    topic: str,
    fmt: str = "parquet",
    partitions: int = 8,
    options: Mapping[str, str] | None = None,
    name: str | None = None,
) -> None:
    """Publish ``key``/``value`` rows to a topic.

    With ``fmt="kafka"`` Spark's Kafka sink batches the writes. With
    ``fmt="parquet"`` the rows are added to a landed topic folder: records of
    one key go to one partition, as a keyed producer does, offsets continue each
    partition's log, and the append time is the broker timestamp.

    ``name`` identifies a write that may be tried again, such as a micro-batch: one
    that was completed before adds nothing. Kafka's sink has no such check, so a retry
    there may repeat records.
    """
    if fmt == "kafka":
        writer = (
            records.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target)
            .option("topic", topic)
        )
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    spark = records.sparkSession
    name = name or uuid.uuid4().hex
    if _exists(spark, f"{target}/{name}/_SUCCESS"):
        return
    part = F.when(
        F.col("key").isNull(), F.floor(F.rand(17) * partitions)
    ).otherwise(F.pmod(F.xxhash64("key"), F.lit(partitions)))
    # Every file keeps the records of a partition together and in order, so a record's
    # offset follows from its place in the file and the counts of the files before.
    keyed = records.select("key", "value", part.cast("int").alias("partition"), F.monotonically_increasing_id().alias("_at"))
    staged = new_location(spark, "topic_staging")
    keyed.sortWithinPartitions("partition", "_at").select("key", "value", "partition").write.parquet(staged)
    rows = spark.read.schema("key BINARY, value BINARY, partition INT").parquet(staged)
    rows = rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One row per file and partition.
    files = rows.groupBy("partition", "_file").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    files = write_table(files, new_location(spark, "topic_staging"))
    ends = _partition_ends(spark, target, name)
    before = F.sum("_n").over(Window.partitionBy("partition").orderBy("_file")) - F.col("_n")
    bases = files.withColumn("_before", before).join(ends, "partition", "left").select(
        "partition", "_file", (F.coalesce("_end", F.lit(0)) + F.col("_before") - F.col("_first")).alias("_base")
    )
    new_ends = files.groupBy("partition").agg(F.sum("_n").alias("_n")).join(ends, "partition", "left")
    new_ends.select("partition", (F.coalesce("_end", F.lit(0)) + F.col("_n")).alias("_end")).coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{target}/{ENDS}/{name}")
    landed = rows.join(bases, ["partition", "_file"]).select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("_base") + F.col("_row")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    landed.write.mode("overwrite").parquet(f"{target}/{name}")


def _partition_ends(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The next offset of every partition of a landed topic, but for the write ``name``,
    which may be a second try. Writes note their ends beside the records; a topic landed
    by other means is read for them."""
    noted = f"{target}/{ENDS}"
    if _exists(spark, noted):
        ends = spark.read.schema("partition INT, _end BIGINT").option("recursiveFileLookup", "true").parquet(noted)
        ends = ends.where(~F.col("_metadata.file_path").contains(f"/{name}/"))
    elif _exists(spark, target):
        ends = _landed(spark, target).select("partition", (F.col("offset") + 1).alias("_end"))
    else:
        ends = spark.createDataFrame([], "partition INT, _end BIGINT")
    return ends.groupBy("partition").agg(F.max("_end").alias("_end"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
