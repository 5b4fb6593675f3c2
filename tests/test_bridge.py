"""The feed bridge and the removal of stored copies in streams."""

import collections
import random

import numpy as np
from pyspark.sql import functions as F

from marketlake.plans import feed
from marketlake.sources import topic
from marketlake.streaming import jobs


def test_bridge_equals_batch_in_any_split_and_after_restarts(spark, sf0001, tmp_path):
    folder, target, ckpt = str(tmp_path / "topic"), str(tmp_path / "bridged"), str(tmp_path / "ckpt")
    rows = spark.read.parquet(f"{sf0001}/feed_frames.parquet").withColumn("_part", F.pmod(F.hash("offset"), F.lit(3))).persist()
    for part in (0, 1, 2, 0):  # the last part repeats records read long before
        rows.where(F.col("_part") == part).drop("_part").repartition(2).write.mode("append").parquet(folder)
        jobs.feed_bridge(spark, folder, target, ckpt, limit=1)
    got = topic.replay_topic(spark, target).collect()
    batch = feed.frames_to_records(spark, sf0001).collect()
    assert collections.Counter((bytes(r.key), bytes(r.value)) for r in got) == collections.Counter((bytes(r.key), bytes(r.value)) for r in batch)
    offsets = collections.defaultdict(list)
    for r in got:
        offsets[r.partition].append(r.offset)
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
    assert len(list((tmp_path / "bridged").glob("*-*"))) > 4


def test_a_write_tried_again_adds_nothing(spark, tmp_path):
    target = str(tmp_path / "topic")
    records = spark.createDataFrame([(str(i % 5), f"v{i}") for i in range(100)], "k STRING, v STRING")
    for name in ("one", "two", "one"):
        topic.write_topic(topic.encode_records(records, "k", "v"), target, "t", name=name)
    got = topic.replay_topic(spark, target).collect()
    assert len(got) == 200 == len({(r.partition, r.offset) for r in got})
    for k in range(5):
        own = sorted((r.offset, r.value.decode()) for r in got if r.key == str(k).encode())
        assert [v for _, v in own] == [f"v{i}" for i in range(k, 100, 5)] * 2


class Reader:
    """Stands in for a session's stream reader and notes the options it is given."""

    def __init__(self):
        self.options = {}

    @property
    def readStream(self):
        return self

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self


def test_source_options_reach_the_reader():
    options = {"startingOffsets": "latest", "kafka.security.protocol": "SSL"}
    reader = jobs.read_records(Reader(), "broker:9092", "kafka", "feed", options, 500)
    assert reader.options == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "feed", "maxOffsetsPerTrigger": "500", **options,
    }
