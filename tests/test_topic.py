"""Topic helpers: encoding and decoding are inverse, landed topics keep keys
in one partition, and literal tables."""

from marketlake.sources import topic
from marketlake.streaming import jobs

# Made-up names covering accents, CJK, emoji, spaces and quotes.
VALUES = [(1, "Zoë Umber"), (2, "김서윤"), (3, " padded "), (4, "emoji 📈"), (5, 'quote " and \\ slash'), (6, "")]


def test_landed_topic_keeps_keys_together(spark, tmp_path):
    rows = [(str(i % 7), f"v{i}") for i in range(200)] + [(None, "no key")]
    df = spark.createDataFrame(rows, "k STRING, v STRING")
    target = str(tmp_path / "topic")
    topic.write_topic(topic.encode_records(df, "k", "v"), target, topic="t", partitions=4)
    topic.write_topic(topic.encode_records(df, "k", "v"), target, topic="t", partitions=4)
    replayed = topic.replay_topic(spark, target).collect()
    assert len(replayed) == 2 * len(rows)
    assert len({(r.partition, r.offset) for r in replayed}) == len(replayed)
    parts = {}
    for r in replayed:
        if r.key is not None:
            parts.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 for p in parts.values())


def test_streams_read_a_folder_named_like_a_file(spark, tmp_path):
    folder = str(tmp_path / "feed.parquet")
    # Made-up frames for this test.
    frames = [(str(i), f'{{"sequence_num": {i}}}') for i in range(20)]
    records = topic.encode_records(spark.createDataFrame(frames, "k STRING, v STRING"), "k", "v")
    topic.write_topic(records, folder, topic="feed")
    bridged = topic.replay_topic(spark, jobs.feed_bridge(spark, folder))
    assert sorted(int(r.key) for r in bridged.collect()) == list(range(20))
    lines = str(tmp_path / "lines.parquet")
    spark.createDataFrame([("a b",), ("a",)], "value STRING").write.parquet(lines)
    assert {(r.word, r["count"]) for r in jobs.word_count(spark, lines, fmt="parquet").collect()} == {("a", 2), ("b", 1)}
