"""Hard negatives against scores of all pairs."""

import numpy as np

from marketlake.llm import negatives

FIELDS = "vec_id long, label int, v array<long>, score string"


def brute(rows, anchors, positives=5, count=3):
    found = set()
    for a, label, v, _ in anchors:
        scored = sorted((-int(np.dot(v, w)), i, l) for i, l, w, _ in rows if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            fitting = [(n, i) for n, i, l in scored if l != label and 50 * -s <= 100 * -n <= 95 * -s]
            found |= {(a, p, rank + 1, i, -s, -n) for rank, (n, i) in enumerate(fitting[:count])}
    return found


def test_scores_of_packed_rows_are_inner_products():
    rng = np.random.default_rng(4)
    rows, anchors = rng.integers(-300, 300, (50, 11)), rng.integers(-300, 300, (7, 11))
    packed = negatives.pack_planes(rows, 10)
    assert (negatives.scores(packed, negatives.subset_sums(anchors)) == rows @ anchors.T).all()


def test_negatives_match_all_pairs(spark, monkeypatch):
    """Small shards, so that labels spread over several; one label holds most rows."""
    monkeypatch.setattr(negatives, "SHARD_ROWS", 60)
    rng = np.random.default_rng(5)
    # Few different numbers give many ties.
    rows = [(i, int(i % 9 == 0) + 2 * int(i % 31 == 0), rng.integers(-2, 4, 10).tolist(), "x") for i in range(400)]
    odd = [(400, None, rows[0][2], "x"), (401, 1, None, "x"), (None, 1, rows[0][2], "x"), rows[3], rows[100], (403, 77, rows[1][2], "x")]
    table = spark.createDataFrame(rows + odd, FIELDS)
    got = [tuple(r) for r in negatives.mine_negatives(table, table.where("vec_id % 50 = 0")).collect()]
    want = brute(rows + odd[-1:], [r for r in rows if r[0] % 50 == 0])
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 50


def test_large_numbers_and_no_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(i, i % 2, rng.integers(0, 10**7, 3).tolist(), "x") for i in range(60)]
    table = spark.createDataFrame(rows, FIELDS)
    got = {tuple(r) for r in negatives.mine_negatives(table, table.where("vec_id < 5")).collect()}
    assert got == brute(rows, rows[:5])
    assert negatives.mine_negatives(table.limit(0), table).count() == 0
    assert negatives.mine_negatives(table, table.limit(0)).count() == 0


def test_embeddings_with_unusable_vectors(spark):
    rows = [(i, [0.1 * (i % 7), 0.5, -0.2], i % 2) for i in range(60)]
    odd = [(100, [], 0), (150, None, 1), (200, [0.1, float("nan"), 0.2], 0), (250, [0.1, None, 0.2], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    assert {r.anchor_id for r in negatives.embedding_negatives(table).collect()} <= {0, 50}
