"""Periodic runs against a search of every stretch, on made-up words."""

import hashlib
import random

import numpy as np

from marketlake.llm import runs


def brute(words):
    """Every maximal stretch of each period, longest repeats of equal stretches once."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(6, 4 * q):
                found.setdefault((start, end + q - start), q)
            start = max(end, start) + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def made_up_words(rng, size, names):
    words = [rng.choice(names) for _ in range(size)]
    for _ in range(rng.randrange(4)):
        a, p = rng.randrange(size), rng.randrange(1, 9)
        for i in range(a, min(size, a + rng.randrange(1, 60))):
            words[i] = words[a + (i - a) % p]
    return words


def test_runs_match_brute_force():
    rng = random.Random(3)
    lists = [made_up_words(rng, rng.randrange(1, 150), "ab" if i % 3 else "abcdefghijk") for i in range(400)]
    lists += [["a"] * 1000, ["a", "b"] * 700 + ["a"], ["x"] * 5, ["x"] * 6]
    for words, (found, collapsed) in zip(lists, runs.text_runs(" \t".join(w) for w in lists)):
        want = brute(words)
        assert [tuple(r) for r in found.tolist()] == want
        dropped = {i for s, length, q in want for i in range(s + q, s + length)}
        assert collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_common_lengths_match_the_sequence():
    rng = np.random.default_rng(8)
    part = rng.integers(0, 3, 700)
    sequence = np.concatenate([part, part, np.zeros(300, dtype=int), part[:350], np.zeros(200, dtype=int)])
    grammar = runs.Grammar(sequence)
    left, right = rng.integers(0, len(sequence), 500), rng.integers(0, len(sequence), 500)
    left, right = np.append(left[left != right], [0, 1400]), np.append(right[left != right], [700, 2050])
    for step in (1, -1):
        for a, b, found in zip(left, right, grammar.common(left, right, step)):
            n = 0
            while min(a, b) + step * n >= 0 and max(a, b) + step * n < len(sequence) and sequence[a + step * n] == sequence[b + step * n]:
                n += 1
            assert found == n


def test_a_long_text_and_odd_rows(spark):
    long_text = " ".join(map(str, range(30000))) + " " + " ".join(map(str, range(5000))) * 1 + " one two three" * 40000
    rows = [(1, long_text), (2, None), (3, ""), (4, "go " * 7), (4, "go " * 7), (None, "a b c d e f g")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    got = sorted(map(tuple, runs.run_digests(table).collect()), key=str)
    none = hashlib.sha256(b"").hexdigest()
    by_id = {r[0]: r for r in got}
    assert by_id[1][1:6] == (1, 35000, 120000, 3, 40000000)
    assert by_id[2] == (2, 0, None, None, None, None, none, none) and by_id[3][1:] == by_id[2][1:]
    assert by_id[4] == (4, 1, 0, 7, 1, 7000, hashlib.sha256(b"0,7,1\n").hexdigest(), hashlib.sha256(b"go").hexdigest())
    assert len(got) == 6
    assert runs.run_digests(table.limit(0)).count() == 0
