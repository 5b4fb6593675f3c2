"""Find periodic runs of words by recompression, and collapse them.

Texts are turned into one sequence of word numbers, which a run-length grammar then
describes: in turns, blocks of one repeated symbol and pairs of neighbouring symbols
each become a new symbol, until little is left. Equal passages get equal symbols apart
from their ends, so two places are compared over any length in a few steps: up the
grammar while symbols agree, and down where they differ.

A run of period q with four or more repeats covers two places q apart on a grid with
steps of 3q. Grid places with equal words are extended both ways on the grammar, which
gives the exact run. All grids together have about n log n places.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
MIN_REPEATS, MIN_WORDS = 4, 6
# Words that share a grammar (a longer text has one of its own), the length at which a
# grammar ends, and grid places looked at together.
GRAMMAR_WORDS, TOP_SYMBOLS, GRID_PLACES = 1 << 18, 64, 1 << 20
FIELDS = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _name(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Numbers from 0 for pairs, the same for equal pairs."""
    return np.unique(first * (int(second.max(initial=0)) + 1) + second, return_inverse=True)[1]


class Grammar:
    """Run-length grammar of a sequence of numbers.

    The symbols of all levels lie behind one another in flat arrays, lowest level
    first. A symbol knows its length in numbers, its first and last part one level
    down, the symbol it begins or ends one level up (-1 if none), and how many equal
    symbols follow or precede it on its level, itself included.
    """

    def __init__(self, sequence: np.ndarray):
        # Ends that equal nothing stop every comparison.
        symbols = np.concatenate([[0], np.unique(sequence, return_inverse=True)[1] + 2, [1]]).astype(np.int64)
        lengths = np.ones(len(symbols), dtype=np.int64)
        self.levels: list[dict[str, np.ndarray]] = []
        names, base, below = 0, 0, None
        while True:
            size = len(symbols)
            edge = np.flatnonzero(symbols[1:] != symbols[:-1]) + 1
            begins = np.concatenate([[0], edge])
            counts = np.diff(np.concatenate([begins, [size]]))
            place = np.arange(size) - np.repeat(begins, counts)
            begun, ended, no_part = np.full((3, size), -1, dtype=np.int64)
            first, last = below or (no_part, no_part)
            self.levels.append({
                "symbol": symbols + names, "length": lengths, "after": np.repeat(counts, counts) - place, "before": place + 1,
                "begins": begun, "ends": ended, "first": first, "last": last,
            })
            names += int(symbols.max()) + 1
            if size <= TOP_SYMBOLS:
                break
            if len(begins) < size:
                symbols = _name(symbols[begins], counts)
                widths = counts
            else:
                # A symbol's number, well mixed, decides whether it may begin or end a pair.
                side = (symbols * 0x9E3779B1 + len(self.levels) * 0x85EBCA77 >> 16) & 1
                pair = np.flatnonzero((side[:-1] == 0) & (side[1:] == 1))
                other = np.flatnonzero((side[:-1] == 1) & (side[1:] == 0))
                pair = pair if len(pair) >= len(other) else other
                widths = np.ones(size, dtype=np.int64)
                widths[pair], widths[pair + 1] = 2, 0
                begins = np.flatnonzero(widths)
                widths = widths[begins]
                second = np.where(widths == 2, symbols[np.minimum(begins + 1, size - 1)] + 1, 0)
                symbols = _name(symbols[begins], second)
            lengths = np.add.reduceat(lengths, begins)
            ends = begins + widths - 1
            upper = base + size + np.arange(len(begins))
            self.levels[-1]["begins"][begins], self.levels[-1]["ends"][ends] = upper, upper
            below = base + begins, base + ends
            base += size
        self.flat = {key: np.concatenate([level[key] for level in self.levels]) for key in self.levels[0]}
        del self.levels

    def common(self, left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """How many numbers agree from two places on, for many pairs of different
        places: forwards with step 1, backwards with step -1."""
        symbol, length = self.flat["symbol"], self.flat["length"]
        up, down, same = (self.flat[k] for k in (("begins", "first", "after") if step > 0 else ("ends", "last", "before")))
        total = np.zeros(len(left), dtype=np.int64)
        query, a, b = np.arange(len(left)), left + 1, right + 1
        while len(query):
            high_a, high_b = up[a], up[b]
            rise = (high_a >= 0) & (high_b >= 0) & (symbol[high_a] == symbol[high_b])
            equal = ~rise & (symbol[a] == symbol[b])
            ahead = np.minimum(same[a], same[b]) * equal
            total[query] += ahead * length[a]
            fall = ~rise & ~equal
            low_a, low_b = down[a], down[b]
            a = np.where(rise, high_a, np.where(fall, low_a, a + step * ahead))
            b = np.where(rise, high_b, np.where(fall, low_b, b + step * ahead))
            going = ~(fall & (low_a < 0))
            query, a, b = query[going], a[going], b[going]
        return total


def _grids(size: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(place, period) on the grids of all periods that ``longest`` words can repeat."""
    periods = np.arange(1, longest // MIN_REPEATS + 1)
    step = (MIN_REPEATS - 1) * periods
    counts = np.maximum(0, -(-(size - periods) // step))
    blocks = np.cumsum(counts) // GRID_PLACES
    for block in np.unique(blocks):
        chosen = blocks == block
        period, count = np.repeat(periods[chosen], counts[chosen]), counts[chosen]
        number = np.arange(len(period)) - np.repeat(np.cumsum(count) - count, count)
        yield number * (MIN_REPEATS - 1) * period, period


def find_runs(sequence: np.ndarray, longest: int) -> np.ndarray:
    """(start, length, period) of every run in a sequence of numbers, by start, then
    period. No run may be longer than ``longest``, which bounds the periods tried."""
    found = []
    grammar = None
    for place, period in _grids(len(sequence), longest):
        equal = sequence[place] == sequence[place + period]
        place, period = place[equal], period[equal]
        if not len(place):
            continue
        grammar = grammar or Grammar(sequence)
        start = place + 1 - grammar.common(place, place + period, -1)
        end = place + period + grammar.common(place, place + period, 1)
        long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.unique(np.column_stack([start, end - start, period])[long], axis=0))
    if not found:
        return np.zeros((0, 3), dtype=np.int64)
    runs = np.unique(np.concatenate(found), axis=0)
    # A run also repeats at multiples of its period; the smallest comes first.
    first = np.ones(len(runs), dtype=bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(size: int, runs: np.ndarray) -> np.ndarray:
    """True for the words that stay when only the first period of each run does."""
    change = np.zeros(size + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(change[:-1]) == 0


def text_runs(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, str]]:
    """The runs of every text and the text with its runs collapsed, words joined by
    single spaces. Short texts share a grammar; a word that occurs in no text stands
    between them, so that no run crosses from one to the next."""
    grouped, words_before = 0, 0

    def group(words: list[str]) -> int:
        nonlocal grouped, words_before
        if words_before and words_before + len(words) > GRAMMAR_WORDS:
            grouped, words_before = grouped + 1, 0
        words_before += len(words) + 1
        return grouped

    for _, lists in groupby((WORD.findall(text or "") for text in texts), key=group):
        lists = list(lists)
        sizes = np.array(list(map(len, lists)))
        begins = np.cumsum(sizes + 1) - sizes - 1
        flat = pd.factorize(np.array([w for words in lists for w in words], dtype=object))[0]
        sequence = np.full(int((sizes + 1).sum()), -1, dtype=np.int64)
        ends = begins + sizes
        sequence[ends] = -1 - np.arange(len(lists))
        inside = np.ones(len(sequence), dtype=bool)
        inside[ends] = False
        sequence[inside] = flat
        runs = find_runs(sequence, int(sizes.max()))
        cuts = np.searchsorted(runs[:, 0], np.append(begins, len(sequence)))
        for words, begin, low, high in zip(lists, begins, cuts, cuts[1:]):
            own = runs[low:high] - [begin, 0, 0]
            kept = words if low == high else [w for w, stays in zip(words, collapse(len(words), own)) if stays]
            yield own, " ".join(kept)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of words in every row of ``docs`` (doc_id, text).

    A run is a stretch of consecutive words of smallest period q, words q apart being
    identical, that repeats at least four times, has at least six words and cannot be
    extended. Returns doc_id, runs (start, length and period in words, by start, then
    period) and collapsed, the text with only the first period of each run left. Null
    and empty texts have no runs; repeated rows are repeated in the result; other
    columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in batches:
            for begin in range(0, len(whole), 1024):
                pdf = whole.iloc[begin : begin + 1024]
                found = list(text_runs(pdf["text"]))
                runs = [[dict(zip(("start", "length", "period"), r)) for r in runs.tolist()] for runs, _ in found]
                yield pd.DataFrame({"doc_id": pdf["doc_id"].astype("Int64").array, "runs": runs, "collapsed": [t for _, t in found]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, FIELDS)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with most repeats (the first of equals)
    and SHA-256 digests of all runs and of the collapsed text."""
    one = "concat(r.start, ',', r.length, ',', r.period, '\\n')"
    # Repeats are compared as exact fractions, length over period.
    more = "x.length * best.period > best.length * x.period"
    best = f"aggregate(slice(runs, 2, greatest(size(runs) - 1, 0)), get(runs, 0), (best, x) -> if({more}, x, best))"
    found = periodic_runs(docs).select("doc_id", "runs", "collapsed", F.expr(best).alias("best"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.expr(f"sha2(array_join(transform(runs, r -> {one}), ''), 256)").alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
