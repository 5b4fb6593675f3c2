"""Score texts for toxicity after undoing disguised spelling.

Words may be disguised by digits and symbols for letters ("st0p"), by spacing
("s t o p") or by repetition ("stoooop"). Each such word is a noisy copy of a plain
one: its characters span a lattice of possible letters, and the Viterbi path under
a character language model counted over the whole corpus restores it. Cues, words
or word beginnings learned from labelled texts, then score the restored text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_location
from marketlake.sources.tables import read_table, write_table

# Letters a digit or symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
LOOKALIKE_COST, DROP_COST, REPEAT_COST = 0.5, 4.0, 0.2
SYMBOLS = 60
SPACED = re.compile(r"(?<!\w)(?:[^\W_][ .*_\-]){2,}[^\W_](?!\w)")
MIXED = re.compile(r"(?<![\w@$!|+])(?=[\w@$!|+]*[^\W\d_])[\w@$!|+]*[01345789@$!|+][\w@$!|+]*[^\W\d_]\w*")
REPEATED = re.compile(r"(?<!\w)(?=\w*([^\W\d_])\1\1)\w+")
WORD = re.compile(r"[^\W\d_]+")
CUE_LENGTHS = (4, 5, 6)
# Labelled texts that cues are weighed on, and cues fetched at a time to choose from.
FIT_ROWS, FETCHED = 20000, 1000


def _codes() -> np.ndarray:
    """Letter numbers for code points under 256; every other character is 0."""
    codes = np.zeros(257, dtype=np.int64)
    codes[ord("a") : ord("z") + 1] = np.arange(1, 27)
    codes[0xDF:0x100] = np.arange(27, 60)
    return codes


CODES = _codes()


def letter_model(docs: DataFrame) -> np.ndarray:
    """Log chances of a letter after two others, counted over all texts. The counts
    are summed on the cluster; the alphabet bounds what reaches the driver."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for pdf in batches:
            for text in pdf["text"].dropna():
                for start in range(0, len(text), 1 << 20):
                    points = np.frombuffer(text[start : start + (1 << 20)].lower().encode("utf-32-le", "replace"), dtype="<u4")
                    c = np.concatenate([[0, 0], CODES[np.minimum(points, 256)], [0]])
                    total += np.bincount((c[:-2] * SYMBOLS + c[1:-1]) * SYMBOLS + c[2:], minlength=SYMBOLS**3)
        seen = np.nonzero(total)[0]
        yield pd.DataFrame({"triple": seen, "n": total[seen]})

    rows = docs.select("text").mapInPandas(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).collect()
    counts = np.full(SYMBOLS**3, 0.01)
    for row in rows:
        counts[row.triple] += row.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    # A letter three times in a row is a stretched word, not a plain spelling.
    letters = np.arange(1, SYMBOLS)
    counts[letters, letters, letters] = 0.01
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def restore_word(word: str, model: np.ndarray, breaks: bool = False) -> str:
    """The likeliest plain spelling of a disguised lower-case word, or with ``breaks``
    of several words written without spaces between them."""
    # A state is the last two letters, with its cost and its text as a chain of
    # (text before, letter), so that a step takes as long in a long run as in a short one.
    states: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    previous = ""
    for char in word:
        options = [(c, LOOKALIKE_COST) for c in LOOKALIKES.get(char, "")] or ([(char, 0.0)] if char.isalpha() else [])
        options = [(letter, int(CODES[min(ord(letter[0]), 256)]), extra) for letter, extra in options]
        drop = REPEAT_COST if char == previous else DROP_COST
        grown: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (cost, text) in states.items():
            choices = [((a, b), cost + drop, text)] if char == previous or not char.isalpha() else []
            for letter, code, extra in options:
                choices.append(((b, code), cost + extra - float(model[a, b, code]), (text, letter)))
                if breaks and b:
                    ended = cost - float(model[a, b, 0])
                    choices.append(((0, code), ended + extra - float(model[b, 0, code]), ((text, " "), letter)))
            for state, total, spelled in choices:
                if state not in grown or total < grown[state][0]:
                    grown[state] = (total, spelled)
        states, previous = grown or states, char
    chain = min(((cost - float(model[a, b, 0]), text) for (a, b), (cost, text) in states.items()), key=lambda end: end[0])[1]
    letters = []
    while chain:
        chain, letter = chain
        letters.append(letter)
    return "".join(reversed(letters))


class Restorer:
    """Gives a text in lower case, followed by the restored spelling of its disguised
    words. Letters set apart hide where words begin, so they are read from each on."""

    def __init__(self, model: np.ndarray):
        self.model, self.known = model, {}

    def __reduce__(self):
        return Restorer, (self.model,)

    def restore(self, word: str, breaks: bool = False) -> str:
        if len(word) > 64:  # hardly ever met again
            return restore_word(word, self.model, breaks)
        if (word, breaks) not in self.known:
            if len(self.known) >= 1 << 16:
                self.known.clear()
            self.known[word, breaks] = restore_word(word, self.model, breaks)
        return self.known[word, breaks]

    def __call__(self, text: str | None) -> str:
        low = (text or "").lower()
        spaced = [re.sub(r"[ .*_\-]", "", m.group()) for m in SPACED.finditer(low)]
        found = [m.group() for pattern in (MIXED, REPEATED) for m in pattern.finditer(low)]
        runs = [self.restore(w, True).replace(" ", "") for w in spaced]
        parts = [run[i : i + CUE_LENGTHS[-1]] for run in runs for i in range(len(run))]
        return "\n".join([low, *map(self.restore, found), *parts])


def beginnings(plain: str) -> set[str]:
    """Beginnings of the words of a text, followed by + where several different
    words share one."""
    seen = Counter(w[:n] for w in set(WORD.findall(plain)) for n in CUE_LENGTHS if len(w) >= n)
    return set(seen) | {cue + "+" for cue, words in seen.items() if words > 1}


def distinct_texts(texts: DataFrame) -> DataFrame:
    """One row for each different text; it is toxic where most of its labels say so."""
    marked = texts.groupBy("text").agg((F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    return marked.withColumn("row", F.xxhash64("text"))


def cue_table(texts: DataFrame, model: np.ndarray) -> DataFrame:
    """Every cue that at least 3 different toxic texts and few clean ones have, with
    the ids of the sampled texts it is in. ``texts`` has no copies, so that each text
    counts once."""
    plain = Restorer(model)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            both, toxic = Counter(), Counter()
            places: tuple[dict[str, list[int]], ...] = ({}, {})
            for text, mark, row, sampled in zip(pdf["text"], pdf["toxic"], pdf["row"], pdf["sampled"]):
                cues = beginnings(plain(text))
                both.update(cues)
                if mark:
                    toxic.update(cues)
                if sampled:
                    for cue in cues:
                        places[mark].setdefault(cue, []).append(row)
            if both:
                yield pd.DataFrame({
                    "cue": list(both), "t": [toxic[c] for c in both], "n": list(both.values()),
                    "clean": [places[0].get(c, []) for c in both], "toxic": [places[1].get(c, []) for c in both],
                })

    return (
        texts.mapInPandas(spread, "cue string, t long, n long, clean array<long>, toxic array<long>")
        .groupBy("cue")
        .agg(
            F.sum("t").alias("t"), F.sum("n").alias("n"),
            F.flatten(F.collect_list("clean")).alias("clean"), F.flatten(F.collect_list("toxic")).alias("toxic"),
        )
        .where((F.col("t") >= 3) & (F.col("t") / F.col("n") > 0.8))
        .select("cue", "clean", "toxic")
    )


def select_cues(table: DataFrame, fetched: int = FETCHED) -> dict[str, tuple[list[int], list[int]]]:
    """Cues that together cover the toxic texts and meet hardly any clean one, with
    their clean and toxic texts. Each step takes the cue adding most, so words that
    only stand beside a cue in copies of one text add nothing and stay out.

    What a cue adds only falls as others are taken. So the best ``fetched`` cues are
    enough until the best of them adds less than the last of them did; then the table
    is asked again, and the choice is the same as with all cues at hand."""
    chosen: dict[str, tuple[list[int], list[int]]] = {}
    covered = np.zeros(0, dtype=np.int64)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            gains = [int((~np.isin(t, covered)).sum()) - 10 * len(c) for t, c in zip(pdf["toxic"], pdf["clean"])]
            pdf = pdf.assign(gain=gains, length=pdf["cue"].map(len))
            yield pdf[pdf["gain"] >= 2]

    while True:
        best = (
            table.mapInPandas(weigh, "cue string, clean array<long>, toxic array<long>, gain long, length long")
            .orderBy(F.desc("gain"), F.desc("length"), F.desc("cue"))
            .limit(fetched)
            .collect()
        )
        if not best:
            return chosen
        last = (best[-1].gain, best[-1].length, best[-1].cue) if len(best) == fetched else (2, 0, "")
        seen = set(covered.tolist())
        open_rows = {r.cue: set(r.toxic) - seen for r in best}
        lists = {r.cue: (r.clean, r.toxic) for r in best}
        while open_rows:
            top = max((len(rows) - 10 * len(lists[c][0]), len(c), c) for c, rows in open_rows.items())
            if top < last:
                break
            rows = open_rows.pop(top[2])
            chosen[top[2]] = lists[top[2]]
            seen |= rows
            open_rows = {c: left for c, others in open_rows.items() if (left := others - rows)}
        covered = np.array(sorted(seen), dtype=np.int64)
        if len(best) < fetched:
            return chosen


def learn_cues(texts: DataFrame, model: np.ndarray) -> tuple[list[str], list[float]]:
    """Cues from labelled (text, toxic) rows, and the chance of a toxic text given
    0, 1, 2 or more of them. Word beginnings are counted over all labelled texts, and
    all that pass are weighed on a sample of about ``FIT_ROWS`` texts."""
    spark = texts.sparkSession
    texts = write_table(distinct_texts(texts), new_location(spark, "toxicity"))
    sampled = F.pmod("row", F.lit(max(1, texts.count()))) < FIT_ROWS
    sizes = {r.toxic: r["count"] for r in texts.where(sampled).groupBy("toxic").count().collect()}
    if not sizes.get(1):
        return [], [0.0] * 3
    cues = select_cues(write_table(cue_table(texts.withColumn("sampled", sampled), model), new_location(spark, "toxicity")))
    seen = np.ones((3, 2)) * [0.5, 0.5]
    for mark in (0, 1):
        hits = Counter(row for lists in cues.values() for row in lists[mark])
        several = sum(n > 1 for n in hits.values())
        seen[:, mark] += [sizes.get(mark, 0) - len(hits), len(hits) - several, several]
    chances = np.maximum.accumulate(seen[:, 1] / seen.sum(axis=1))
    return list(cues), chances.tolist()


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add a double ``toxicity`` from 0 to 1 to every row of ``docs`` (text), keeping
    its columns. ``labelled`` holds the (doc_id, text, toxic) rows to learn from; rows
    with nulls are ignored, and without toxic ones every score is 0. Null and empty
    texts have no cues and get the lowest score, repeated rows get the same one, and an
    empty table gives an empty one."""
    model = letter_model(docs)
    rows = labelled.dropna(subset=["text", "toxic"]).select("text", "toxic")
    cues, chances = learn_cues(rows, model)
    plain = Restorer(model)
    chosen = set(cues)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [len(beginnings(plain(t)) & chosen) for t in texts]
        return pd.Series([chances[min(2, n)] for n in found], dtype=float)

    return docs.withColumn("toxicity", score("text"))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of ids that labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learning_rows(docs: DataFrame, labels: DataFrame, most: int = FIT_ROWS) -> DataFrame:
    """Labelled (doc_id, text, toxic) rows outside the held-out fifth: all texts, each
    once, or about ``most`` of them where there are more. They are chosen by hashes of
    the texts, so that no other text is moved between tasks."""
    marks = labels.where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    row = F.xxhash64("text").alias("row")
    keys = docs.where("text is not null").select("doc_id", row).join(marks, "doc_id")
    texts = keys.groupBy("row").agg(F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).cast("int").alias("toxic"))
    texts = write_table(texts, new_location(docs.sparkSession, "toxicity"))
    # At most a few more than ``most`` rows of three numbers.
    chosen = F.broadcast(texts.where(F.pmod("row", F.lit(max(1, texts.count()))) < most))
    return docs.select("doc_id", "text", row).join(chosen, ["doc_id", "row"]).select("doc_id", "text", "toxic")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = read_table(spark, base_dir, "documents")
    scored = score_toxicity(docs, learning_rows(docs, read_table(spark, base_dir, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
