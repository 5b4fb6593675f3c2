"""Find licence notices in documents, with misspellings and line breaks.

Two searches run over the words of a text. Exact phrases ("mit license") give the
base labels and their places. Short notices are then searched with a bounded
number of edits: a notice cut into one more piece than the edits allowed must
have one piece unharmed, so exact finds of the pieces give the candidate places,
and the regex library's error-bounded matching verifies them and reports spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from marketlake.sources.tables import read_table

WORD = regex.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Short notices as lower-case words, with the label each one gives.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license version 2 0": "mpl",
    "cc by 4 0": "cc-by",
    "cc by sa 4 0": "cc-by-sa",
    "cc by nc 4 0": "cc-by-nc",
    "cc by nd 4 0": "cc-by-nd",
    "cc by nc sa 4 0": "cc-by-nc-sa",
    "cc by nc nd 4 0": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}
# Words that tell one licence from another; they must stand as they are in the notice.
TELLING = set("mit apache gnu lesser affero mozilla cc by sa nc nd".split())
LETTERS_PER_EDIT = 12
FIELDS = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, notices array<struct<label: string, first_word: long, last_word: long, edits: int>>"
)


@lru_cache(None)
def _notice(text: str) -> tuple[int, list[tuple[int, str]], regex.Pattern]:
    """Edits allowed, seeds with their offsets, and the verifying pattern."""
    edits = len(text) // LETTERS_PER_EDIT
    cuts = [len(text) * i // (edits + 1) for i in range(edits + 2)]
    seeds = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
    return edits, seeds, regex.compile(rf"(?e)(?<![^ ])(?:{regex.escape(text)}){{e<={edits}}}(?![^ ])")


def _telling(words: str) -> list[str]:
    return [word for word in words.split() if word in TELLING]


def _places(line: str, part: str) -> Iterator[int]:
    at = line.find(part)
    while at >= 0:
        yield at
        at = line.find(part, at + 1)


def find_notices(line: str) -> list[tuple[str, int, int, int]]:
    """(notice, start, end, edits) of every notice in a line of words joined by
    single spaces. Candidate windows that overlap are searched once, together, and
    of notices found at overlapping places the one with the fewest edits stays."""
    found = []
    for text in NOTICES:
        edits, seeds, pattern = _notice(text)
        windows: list[list[int]] = []
        starts = sorted(at - offset for offset, seed in seeds for at in _places(line, seed))
        for start in starts:
            low, high = max(0, start - edits - 1), start + len(text) + edits + 1
            if windows and low <= windows[-1][1]:
                windows[-1][1] = max(high, windows[-1][1])
            else:
                windows.append([low, high])
        for low, high in windows:
            for match in pattern.finditer(line, low, min(high, len(line))):
                if _telling(match.group()) == _telling(text):
                    found.append((text, match.start(), match.end(), sum(match.fuzzy_counts)))
    kept, end = [], 0
    for notice in sorted(found, key=lambda n: (n[1], n[3], -n[2])):
        if notice[1] >= end:
            kept.append(notice)
        elif (notice[3], -notice[2]) < (kept[-1][3], -kept[-1][2]):
            kept[-1] = notice
        end = kept[-1][2]
    return kept


def scan_text(text: str | None) -> tuple:
    """Words, base phrase places, labels, score and notices of one text. The score
    is 1 for an exact phrase or notice, less by the share of edited letters, and 0
    without any."""
    words = WORD.findall((text or "").translate(ASCII_LOWER))
    line = " ".join(words)
    if "licen" not in line and not any(seed in line for t in NOTICES for _, seed in _notice(t)[1]):
        return len(words), 0, None, None, "", "", 0.0, []
    padded = f" {line} "
    base = [(at, label) for phrase, label in PHRASES.items() for at in _places(padded, f" {phrase} ")]
    notices = find_notices(line)
    marks = sorted({at for at, _ in base} | {p for _, a, b, _ in notices for p in (a, b)})
    index, count, seen = {}, 0, 0
    for mark in marks:
        count += line.count(" ", seen, mark)
        index[mark], seen = count, mark
    places = [index[at] for at, _ in base]
    base_labels = {label for _, label in base}
    labels = base_labels | {NOTICES[t] for t, *_ in notices}
    score = max([1.0] * bool(base) + [1 - e / len(t) for t, _, _, e in notices], default=0.0)
    return (
        len(words), len(places), min(places, default=None), max(places, default=None),
        ",".join(sorted(base_labels)), ",".join(sorted(labels)), score,
        [{"label": NOTICES[t], "first_word": index[a], "last_word": index[b], "edits": e} for t, a, b, e in notices],
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of ``docs`` (doc_id, text), repeated rows included;
    other columns are ignored. A null or empty text has no words and no labels."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.strip().split(" ")[0] for f in FIELDS.split("array<")[0].split(",")]
        for pdf in batches:
            out = pd.DataFrame([scan_text(t) for t in pdf["text"]], columns=names[1:])
            out.insert(0, "doc_id", pdf["doc_id"].astype("Int64"))
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, FIELDS)


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of the documents table."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
