"""Grade documents with an ordinal cumulative-link regression over hashed text.

The chance that a document's grade reaches ``j`` is ``sigmoid(w.x - t[j])``: all
grades share the weights ``w`` of the hashed text, and the thresholds ``t`` are
ordered. The result gives the expected grade and the tail probability by which
documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.tables import read_table

HASHED = 1024
# Rows fitted at most; the model has about a thousand weights.
FIT_ROWS = 4000
MIN_TAIL = 0.5
BLOCK = 1 << 20

# Characters by shape: letters, capitals and digits count as one each, so the
# hashed triples describe how a text is written in any language.
_SHAPE = np.arange(256, dtype=np.int64)
_SHAPE[ord("a") : ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


def text_features(text: str | None) -> np.ndarray:
    """Root shares of hashed character-shape triples, the share of distinct words
    and the log length. Null and empty texts give zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(HASHED)
    for start in range(0, len(data), BLOCK):
        s = _SHAPE[data[start : start + BLOCK + 2]]
        if len(s) > 2:
            counts += np.bincount((s[:-2] * 961 + s[1:-1] * 31 + s[2:]) * 2654435761 % (1 << 32) >> 22, minlength=HASHED)
    words = (text or "").split()
    extra = [len(set(words[i : i + 200])) / len(words[i : i + 200]) for i in range(0, len(words), 200)]
    return np.append(np.sqrt(counts / max(1.0, counts.sum())), [np.mean(extra) if extra else 0.0, np.log1p(len(words)) / 10])


def fit_ordinal(x: np.ndarray, grades: np.ndarray, top: int, steps: int = 400, decay: float = 1e-4):
    """Weights and ordered thresholds for grades 0 to ``top``, by gradient descent
    on the likelihood with Adam's step sizes."""
    reach = np.array([(grades >= j).sum() for j in range(1, top + 1)])
    theta = np.concatenate([np.zeros(x.shape[1]), np.log((len(grades) - reach + 1) / (reach + 1))])
    if not len(grades):
        return theta[:-top], theta[-top:]
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        tails = 1 / (1 + np.exp(theta[None, -top:] - (x @ theta[:-top])[:, None]))
        u = np.hstack([np.ones((len(x), 1)), tails, np.zeros((len(x), 1))])
        here, above = u[rows, grades], u[rows, grades + 1]
        share = np.maximum(here - above, 1e-9)
        slopes = np.zeros((len(x), top + 2))
        slopes[rows, grades] += here * (1 - here) / share
        slopes[rows, grades + 1] -= above * (1 - above) / share
        gradient = np.concatenate([x.T @ (here + above - 1), slopes[:, 1:-1].sum(axis=0)]) / len(x)
        gradient[:-top] += decay * theta[:-top]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        theta[-top:] = np.maximum.accumulate(theta[-top:])
    return theta[:-top], theta[-top:]


def grade_documents(docs: DataFrame, ratings: DataFrame, top: int, fit_rows: int = FIT_ROWS) -> DataFrame:
    """Add to every row of ``docs`` (doc_id, text) a struct ``quality_grade`` of
    expected_grade (0 to ``top``) and tail (the chance of grade 1 or more).

    ``ratings`` holds (doc_id, grade); rows with nulls are ignored, and at most
    ``fit_rows`` of them, picked by hash, are fitted. Without ratings every tail
    is one half. Null and empty texts are graded like any other.
    """
    picked = (
        ratings.dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    )

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame(
                {"grade": pdf["grade"], "x": [text_features(t).astype(np.float32).tobytes() for t in pdf["text"]]}
            )

    rated = docs.select("doc_id", "text").join(F.broadcast(picked.select("doc_id", "grade")), "doc_id")
    rows = rated.mapInPandas(describe, "grade int, x binary").orderBy(F.xxhash64("x"), "grade").limit(fit_rows).collect()
    x = np.array([np.frombuffer(r.x, dtype=np.float32) for r in rows], dtype=float).reshape(-1, HASHED + 2)
    weights, thresholds = fit_ordinal(x, np.array([r.grade for r in rows], dtype=int), top)

    @F.pandas_udf("expected_grade double, tail double")
    def grade(texts: pd.Series) -> pd.DataFrame:
        score = np.array([text_features(t) @ weights for t in texts])
        tails = 1 / (1 + np.exp(thresholds[None, :] - score[:, None]))
        return pd.DataFrame({"expected_grade": tails.sum(axis=1), "tail": tails[:, 0]})

    return docs.withColumn("quality_grade", grade("text"))


def graded_labels(labels: DataFrame) -> DataFrame:
    """Ratings from 0/1 labels: 0 for poor text, 1 for good but toxic, 2 for good."""
    return labels.select(
        "doc_id", F.when(F.col("quality") == 0, 0).otherwise(F.col("quality") + 1 - F.coalesce("toxic", F.lit(0))).alias("grade")
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is selected."""
    graded = grade_documents(
        read_table(spark, base_dir, "documents"), graded_labels(read_table(spark, base_dir, "labels")), top=2
    )
    return graded.select(
        "doc_id", "quality_grade.expected_grade", "quality_grade.tail", (F.col("quality_grade.tail") >= MIN_TAIL).alias("selected")
    )
