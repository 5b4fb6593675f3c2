"""Prepare the documents table for language-model training, stage by stage.

Poor and toxic texts are removed, one document of each near-duplicate group stays,
sources are mixed to their target weights, and the result is encoded to token ids.
Each stage's result is stored as Parquet and the next one reads it, so a failed
run loses one stage at most and no lineage spans two of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, mixing, quality, simhash, toxicity
from marketlake.session import new_location
from marketlake.sources.tables import read_table, write_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents likely to be graded above the lowest grade."""
    ratings = quality.graded_labels(read_table(spark, sf_dir, "labels"))
    graded = quality.grade_documents(docs, ratings, top=2)
    return graded.where(F.col("quality_grade.tail") >= quality.MIN_TAIL).select(docs.columns)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents scored as not toxic."""
    rows = toxicity.learning_rows(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, rows).where("toxicity < 0.5").select(docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, none to two times."""
    mixed = mixing.mix_sources(docs)
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("mix.repeats")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    return bpe.encode_documents(docs, ranks).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_distinct),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the prepared corpus: doc_id, n_tokens, ids.

    A null text counts as an empty one. Of rows that repeat a doc_id one stays, and rows
    without a doc_id all stay unless their text is poor or toxic. Further columns are
    carried up to the last stage. An empty table gives an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_location(spark, f"corpus/{name}"))
    return docs
