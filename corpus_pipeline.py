"""Prepares a corpus for training: language, repeated lines, near-duplicates, mixing, encoding.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), keeps the columns of
``documents`` and works on all that the step before it kept; the last adds the piece ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientlens.llm import language, lines, mixing, pieces, simhash
from patientlens.session import materialize

LEAST_SCORE = 0.5  # below it no language is clear


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a clear language, and name it where ``lang`` is missing.

    If no document names a language, there is nothing to learn from: all texts with letters stay.
    """
    if docs.filter("lang IS NOT NULL").isEmpty():
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    # Columns of the corpus may be called like those of the prediction.
    rows = docs.select(F.struct("*").alias("row"), "text")
    known = language.identify(rows, language.train(docs))
    clear = known.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_SCORE))
    return clear.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep lines that many documents share in one of them only."""
    return (lines.drop_repeated_lines(docs, min_chars=20, min_docs=3)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, threshold=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixing.mix_documents(docs, weights=(5, 2, 1), max_repeats=3)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's piece ids."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("language", identify_language),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
