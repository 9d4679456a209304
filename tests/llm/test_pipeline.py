"""Stages of the corpus pipeline on rows with gaps and repeats."""

import corpus_pipeline
from pyspark.sql import functions as F

from tests.llm.rows import SCHEMA, documents, prose
import random

TEXTS = [prose(random.Random(k), 60) for k in range(3)]


def test_language_keeps_columns_and_needs_no_known_language(spark):
    docs = documents(spark).withColumn("score", F.lit("own")).withColumn("lang_pred", F.lit(7))
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert {(r["score"], r["lang_pred"]) for r in rows} == {("own", 7)} and len(rows) > 60
    assert all(r["lang"] in ("en", "de") for r in rows)
    unknown = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = {r["doc_id"] for r in corpus_pipeline.identify_language(spark, unknown, "").collect()}
    assert kept == {r["doc_id"] for r in docs.collect()} - {200, 201, 202, 203}


def test_near_duplicates_keep_one_row_of_a_group_and_all_without_id(spark):
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (2, TEXTS[0]), (None, TEXTS[0]), (3, TEXTS[1]), (3, TEXTS[2])]
    docs = spark.createDataFrame([(*r, "en", "s1", 0) for r in rows], SCHEMA)
    kept = sorted((r["doc_id"] or 0, r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert kept == sorted([(0, TEXTS[0]), (1, TEXTS[0]), (3, TEXTS[1]), (3, TEXTS[2])])


def test_stages_take_an_empty_corpus(spark):
    docs = documents(spark).limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == SCHEMA.replace(" long", "").replace(" string", "").split(", ")
    assert docs.count() == 0
