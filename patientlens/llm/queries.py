"""The corpus jobs over the tables of one folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientlens.llm import (divergence, filteraudit, jaccard, language, lines, mixing, neighbours, pieces, quality, simhash,
                             surrogates, tokenfiles)
from patientlens.session import masking_secret


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, when sources weigh 5, 2 and 1 in turn.

    ``size`` and ``source_size`` are words of the document and its source, ``target`` is the
    source's share of the mix, and ``taken`` counts words as often as they are repeated.
    """
    plan = mixing.mixing_plan(_documents(spark, folder), (5, 2, 1), 3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth one."""
    return neighbours.nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 100 == 0, k=10)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of each document under a model of those labelled good, and whether to keep it."""
    trusted = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1 AND coalesce(toxic, 0) = 0")
    return quality.classify(_documents(spark, folder), trusted)


def without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with made-up names, addresses, numbers and secrets, and how many were replaced.

    The key is the deployment's masking secret.
    """
    replaced = surrogates.replace_entities(_documents(spark, folder).select("doc_id", "text"), masking_secret(spark).encode()[:64])
    return replaced.select("doc_id", "text", "n_replaced")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, as read back from the written files: place and number of its ids, and their CRC-32."""
    files = tokenfiles.write_token_files(_documents(spark, folder), _tokenizer("word_bpe_49k.json"), end_id=2)
    return tokenfiles.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and its group: linked by 2 or fewer differing bits, 3-word shingles."""
    found = simhash.near_duplicates(_documents(spark, folder), shingle=3, threshold=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped, and the SHA-256 of the text that stays.

    Lines of 20 or more characters found in 3 or more documents stay in the last of them only.
    """
    kept = lines.drop_repeated_lines(_documents(spark, folder), min_chars=20, min_docs=3)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document by a model that learns from four fifths of them.

    ``held_out`` marks the fifth that it doesn't learn from: the CRC-32 of the id, modulo 5, is 0.
    """
    docs = _documents(spark, folder).withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = language.train(docs.filter("NOT held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Number and SHA-256 of each document's piece ids, and SHA-256 of the text decoded from them."""
    model = _tokenizer("piece_bpe_32k.model")
    ids = pieces.encode_pieces(_documents(spark, folder).select("doc_id", "text"), model)
    return pieces.decode_pieces(ids.drop("text"), model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_text_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by links: at least 90 % of the 3-word shingles of two texts are common to both."""
    return jaccard.similar_texts(_documents(spark, folder), size=3, percent=90)


def source_wording(spark: SparkSession, folder: str) -> DataFrame:
    """How the wording of each source differs from the other sources of its language, and its 200 most typical terms."""
    return divergence.source_divergence(_documents(spark, folder), min_docs=3, top=200)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes from each source, in all 120 orders of the filters."""
    return filteraudit.filter_interactions(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
