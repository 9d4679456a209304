"""Mixing sources to target weights.

Words are summed per source, targets follow from the weights, and each source gets a repetition
rate: target over size.  A document is taken ``floor(rate)`` times, plus once more with a
probability equal to the rate's fraction, drawn from a hash of its id.  Reruns therefore agree, and
no document is taken more than ``max_repeats`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patientlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   max_repeats: int = 3) -> DataFrame:
    """One row per source: ``source``, ``source_size`` and ``target`` in words.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, NULL last, get the weights
    in turn.  All targets together equal all sizes; a target stops at ``max_repeats`` times its
    source's size and the excess goes to the others by weight.  With sources ordered by
    size over weight, those that stop form a prefix, so running sums give the common level at once.
    The windows run over one row per source, never over documents.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_ratio = Window.orderBy("_ratio", F.asc_nulls_last("source"))
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("_weight", F.element_at(turn, (F.row_number().over(by_name) - 1)
                                                  % len(weights) + 1))
              .withColumn("_stop", max_repeats * F.col("source_size").cast("double"))
              .withColumn("_ratio", F.col("_stop") / F.col("_weight")))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_stop").over(before), F.lit(0.0))
    shares = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = totals.withColumn("_level", left / shares)
    # Past the first source that its level doesn't lift above its stop, levels only sink.
    level = F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything)
    return levels.withColumn("_common", level).select(
        "source", "source_size",
        F.least("_stop", F.coalesce(F.col("_common") * F.col("_weight"), F.col("_stop"))).alias("target"))


def mixing_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words; 0 for a NULL or
    empty text), ``source_size``, ``target`` and ``copies``.  Rows with equal ids draw alike.  The
    texts are read once: sizes go to the shared folder, and all later steps read those.
    """
    sizes = materialize(docs.select(
        "doc_id", "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = materialize(source_targets(sizes, weights, max_repeats).coalesce(1), "targets")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(1 << 53))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    named = targets.withColumnRenamed("source", "_source")
    return (sizes.join(named, sizes["source"].eqNullSafe(named["_source"]), "left").drop("_source")
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int")))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                  seed: int = 7) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, columns unchanged.

    ``doc_id`` must identify a document; rows whose id is NULL are left out.
    """
    plan = mixing_plan(docs, weights, max_repeats, seed)
    takes = plan.filter("copies > 0").dropDuplicates(["doc_id"]).select("doc_id", "copies")
    rows = docs.select(F.struct("*").alias("row"))  # whatever the columns are called
    return (rows.join(takes, F.col("row.doc_id") == F.col("doc_id"))
            .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
