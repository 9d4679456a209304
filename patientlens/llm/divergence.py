"""How the wording of each source differs from other sources of its language.

Terms are counted by 64-bit digest; their text takes no part in the large shuffles.  A dictionary
keeps the smallest and the largest term of each digest.  Where they differ, several terms share the
digest, and its counts are split by term.  Text returns only for the terms that are reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientlens.session import materialize

SCALE = 10**9  # probabilities are whole billionths
SPREAD = 64  # tasks that share the terms of one language
BROADCAST_ROWS = 100_000  # of digests with several terms
COUNTS_AT_ONCE = 1 << 20  # counts of terms in sources that a task compares at once

# ASCII letters in lower case and all bytes of other characters; everything else separates terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n`` occurrences and ``n_docs`` documents, added up within each batch of rows.

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z as a-z.
    """
    def run(batches):
        for batch in batches:
            counts, within = defaultdict(Counter), defaultdict(Counter)
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                terms = text.encode().translate(LETTERS).split()
                counts[lang, source].update(terms)
                within[lang, source].update(set(terms))
            for (lang, source), terms in counts.items():
                n = len(terms)
                docs_with = within[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                     pa.array(list(terms), pa.binary()).cast(pa.string()), pa.array(list(terms.values()), pa.int64()),
                     pa.array([docs_with[t] for t in terms], pa.int64())], ["lang", "source", "term", "n", "n_docs"])

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, n_docs long")


def probabilities(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (counts + 1) / total), exact for totals up to 9 * 10^13.

    Long division in two steps keeps all products within 64 bits.
    """
    whole, rest = np.divmod(counts + 1, total)
    high, rest = np.divmod(rest * 10**5, total)
    return 1 + whole * SCALE + high * 10**4 + rest * 10**4 // total


def _kept_terms(counts: DataFrame, digest: Callable[[Column], Column], min_docs: int) -> tuple[DataFrame, DataFrame]:
    """Terms in enough documents of their language, with counts by source; and the dictionary of all terms."""
    counts = materialize(counts.withColumn("digest", digest(F.col("term"))), "terms")
    terms = materialize(counts.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high")), "terms")
    shared = terms.filter("low < high").select("digest", F.lit(True).alias("shared"))
    # So few that they fit anywhere, unless there are more terms than 64 bits tell apart.
    shared = shared.hint("broadcast" if shared.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else "merge")
    # ``split`` is empty but for terms that share their digest.
    split = F.when(F.col("shared"), F.col("term")).otherwise("").alias("split")
    by_source = (counts.join(shared, "digest", "left").select("lang", "source", "digest", split, "n", "n_docs")
                 .groupBy("lang", "source", "digest", "split").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")))
    kept = (by_source.groupBy("lang", "digest", "split")
            .agg(F.sum("n_docs").alias("n_docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .filter(F.col("n_docs") >= min_docs).drop("n_docs"))
    return materialize(kept, "terms"), terms


def _pair_sums(rows: DataFrame) -> DataFrame:
    """``lang``, ``place``, ``other`` and ``value``: squared differences of two sources, added up over terms.

    Each row has a term's counts in all sources of its language, in order, and the sources' totals.
    """
    def run(batches):
        for batch in batches:
            langs = batch.column(0).to_pylist()
            order = defaultdict(list)
            for k, lang in enumerate(langs):
                order[lang].append(k)
            for lang, some in order.items():
                total = np.array(batch.column(2)[some[0]].as_py(), np.int64)
                step = max(1, COUNTS_AT_ONCE // len(total))
                for k in range(0, len(some), step):
                    counts = batch.column(1).take(pa.array(some[k:k + step])).flatten().to_numpy().reshape(-1, len(total))
                    p = probabilities(counts, total)
                    for place in range(len(total)):
                        apart = p[:, place:place + 1] - p
                        yield _pairs(lang, place, (apart * apart // p).sum(axis=0))

    def _pairs(lang, place, value):
        n = len(value)
        return pa.RecordBatch.from_arrays([pa.array([lang] * n, pa.string()), pa.array(np.full(n, place, np.int32)),
                                           pa.array(np.arange(n, dtype=np.int32)), pa.array(value)], ["lang", "place", "other", "value"])

    return (rows.mapInArrow(run, "lang string, place int, other int, value long")
            .groupBy("lang", "place", "other").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200,
                      digest: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``, from 1 in each source and part.

    A language keeps the terms found in at least ``min_docs`` of its documents.  A source's probability p
    of a term is 1 + floor(10^9 * (n + 1) / (N + V)) billionths, for n of its N kept terms in all and V
    different ones in the language.  Values are sums of floor((p - q)^2 / q):

    - part ``pair``: against the q of each other source of the language, over all kept terms;
    - part ``term``: for each term that the source has and uses more than its language does (q);
      the ``top`` highest.

    Equal values rank by item.  NULL texts, languages and sources count as empty strings; other columns
    are ignored, and rows without terms only make their source known.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept, terms = _kept_terms(term_counts(docs), digest, min_docs)

    size = F.explode("counts").alias("count")
    used = kept.select("lang", size).groupBy("lang", F.col("count.source").alias("source")).agg(F.sum("count.n").alias("n_terms"))
    different = kept.groupBy("lang").agg(F.count("*").alias("different"))
    groups = (docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(different, "lang", "left")
              .select("lang", "source", F.coalesce("n_terms", F.lit(0)).alias("n_terms"), F.coalesce("different", F.lit(0)).alias("different")))
    groups = materialize(groups, "sources")
    # One row for each language: the result has a row for each two sources, so their list is short.
    langs = groups.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("source", (F.col("n_terms") + F.col("different")).alias("total")))).alias("sources"),
        (F.sum("n_terms") + F.max("different")).alias("lang_total"))
    langs = langs.withColumn("spread", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    rows = kept.withColumn("spread", F.pmod(F.xxhash64("digest", "split"), F.lit(SPREAD)).cast("int")).join(langs, ["lang", "spread"])
    rows = materialize(rows.select("lang", "digest", "split", "counts", "sources", "lang_total"), "terms")

    n_of = F.map_from_entries("counts")
    dense = rows.select("lang", "sources.source", "sources.total", n_of.alias("n_of")).select(
        "lang", F.transform("source", lambda s: F.coalesce(F.try_element_at("n_of", s), F.lit(0))).alias("counts"), "total")
    places = groups.groupBy("lang").agg(F.sort_array(F.collect_list("source")).alias("sources")).select("lang", F.posexplode("sources").alias("place", "source"))
    sums = _pair_sums(dense)
    pairs = (places.join(places.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), "lang").filter("place != other")
             .join(sums, ["lang", "place", "other"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    def share(n: str, total: str) -> Column:
        return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * cast({n} + 1 as decimal(20, 0))) div cast({total} as decimal(20, 0))")

    lang_n = F.aggregate("counts", F.lit(0).cast("long"), lambda total, c: total + c["n"])
    totals = groups.select("lang", "source", (F.col("n_terms") + F.col("different")).alias("total"))
    more = (rows.select("lang", "digest", "split", "lang_total", lang_n.alias("lang_n"), F.map_from_entries("sources").alias("total_of"),
                        F.explode("counts").alias("count"))
            .select("lang", "digest", "split", "count.source", share("lang_n", "lang_total").alias("q"),
                    F.col("total_of")[F.col("count.source")].alias("total"), "count.n")
            .withColumn("p", share("n", "total")).filter("p > q")
            .select("lang", "source", "digest", "split", F.expr("(p - q) * (p - q) div q").alias("value")))
    group = Window.partitionBy("lang", "source")
    # Ties stay until the text is known that decides them.
    more = more.withColumn("rank", F.rank().over(group.orderBy(F.desc("value")))).filter(F.col("rank") <= top)
    named = (more.join(terms, "digest").select(
        "lang", "source", F.lit("term").alias("part"), F.when(F.col("low") < F.col("high"), F.col("split")).otherwise(F.col("low")).alias("item"), "value"))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (pairs.union(named).withColumn("rank", F.row_number().over(ranked))
            .filter((F.col("part") == "pair") | (F.col("rank") <= top)))
