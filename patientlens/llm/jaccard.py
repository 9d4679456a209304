"""Groups of texts whose sets of word n-grams nearly agree, by an exact grouped prefix join.

Two sets are linked if they share at least ``percent`` % of their union.  So at most a few shingles
of a set may be missing in a linked one, and with all shingles in one order, rarest first, linked
sets share one of their first few: their prefixes.

1. Texts with more shingles of their own than may be missing have no links and are left out.  A
   fixed quarter of all shingles, chosen by hash, is enough to tell most of them.
2. Sets of one size with one prefix are a group, and groups are compared instead of sets.
3. A first pass links sets only to the hub of their group, and groups to one central group for
   each prefix shingle.  That joins large clusters of copies with few comparisons.
4. A second pass compares all groups with a common prefix shingle that aren't connected yet,
   then their members.  No link between different components is lost, and none within one is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientlens.llm.components import connected_components
from patientlens.session import materialize

AT_ONCE = 1 << 17  # shingles hashed, or rows sent, at once
SAMPLED = 4  # one in so many shingles tells texts of their own
PARITIES = 4  # times 64 bits that sum up a set


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``size`` words; fewer words are one run, none give none.

    Words are separated by ASCII white space, and A-Z count as a-z.
    """
    words = b" ".join((text or "").encode().lower().split())  # of bytes: both know ASCII only
    if not words:
        return np.zeros(0, np.int64)
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = np.r_[0, spaces + 1]
    ends = np.r_[spaces, len(words)][min(size, len(starts)) - 1:]
    digest, found = xxhash.xxh3_64_digest, []
    for k in range(0, len(ends), AT_ONCE):
        pairs = zip(starts[k:k + AT_ONCE].tolist(), ends[k:k + AT_ONCE].tolist())
        found.append(np.unique(np.frombuffer(b"".join([digest(words[a:b]) for a, b in pairs]), np.int64)))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key``, a 128-bit digest of the set, of every row."""
    def run(batches):
        for batch in batches:
            sets = [shingle_hashes(t, size) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key"])

    return docs.mapInArrow(run, f"doc_id {_kind(docs)}, n_shingles long, set_key binary")


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _rows(keys: pa.Array, sets: list[np.ndarray], names: list[str]):
    """A row for each key and shingle, in batches of bounded size unless one text alone is larger."""
    sizes, start = np.array([len(s) for s in sets]), 0
    while start < len(sets):
        end = start + max(1, int(np.searchsorted(np.cumsum(sizes[start:]), AT_ONCE, "right")))
        row = np.repeat(np.arange(start, end), sizes[start:end])
        yield pa.RecordBatch.from_arrays([keys.take(pa.array(row)), pa.array(np.concatenate(sets[start:end]))], names)
        start = end


def _sampled_shingles(docs: DataFrame, size: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            sets = [shingle_hashes(t, size) for t in batch.column(1).to_pylist()]
            yield from _rows(batch.column(0), [s[s % SAMPLED == 0] for s in sets], ["doc_id", "shingle"])

    return docs.mapInArrow(run, f"doc_id {_kind(docs)}, shingle long")


def _slack(percent: int) -> Column:
    """How many shingles of a set may be missing in a linked one."""
    return F.expr(f"n_shingles * {100 - percent} div 100")


def _candidates(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """``node``, ``doc_id``, ``set_key``, ``n_shingles``: distinct sets that may have a link, one document each."""
    # A shingle counted once belongs to the one document that it names.
    own = (_sampled_shingles(docs, size).groupBy("shingle").agg(F.count("*").alias("times"), F.min("doc_id").alias("doc_id"))
           .filter("times = 1").groupBy("doc_id").agg(F.count("*").alias("n_own")))
    # Where rows repeat an id, some of its own shingles may be those of the other rows.
    ids = sets.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_id")).join(own, "doc_id", "left")
    distinct = sets.filter("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    return (distinct.join(ids, "doc_id")
            .filter(F.coalesce("n_own", F.lit(0)) - (F.col("n_id") - F.col("n_shingles")) <= _slack(percent))
            .select(F.monotonically_increasing_id().alias("node"), "doc_id", "set_key", "n_shingles"))


def _shared_shingles(docs: DataFrame, candidates: DataFrame, size: int) -> DataFrame:
    """``node``, ``n_shingles`` and ``shared``: shingles that other candidates have too, with their count, rarest first."""
    def run(batches):
        for batch in batches:
            sets = [shingle_hashes(t, size) for t in batch.column(2).to_pylist()]
            # Another row with the same id may hold another text.
            right = [k for k, (s, key) in enumerate(zip(sets, batch.column(1).to_pylist())) if xxhash.xxh3_128_digest(s.tobytes()) == key]
            yield from _rows(batch.column(0).take(pa.array(right, pa.int64())), [sets[k] for k in right], ["node", "shingle"])

    # Texts are always shuffled: a plan that turns to it only beyond some size would surprise there.
    texts = docs.hint("merge").join(candidates, "doc_id").select("node", "set_key", "text")
    rows = materialize(texts.mapInArrow(run, "node long, shingle long"), "shingles")
    often = (rows.groupBy("shingle").agg(F.count("*").alias("times"), F.min("node").alias("low"), F.max("node").alias("high"))
             .filter("low < high").select("shingle", "times"))
    shared = rows.join(often, "shingle").groupBy("node").agg(F.sort_array(F.collect_set(F.struct("times", "shingle"))).alias("shared"))
    return shared.join(candidates, "node").select("node", "n_shingles", "shared", *(_parity(k).alias(f"bits_{k}") for k in range(PARITIES)))


def _parity(part: int) -> Column:
    """64 bits that each tell whether the number of shingles dealt to them is odd."""
    def bit(shingle: Column) -> Column:
        own = F.pmod(F.shiftright(shingle, 6), F.lit(PARITIES)) == part
        return F.when(own, F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(shingle, F.lit(64)).cast("int"))).otherwise(F.lit(0).cast("long"))

    return F.aggregate("shared", F.lit(0).cast("long"), lambda bits, s: bits.bitwiseXOR(bit(s["shingle"])))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of nodes whose sets agree well enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("shared.shingle").alias(f"set_{name}"))

    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", common)
            .filter(F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent).select("a", "b"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all sets which any chain of links connects."""
    # Shingles of one set only come first in the order; they fill part of the prefix and match nothing.
    length = _slack(percent) + 1 - (F.col("n_shingles") - F.size("shared"))
    parities = [f"bits_{k}" for k in range(PARITIES)]
    prefixes = sets.filter(length > 0).select("node", "n_shingles", *parities, F.slice("shared", F.lit(1), length.cast("int")).alias("prefix"))
    members = materialize(prefixes.withColumn("group", F.md5(F.concat_ws(",", "n_shingles", F.col("prefix.shingle").cast("array<string>")))), "groups")

    near = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    groups = members.groupBy("group", "n_shingles").agg(F.min("node").alias("hub"), F.first("prefix").alias("prefix"))
    groups = materialize(groups, "groups")
    own = (_slack(percent) + 1 - F.size("prefix")).alias("own")
    entries = groups.select(F.explode("prefix.shingle").alias("shingle"), own, F.col("n_shingles").alias("n_a"), F.col("hub").alias("a"))
    # A text with few shingles of its own is near most of its copies.
    center = entries.groupBy("shingle").agg(F.min(F.struct("own", "n_a", "a")).alias("first")).select(
        "shingle", F.col("first.a").alias("b"), F.col("first.n_a").alias("n_b"))
    to_hub = members.join(groups.select("group", "hub"), "group").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    first = to_hub.union(entries.join(center, "shingle").filter(near).select("a", "b")).filter("a != b").distinct()
    first = materialize(_linked(first, sets, percent), "links")

    def enough(missing_b: Column, missing_a: Column) -> Column:
        """Whether sets can be linked if at least so many shingles of each are missing in the other."""
        most = F.least(F.col("n_a") - missing_b, F.col("n_b") - missing_a)
        return most * 100 >= (F.col("n_a") + F.col("n_b") - most) * percent

    # Cells are the members of a group that are connected by now.
    roots = connected_components(first).select("node", "root")
    cells = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    cells = materialize(cells.select("group", "root", "node", "n_shingles", "prefix", *parities), "cells")
    every, some = [f"every_{k}" for k in range(PARITIES)], [f"some_{k}" for k in range(PARITIES)]
    entries = cells.groupBy("group", "root", "n_shingles").agg(
        F.first("prefix").alias("prefix"), F.count("*").alias("size"),
        *(F.bit_and(c).alias(e) for c, e in zip(parities, every)), *(F.bit_or(c).alias(e) for c, e in zip(parities, some)))
    entries = entries.select("group", "root", "n_shingles", "size", *every, *some, own, F.posexplode("prefix.shingle").alias("place", "shingle"))
    # Only what lies outside a shingle's main component is compared, with everything that has the shingle.
    main = (entries.groupBy("shingle", "root").agg(F.sum("size").alias("size"))
            .groupBy("shingle").agg(F.max(F.struct("size", "root")).alias("top"), F.count("*").alias("roots"))
            .filter("roots > 1").select("shingle", F.col("top.root").alias("main")))
    # Entries carry plain numbers: with whole prefixes, they would grow with the square of a text's length.
    open_entries = materialize(entries.join(main, "shingle"), "entries")
    a, b = (open_entries.select("shingle", "main", F.col("n_shingles").alias(f"n_{s}"), *(
        F.col(c).alias(f"{c}_{s}") for c in ("group", "root", "own", "place", *every, *some))) for s in "ab")
    # At the first shingle that both prefixes have, all before it are missing in the other set.
    early = enough(F.col("own_a") + F.col("place_a"), F.col("own_b") + F.col("place_b"))

    def few(different: Column) -> Column:
        """Whether sets can be linked if at least so many shared shingles belong to one of them only."""
        return (different + F.col("own_a") + F.col("own_b")) * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)

    # Each odd bit of two sets together stands for at least one shingle that only one of them has.  Of two
    # cells, only bits count that all members of the one have and none of the other.
    opposed = sum(F.bit_count(F.col(f"{e}_{s}").bitwiseAND(F.bitwise_not(f"{o}_{t}"))) for s, t in ("ab", "ba") for e, o in zip(every, some))
    pairs = (a.filter("root_a != main").join(b.drop("main"), "shingle")
             .filter(F.expr("root_a != root_b AND (root_b = main OR root_a < root_b)") & near & early & few(opposed))
             .select(*(f"{c}_{s}" for s in "ab" for c in ("group", "root", "own", "n"))).distinct())
    for s in "ab":
        cell = cells.select(*(F.col(c).alias(f"{c}_{s}") for c in ("group", "root", *parities)), F.col("node").alias(s))
        pairs = pairs.join(cell, [f"group_{s}", f"root_{s}"])
    pairs = pairs.filter(few(sum(F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in parities)))
    second = _linked(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), sets, percent)
    return first.union(materialize(second, "links"))


def similar_texts(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``n_shingles`` counts the distinct runs of ``size`` words of the whole text.  ``component_id`` is the
    smallest id reachable over links, the row's own included.  Texts without words, NULL ones too, link
    with nothing.  Rows that repeat an id count as documents of their own; a row without id links with
    nothing and has no component.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    every, docs = materialize(shingle_sets(docs, size), "sets"), docs.filter("doc_id IS NOT NULL")
    known = every.filter("doc_id IS NOT NULL")
    candidates = materialize(_candidates(docs, known, size, percent), "candidates")
    sets = materialize(_shared_shingles(docs, candidates, size), "sets")
    linked = materialize(connected_components(_links(sets, percent)).join(candidates, "node"), "components")
    roots = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    # Equal sets are linked whether or not their set has another link.
    classes = (known.filter("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
               .join(linked.join(roots, "root").select("set_key", "component_id"), "set_key", "left")
               .select("set_key", F.coalesce("component_id", "first_id").alias("component_id")))
    return every.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNull() | (F.col("n_shingles") == 0), F.col("doc_id"))
        .otherwise(F.col("component_id")).alias("component_id"))
