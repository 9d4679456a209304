"""What each filter of a cleaning chain removes, in every order that the filters can have.

The texts are read once, to find which filters each document fails.  Documents of a part that fail
the same filters are then only counted.  A part's counts form a decision diagram with a level for
each filter: a node leads to the documents that pass the filter and to those that fail it.  Swapping
two neighbouring levels gives the diagram of another order, and one swap at a time reaches them all.
The path on which every filter passes gives what is kept and removed at each step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientlens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
LAST_ID = (1 << 63) - 1
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails: A too few words, B too repetitive, C too many capitals, D odd symbols."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    distinct = F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {"A": F.size(words) < 200, "B": distinct * 100 < F.size(words) * 50,
            "C": capitals.cast("long") * 100 > F.length(text).cast("long") * 2, "D": text.rlike(r"[#$%&*|]")}


def failure_counts(docs: DataFrame, labels: DataFrame, fails: dict[str, Column]) -> DataFrame:
    """``part``, ``mask``, ``n``, ``good`` and ``toxic``: documents by the filters that they fail.

    Bit k of ``mask`` stands for the k-th filter, and the bit after them for a text that a document
    with a smaller id has too.  Only digests of texts are shuffled, and no text's copies meet in one task:
    all documents are counted as copies first, then the first of each text is moved to the originals.
    """
    mask = sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails.values())), F.lit(0))
    marked = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    marked = marked.select("doc_id", "part", mask.alias("mask"), F.sha2("text", 256).alias("digest"))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    kind = ["part", "mask", "good", "toxic"]
    marked = marked.join(known, "doc_id", "left").select(
        F.coalesce("doc_id", F.lit(LAST_ID)).alias("doc_id"), "digest", "part", "mask", *(F.coalesce(c, F.lit(0)).alias(c) for c in kind[2:]))
    rows = materialize(marked.groupBy("digest", "doc_id", *kind).agg(F.count("*").alias("n")), "failures")  # rows may repeat
    first = (rows.groupBy("digest", "doc_id").agg(F.collect_list(F.struct(*kind, "n")).alias("rows"))
             .groupBy("digest").agg(F.min_by("rows", "doc_id").alias("rows")).select(F.inline("rows")))
    copy = F.col("mask") + (1 << len(fails))
    moved = rows.select("part", copy.alias("mask"), "good", "toxic", "n").union(
        first.select("part", copy.alias("mask"), "good", "toxic", -F.col("n"))).union(first.select(*kind, "n"))
    return (moved.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                              F.sum(F.col("n") * F.col("toxic")).alias("toxic")).filter("n > 0"))


class Diagram:
    """Documents of one part by the filters that they fail: a level for each filter of ``order``.

    A node is a pair (passing, failing) of nodes one level below; below the last level stand counts.
    Equal nodes are one object, so each is weighed and swapped once.
    """

    def __init__(self, n_filters: int, counts: dict[int, tuple[int, ...]]):
        self.order = list(range(n_filters))
        self.zero = (0,) * len(next(iter(counts.values())))
        self.weight = cache(lambda node, depth: node if not depth else tuple(
            a + b for a, b in zip(self.weight(node[0], depth - 1), self.weight(node[1], depth - 1))))

        def build(level: int, mask: int):
            if level == n_filters:
                return counts.get(mask, self.zero)
            return build(level + 1, mask), build(level + 1, mask | 1 << level)

        self.root = build(0, 0)

    def swap(self, level: int) -> None:
        """Exchange the filters at ``level`` and the next one."""
        @cache
        def change(node, depth: int):
            if depth:
                return change(node[0], depth - 1), change(node[1], depth - 1)
            (pp, pf), (fp, ff) = node
            return (pp, fp), (pf, ff)

        self.root = change(self.root, level)
        self.order[level:level + 2] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Along the path on which all pass: each filter, what it leaves and what it removes."""
        node = self.root
        for depth in range(len(self.order) - 1, -1, -1):
            yield self.order[len(self.order) - 1 - depth], self.weight(node[0], depth), self.weight(node[1], depth)
            node = node[0]


def plain_changes(n: int) -> Iterator[int]:
    """Places to swap with the next one, one after the other, to pass through all orders of ``n`` items."""
    if n < 2:
        return
    down, up = range(n - 2, -1, -1), range(n - 1)
    below = plain_changes(n - 1)
    for turn in range(factorial(n - 1)):
        yield from up if turn % 2 else down
        if (place := next(below, None)) is not None:
            yield place if turn % 2 else place + 1


def all_orders(names: str, counts: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """``filter_order``, ``step`` and the counts of ``COUNTS``, for every order and step."""
    diagram, found = Diagram(len(names), counts), {}
    total, alone, removed_in_all = {}, {}, dict.fromkeys(range(len(names)), 0)
    changes = plain_changes(len(names))
    while True:
        steps = list(diagram.steps())
        found["".join(names[f] for f in diagram.order)] = steps
        for f, _, removed in steps:
            removed_in_all[f] += removed[0]
        total[steps[0][0]] = steps[0][2][0]  # the first filter meets all that fail it
        alone[steps[-1][0]] = steps[-1][2][0]  # the last meets those that fail no other
        if (level := next(changes, None)) is None:
            break
        diagram.swap(level)
    return [(order, k, kept[0], removed[0], total[f] - removed[0], alone[f], removed[1], removed[2], removed_in_all[f])
            for order, steps in sorted(found.items()) for k, (f, kept, removed) in enumerate(steps, 1)]


def filter_interactions(docs: DataFrame, labels: DataFrame, fails: dict[str, Column] | None = None, copies: str = "E") -> DataFrame:
    """For each part, order of the filters and step: documents kept, removed, and why.

    Filters are those of :func:`text_filters`, or ``fails`` over the column ``text``, and ``copies``,
    which a text fails that a smaller ``doc_id`` has too.  A part is a ``source``; NULL counts as an
    empty string, as does a NULL text.  ``removed`` counts documents that the step's filter removes,
    ``redundant`` those that fail it but are gone already, ``unique_fails`` those that fail nothing
    else, ``good_lost`` and ``toxic_lost`` the removed ones with that label, and ``shapley`` what the filter
    removes in all orders together.  Rows without id come last and are labelled neither.
    """
    fails = fails or text_filters(F.col("text"))
    names = "".join(fails) + copies

    def audit(table: pa.Table) -> pa.Table:
        columns = table.to_pydict()
        counts = dict(zip(columns["mask"], zip(columns["n"], columns["good"], columns["toxic"])))
        rows = list(zip(*all_orders(names, counts)))
        return pa.table([pa.array([columns["part"][0]] * len(rows[0]), pa.string()), pa.array(rows[0], pa.string()), pa.array(rows[1], pa.int32()),
                         *(pa.array(r, pa.int64()) for r in rows[2:])], ["part", "filter_order", "step", *COUNTS])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return failure_counts(docs, labels, fails).groupBy("part").applyInArrow(audit, schema)
