"""Shares of sources against a plain version that reshares step by step."""

import re
from collections import defaultdict

import pytest

from patientlens.llm import mixing
from tests.llm.rows import documents


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, stop those above their most, reshare the rest until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(names)}
    stopped, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in stopped)
        shares = sum(weight[s] for s in names if s not in stopped)
        target = {s: most * sizes[s] if s in stopped else rest * weight[s] / shares for s in names}
        above = {s for s in names if s not in stopped and target[s] > most * sizes[s]}
        if not above:
            return target
        stopped |= above


def test_plan_matches_the_plain_targets(spark):
    docs = documents(spark)
    texts = docs.collect()
    count = {r["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) for r in texts}
    sizes = defaultdict(int)
    for r in texts:
        sizes[r["source"]] += count[r["doc_id"]]
    target = plain_targets(sizes)
    found = mixing.mixing_plan(docs.withColumn("size", docs["lang"])).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r["size"], r["source_size"]) == (count[r["doc_id"]], sizes[r["source"]])
        assert r["target"] == pytest.approx(target[r["source"]])
        rate = r["target"] / r["source_size"] if r["source_size"] else 0
        assert int(rate) <= r["copies"] <= min(3, int(rate) + 1)


@pytest.mark.parametrize("sizes", [[1, 0, 7, 900, 3], [0, 0], [5], [10, 10, 10, 10], [1000, 1, 1, 1, 1, 1, 1]])
def test_targets_add_up(spark, sizes):
    rows = spark.createDataFrame([(f"s{k}", s) for k, s in enumerate(sizes)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets({f"s{k}": s for k, s in enumerate(sizes)}))
    assert sum(found.values()) == pytest.approx(sum(sizes))


def test_many_documents_reach_the_target(spark):
    docs = spark.range(20000).selectExpr("id AS doc_id", "concat('s', id % 5) AS source", "'one two three' AS text", "1 AS _copies")
    plan = {r["source"]: r for r in mixing.mixing_plan(docs).groupBy("source").agg({"target": "max", "copies": "sum"}).collect()}
    for r in plan.values():
        assert r["sum(copies)"] * 3 == pytest.approx(r["max(target)"], rel=0.05)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["sum(copies)"] for r in plan.values())


def test_no_documents(spark):
    assert mixing.mix_documents(documents(spark).limit(0)).count() == 0
