"""Nearest vectors against comparing all."""

import numpy as np
from pyspark.sql import functions as F

from patientlens.llm import neighbours


def vectors(spark, extra=()):
    """Ten clusters, and some background."""
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(10, 16))
    rows = [(k, (centres[k % 10] + rng.normal(size=16) * (0.3 if k % 5 else 1)).astype(np.float32).tolist()) for k in range(1500)]
    return spark.createDataFrame([*rows, *extra], "vec_id long, embedding array<float>")


def plain(rows, k=10):
    rows = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v) and len(v) == 16]
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for q in ids[ids % 50 == 0].tolist():
        score = np.sqrt(((data - data[ids == q]) ** 2).sum(axis=1))
        out[q] = [(int(ids[j]), score[j]) for j in np.lexsort((ids, score)) if ids[j] != q][:k]
    return out


def test_recall_and_scores(spark):
    df = vectors(spark)
    expected = plain([tuple(r) for r in df.collect()])
    found = neighbours.nearest(df, F.col("vec_id") % 50 == 0).collect()
    assert len(found) == 10 * len(expected)
    exact = {(q, i): s for q, best in plain([tuple(r) for r in df.collect()], 1500).items() for i, s in best}
    assert all(abs(exact[r["query_id"], r["vec_id"]] - r["score"]) < 1e-12 for r in found)
    hits = sum((r["vec_id"] in {i for i, _ in expected[r["query_id"]]}) for r in found)
    assert hits / len(found) >= 0.9


def test_everything_visited_is_exact_with_copies_and_odd_vectors(spark):
    """One vector makes up a third of the rows; odd ones take no part."""
    same = [0.5] * 16
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [None] + same[1:]), (9200, [1.0] * 8)]
    df = vectors(spark, [*[(5000 + k, same) for k in range(700)], *odd])
    expected = plain([tuple(r) for r in df.collect()])
    found = {}
    for r in sorted(neighbours.nearest(df, F.col("vec_id") % 50 == 0, share=1.0).collect()):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == expected


def test_a_low_share_still_gives_all_neighbours(spark):
    found = neighbours.nearest(vectors(spark).filter("vec_id < 60"), F.col("vec_id") == 0, share=0.01).collect()
    assert sorted(r["rank"] for r in found) == list(range(1, 11))


def test_few_or_no_vectors(spark):
    df = vectors(spark).filter("vec_id < 4")
    found = neighbours.nearest(df, F.col("vec_id") == 0, share=1.0).collect()
    assert [r["rank"] for r in sorted(found)] == [1, 2, 3]
    assert neighbours.nearest(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_queries_of_another_length_take_no_part(spark):
    df = vectors(spark, [(7000, [1.0] * 8), (7001, [1.0] * 20)]).filter("vec_id < 60 OR vec_id >= 7000")
    assert neighbours.nearest(df, F.col("vec_id") >= 7000).count() == 0
    found = neighbours.nearest(df, F.col("vec_id").isin(3, 7000, 7001)).collect()
    assert {r["query_id"] for r in found} == {3} and len(found) == 10
