"""Repeated lines against a plain version that holds all documents."""

import re
from collections import defaultdict

import numpy as np
import pytest

from patientlens.llm import lines
from tests.llm.rows import documents


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def plain(texts):
    found = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            found[key(line)].add(doc_id)
    gone = {k: max(ids) for k, ids in found.items() if len(k) >= 20 and len(ids) >= 3}
    return {d: [x for x in t.split("\n") if gone.get(key(x), d) == d] for d, t in texts.items()}


@pytest.mark.parametrize("partitions", ["1", "8", "60"])
def test_lines_match_the_plain_version(spark, partitions):
    """With many ranges, one much-repeated line spans several of them."""
    docs = documents(spark, [(900 + k, "Everybody has this very line.\nown %d" % k, "en", "s1") for k in range(200)])
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    expected = plain({d: t or "" for d, t in texts.items()})
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = lines.drop_repeated_lines(docs.withColumn("n_lines", docs["source"])).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(found) == len(texts)
    for row in found:
        kept, text = expected[row["doc_id"]], texts[row["doc_id"]]
        assert row["text"] == (None if text is None else "\n".join(kept))
        assert row["n_lines"] == (text or "").count("\n") + 1
        assert row["n_dropped"] == row["n_lines"] - len(kept)


def test_rows_split_anywhere_give_the_same_decisions():
    """Decisions only need the rows next to a range, wherever its ends fall."""
    rng = np.random.default_rng(1)
    rows = np.column_stack([rng.integers(0, 6, 80), np.zeros(80, int), -rng.integers(0, 5, 80)])
    rows = rows[np.lexsort(rows.T[::-1])]
    none = rows[:0]
    whole = lines.repeated(rows, none, none, 3)
    expected = [len({r[2] for r in rows if r[0] == h}) >= 3 and d != min(r[2] for r in rows if r[0] == h) for h, _, d in rows]
    assert whole.tolist() == expected
    distinct = lambda r: r[lines._distinct(r)]
    for cut in range(1, 80):
        parts = [lines.repeated(rows[:cut], none, distinct(rows[cut:])[:3], 3), lines.repeated(rows[cut:], distinct(rows[:cut])[-3:], none, 3)]
        assert np.concatenate(parts).tolist() == expected


def test_no_documents(spark):
    assert lines.drop_repeated_lines(documents(spark).limit(0)).count() == 0
