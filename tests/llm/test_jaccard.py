"""Groups of similar texts against a plain version that compares all pairs."""

import random
import re

import pytest

from patientlens.llm import jaccard
from tests.llm.rows import SCHEMA, documents, prose


def plain_set(text, size):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(rows, size, percent):
    sets = [plain_set(r["text"], size) for r in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and len(sets[a] & sets[b]) * 100 >= len(sets[a] | sets[b]) * percent:
                root[find(a)] = find(b)
    least = {}
    for k, r in enumerate(rows):
        least[find(k)] = min(least.get(find(k), r["doc_id"]), r["doc_id"])
    return sorted((r["doc_id"], len(sets[k]), least[find(k)]) for k, r in enumerate(rows))


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(["new", "rain", "the", f"w{rng.randrange(999)}"])
    return " ".join(words)


def near_copies():
    """Chains and clusters of edited copies on both sides of the limit, and a passage that many texts share."""
    rng, rows = random.Random(11), []
    passage = prose(rng, 25)
    for base in range(12):
        text = prose(rng, rng.choice([9, 90, 200, 400]))
        for copy in range(12):
            text = edited(rng, text, rng.randrange(3)) if base % 2 else text
            rows.append((1000 + 20 * base + copy, edited(rng, text, rng.randrange(4)), "en", "s1"))
    return rows + [(2000 + k, f"{passage} {prose(rng, 30 + k)} {passage}", "en", "s2") for k in range(25)]


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_groups_match_comparing_all_pairs(spark, size, percent):
    docs = documents(spark, near_copies())
    expected = plain_groups(docs.collect(), size, percent)
    found = sorted(tuple(r) for r in jaccard.similar_texts(docs.withColumn("node", docs["source"]), size, percent).collect())
    assert found == expected
    assert 20 < len({r[2] for r in expected}) < len(expected) - 40


def test_rows_without_or_with_repeated_ids(spark):
    rng = random.Random(3)
    text, other = prose(rng, 60), prose(rng, 80)
    rows = [(5, text), (5, text), (5, other), (9, text + " end"), (7, other), (None, text), (None, other), (3, None), (2, " ")]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    found = sorted((r["doc_id"] or 0, r["component_id"] or 0) for r in jaccard.similar_texts(docs, 3, 90).collect())
    assert found == [(0, 0), (0, 0), (2, 2), (3, 3), (5, 5), (5, 5), (5, 5), (7, 5), (9, 5)]


def test_no_documents(spark):
    assert jaccard.similar_texts(documents(spark).limit(0)).count() == 0
