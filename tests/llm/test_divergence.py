"""Wording of sources against a plain version in exact arithmetic."""

import re
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from patientlens.llm import divergence
from tests.llm.rows import documents


def plain_divergence(rows, min_docs, top):
    counts, docs_with = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), r["text"] or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[r["lang"] or "", r["source"] or ""].update(terms)
        docs_with[r["lang"] or ""].update(set(terms))
    out = []
    for lang, with_term in docs_with.items():
        kept = [t for t, n in with_term.items() if n >= min_docs]
        sources = {s: c for (at, s), c in counts.items() if at == lang}
        everything = sum(sources.values(), Counter())

        def shares(c):
            total = sum(c[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (c[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(everything)
        for s, c in sources.items():
            pairs = [("pair", o, sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept)) for o in sources if o != s]
            terms = [("term", t, (p[s][t] - q[t]) ** 2 // q[t]) for t in kept if c[t] and p[s][t] > q[t]]
            for part, some in groupby(pairs + terms, lambda r: r[0]):
                some = sorted(some, key=lambda r: (-r[2], r[1].encode()))
                out += [(lang, s, *r, k) for k, r in enumerate(some, 1) if part == "pair" or k <= top]
    return sorted(out)


# A digest with few values makes many terms share one.
@pytest.mark.parametrize("digest", [F.xxhash64, lambda term: F.xxhash64(term) % 40])
def test_matches_plain_version(spark, digest):
    docs = documents(spark, [(900, "12 34", "it", "s1"), (901, None, "it", "s2"), (902, "Ça VA ça va 9va", "fr", "s1")])
    found = divergence.source_divergence(docs.withColumn("n", docs["source"]), min_docs=3, top=12, digest=digest)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    expected = plain_divergence(docs.collect(), 3, 12)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 100


def test_probabilities_are_exact_for_large_counts():
    counts, total = [0, 1, 8 * 10**13, 12345678901234], 9 * 10**13 - 7
    found = divergence.probabilities(np.array(counts), np.full(4, total))
    assert found.tolist() == [1 + 10**9 * (n + 1) // total for n in counts]


def test_no_documents(spark):
    assert divergence.source_divergence(documents(spark).limit(0)).count() == 0
