"""Fingerprints and groups against a plain version that compares all pairs."""

import random
import re

import numpy as np
import xxhash

from patientlens.llm import simhash
from tests.llm.rows import documents


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, threshold=2):
    """Smallest id reachable, by visiting all pairs."""
    root = {}
    for start in sorted(prints):
        todo = [start] if start not in root else []
        while todo:
            root[at] = start if (at := todo.pop()) not in root else root[at]
            todo += [b for b in prints if b not in root and (prints[at] ^ prints[b]).bit_count() <= threshold]
    return root


def test_groups_match_comparing_all_pairs(spark):
    docs = documents(spark)
    expected = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    found = simhash.near_duplicates(docs.withColumn("fingerprint", docs["source"])).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == expected
    assert {r["doc_id"]: r["component_id"] for r in found} == groups(expected)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(groups(expected).values())


def test_every_near_pair_is_found_once(spark):
    rng = random.Random(2)
    prints = set()
    for _ in range(150):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(5))}) for _ in range(4)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    found = [tuple(r) for r in simhash.near_pairs(spark.createDataFrame([(p,) for p in signed], "f long")).collect()]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2}
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 100


def test_no_documents(spark):
    assert simhash.near_duplicates(documents(spark).limit(0)).count() == 0
