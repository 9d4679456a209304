"""Fingerprints of edited texts."""

import random

from patientlens.llm import edits
from tests.llm.rows import documents, prose


def edited(rng, text, times):
    for _ in range(times):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", "yz"]) + text[at + rng.randrange(2):]
    return text


def test_fewer_edits_give_closer_fingerprints():
    rng = random.Random(1)
    near, far, other = [], [], []
    for _ in range(40):
        text = prose(rng, 300)
        print_ = edits.fingerprint(text)
        near.append(edits._likeness(print_, edits.fingerprint(edited(rng, text, 3))))
        far.append(edits._likeness(print_, edits.fingerprint(edited(rng, text, 60))))
        other.append(edits._likeness(print_, edits.fingerprint(prose(rng, 300))))
    mean = lambda x: sum(x) / len(x)
    assert mean(near) > 0.85 > mean(far) + 0.05 > mean(other) + 0.2


def test_walks_meet_again_after_an_inserted_passage():
    rng, met = random.Random(3), 0
    for _ in range(40):
        text = prose(rng, 5000)
        longer = text[:200] + prose(rng, 60)[:130] + text[200:]
        met += edits.fingerprint(text)[-20:] == edits.fingerprint(longer)[-20:]
    assert met >= 8


def test_every_part_of_a_text_counts_alike():
    rng, half, end = random.Random(4), [], []
    for _ in range(40):
        text, other = prose(rng, 2000)[:8000], prose(rng, 2000)[:8000]
        print_ = edits.fingerprint(text)
        half.append(edits._likeness(print_, edits.fingerprint(text[:4000] + other[4000:])))
        end.append(edits._likeness(print_, edits.fingerprint(text[:-800] + other[-800:])))
    mean = lambda x: sum(x) / len(x)
    assert 0.5 < mean(half) < 0.65 and 0.88 < mean(end) < 0.95


def test_texts_on_both_sides_of_a_change_of_rate_are_alike():
    rng = random.Random(5)
    for size in (32, 128, 512, 2048, 8192, 32768):
        text = prose(rng, size)[:size]
        shorter, longer = edits.fingerprint(text[:-1]), edits.fingerprint(text)
        assert shorter[0] != longer[0] and edits._likeness(shorter, longer) > 0.9


def test_similar_texts_are_found(spark):
    rng = random.Random(2)
    texts = [prose(rng, 200) for _ in range(40)]
    stored = spark.createDataFrame([(edits.fingerprint(t),) for t in texts] * 3, "p string")
    asked = spark.createDataFrame([(edits.fingerprint(edited(rng, t, 2)),) for t in texts[:20]] + [(None,), ("",)], "p string")
    pairs = {(r["query"], r["found"]): r["likeness"] for r in edits.similar(asked, stored).collect()}
    expected = {(a["p"], b["p"]) for a in asked.collect() for b in stored.collect() if a["p"] and edits._likeness(a["p"], b["p"]) >= 0.8}
    assert set(pairs) <= expected and len(pairs) >= 0.95 * len(expected) >= 15


def test_pairs_that_differ_at_the_start_are_found(spark):
    """Made-up fingerprints of 255 samples, of which the first 51 differ."""
    rng, asked, stored = random.Random(6), [], []
    for _ in range(200):
        digits = [rng.randrange(16) for _ in range(255)]
        other = [(d + 1) % 16 if k < 51 else d for k, d in enumerate(digits)]
        asked.append(("4" + "".join(f"{d:x}" for d in digits),))
        stored.append(("4" + "".join(f"{d:x}" for d in other),))
    found = edits.similar(spark.createDataFrame(asked, "p string"), spark.createDataFrame(stored, "p string"))
    pairs = {(r["query"], r["found"]) for r in found.collect()}
    assert pairs <= {(a, b) for (a,), (b,) in zip(asked, stored)} and len(pairs) >= 190


def test_equal_texts_and_odd_texts(spark):
    rows = edits.fingerprints(documents(spark)).collect()
    prints = {}
    for r in rows:
        assert prints.setdefault(r["text"] or "", r["fingerprint"]) == r["fingerprint"]
    assert edits.fingerprint("") == "" and len(edits.fingerprint("a")) >= 1
    assert edits.fingerprints(documents(spark).limit(0)).count() == 0
