"""Filter chains in all orders against applying them one document at a time."""

import random
import re
from itertools import permutations

from patientlens.llm import filteraudit
from tests.llm.rows import SCHEMA, documents, prose


def failures(rows):
    """For each row: part, names of the failed filters."""
    smallest = {}
    for r in rows:
        smallest[r["text"] or ""] = min(smallest.get(r["text"] or "", r["doc_id"]), r["doc_id"])
    for r in rows:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": smallest[text] < r["doc_id"]}
        yield r["source"] or "", {f for f, failed in fails.items() if failed}, r["doc_id"]


def plain_audit(rows, good, toxic):
    rows, out = list(failures(rows)), []
    for part in {r[0] for r in rows}:
        some, removed_in_all = [r for r in rows if r[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = some
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                removed_in_all[f] += len(gone)
                out.append((part, "".join(order), step, len(left), len(gone), sum(f in r[1] for r in some) - len(gone),
                            sum(r[1] == {f} for r in some), sum(r[2] in good for r in gone), sum(r[2] in toxic for r in gone)))
        out = [(*r, removed_in_all[r[1][r[2] - 1]]) if r[0] == part else r for r in out]
    return sorted(out)


def test_matches_filtering_one_by_one(spark):
    rng = random.Random(4)
    more = [(300 + k, " ".join(f"w{rng.randrange(10 ** (1 + k % 3))}" for _ in range(150 + 10 * k)) + " $ #  X"[:k % 8], "en", f"s{k % 2}") for k in range(20)]
    more += [(400 + k, more[k % 5][1], "en", "s0") for k in range(15)] + [(500, prose(rng, 300).upper(), "en", "s3")]
    docs = documents(spark, more)
    labels = [(k, int(k % 3 == 0), int(k % 7 == 0)) for k in range(0, 420)] + [(1, None, None), (9999, 1, 1)]
    found = filteraudit.filter_interactions(docs.withColumn("part", docs["lang"]), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    good, toxic = {r[0] for r in labels if r[1]}, {r[0] for r in labels if r[2]}
    assert sorted(tuple(r) for r in found.collect()) == plain_audit(docs.collect(), good, toxic)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b")]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 0)], "doc_id long, quality int, toxic int")
    found = filteraudit.filter_interactions(docs, labels).filter("filter_order = 'EABCD' AND step = 1").first()
    assert (found["kept"], found["removed"], found["good_lost"]) == (3, 2, 0)


def test_every_order_is_reached_by_neighbouring_swaps():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for place in filteraudit.plain_changes(n):
            order[place:place + 2] = order[place + 1], order[place]
            seen.add(tuple(order))
        assert seen == set(permutations(range(n)))


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filteraudit.filter_interactions(documents(spark).limit(0), labels).count() == 0
