"""The model against a plain one that holds all counts, and texts of different quality."""

import math
import random
from collections import Counter, defaultdict

import pytest

from patientlens.llm import quality
from tests.llm.rows import documents, prose


def plain_model(texts):
    """Probability of an n-gram by interpolated modified Kneser-Ney, from dictionaries."""
    counts = {quality.ORDER: Counter(g for t in texts for g in grams(t))}
    for order in range(quality.ORDER - 1, 0, -1):
        counts[order] = Counter(g[1:] for g in counts[order + 1])
    cuts, by_history = {}, defaultdict(list)
    for order, seen in counts.items():
        n = Counter(seen.values())
        y = n[1] / (n[1] + 2 * n[2])
        raw = [k - (k + 1) * y * n[k + 1] / n[k] if n[k] else k / 2 for k in (1, 2, 3)]
        cuts[order] = [c if 0 < c <= k else k / 2 for k, c in enumerate(raw, 1)]
        for g, c in seen.items():
            by_history[g[:-1], order].append(c)

    def chance(g):
        if not g:
            return 1 / 256
        seen, cut = by_history.get((g[:-1], len(g))), cuts[len(g)]
        if not seen:
            return chance(g[1:])
        c = counts[len(g)][g]
        rest = sum(cut[min(x, 3) - 1] for x in seen) / sum(seen)
        return (max(c - cut[min(c, 3) - 1], 0) if c else 0) / sum(seen) + rest * chance(g[1:])

    return chance


def grams(text):
    data = quality.START + text.encode()
    return [data[k:k + quality.ORDER] for k in range(len(data) - quality.ORDER + 1)]


def test_perplexities_match_the_plain_model(spark, monkeypatch):
    monkeypatch.setattr(quality, "BYTES_AT_ONCE", 700)
    rng = random.Random(6)
    texts = [prose(rng, 20) for _ in range(30)]
    good = [(3000 + k, t, "en", "s1") for k, t in enumerate(texts)]
    docs = documents(spark, good).filter("doc_id != 204")
    chance = plain_model(texts)
    found = quality.perplexities(docs, docs.filter("doc_id >= 3000 OR doc_id IN (200, 201)")).collect()
    text = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    for row in found:
        probabilities = [math.log(chance(g)) for g in grams(text[row["doc_id"]])]
        if probabilities:
            assert row["perplexity"] == pytest.approx(math.exp(-sum(probabilities) / len(probabilities)))
        else:
            assert row["perplexity"] is None
    assert len(found) == len(text)


def test_junk_goes_and_prose_stays(spark):
    junk = [(2000 + k, "".join(random.Random(k).choice("#%&$§~^{}@") for _ in range(200)), "en", "s1") for k in range(20)]
    docs = documents(spark, junk)
    trusted = docs.filter("doc_id BETWEEN 0 AND 59").select("doc_id")
    keep = {r["doc_id"]: r["keep"] for r in quality.classify(docs, trusted).collect()}
    assert len(keep) == docs.count()
    assert all(keep[k] for k in range(60)) and not any(keep[2000 + k] for k in range(20))
    assert not keep[200] and not keep[201]


def test_repeated_words_go(spark):
    """Trusted words, each many times in a row; the texts are made up for the test."""
    words = "the quick brown fox jumps over lazy dogs while rain".split()
    junk = [(2000 + k, " ".join([w] * 30 + [words[k - 1]] * 30), "en", "s1") for k, w in enumerate(words)]
    docs = documents(spark, junk)
    keep = {r["doc_id"]: r["keep"] for r in quality.classify(docs, docs.filter("doc_id BETWEEN 0 AND 59")).collect()}
    assert all(keep[k] for k in range(60)) and not any(keep[2000 + k] for k in range(len(words)))


def test_repeated_share_of_long_texts(monkeypatch):
    text = prose(random.Random(8), 3000)
    whole = quality.repeated_share(text + text)
    monkeypatch.setattr(quality, "BYTES_AT_ONCE", 4000)
    assert 0.49 < whole < 0.6 and abs(quality.repeated_share(text + text) - whole) < 0.05
    assert quality.repeated_share("") == quality.repeated_share("short") == 0


def test_every_passage_of_a_long_text_counts(monkeypatch):
    text = prose(random.Random(9), 3000)
    text += text[:5000]
    data = text.encode()
    passages = [data[k:k + quality.PASSAGE] for k in range(len(data) - quality.PASSAGE + 1)]
    for size in (1 << 21, 700):
        monkeypatch.setattr(quality, "BYTES_AT_ONCE", size)
        assert quality.repeated_share(text) == (len(passages) - len(set(passages))) / len(passages)


def test_nothing_to_learn_from_or_to_score(spark):
    docs = documents(spark).filter("doc_id BETWEEN 0 AND 9")
    assert quality.classify(docs, docs.limit(0)).count() == 10
    assert quality.classify(docs.limit(0), docs).count() == 0
