"""Languages of texts that training has not seen."""

import random

from patientlens.llm import language
from tests.llm.rows import documents, prose


def test_held_out_texts(spark):
    model = language.train(documents(spark))
    rng = random.Random(9)
    more = [(1000 + k, prose(rng, 8, lang), lang, "s1", 0) for k, lang in enumerate(["en", "de"] * 50)]
    new = spark.createDataFrame(more, documents(spark).schema).withColumnRenamed("source", "score")
    found = language.identify(new, model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 98
    assert all(0 <= r["score"] <= 1 for r in found)


def test_unseen_words_fall_back_to_their_characters(spark):
    identifier = language.Identifier(language.train(documents(spark)))
    assert identifier.predict("hügeln städtchen")[0] == "de"
    assert identifier.predict("townhills quickly")[0] == "en"


def test_texts_without_letters(spark):
    docs = documents(spark)
    found = {r["doc_id"]: r for r in language.identify(docs, language.train(docs)).collect()}
    assert [found[k]["lang_pred"] for k in (200, 201, 202, 203)] == ["und"] * 4
    assert found[205]["lang_pred"] in ("de", "en")
    assert {r["lang_pred"] for r in language.identify(docs, language.train(docs.limit(0))).collect()} == {"und"}


def test_too_many_unseen_words_are_forgotten(spark, monkeypatch):
    monkeypatch.setattr(language, "WORDS_KEPT", 40)
    model = language.train(documents(spark))
    text = " ".join(f"fuchs{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300))
    small, large = language.Identifier(model), None
    monkeypatch.setattr(language, "WORDS_KEPT", 4000)
    large = language.Identifier(model)
    monkeypatch.setattr(language, "WORDS_KEPT", 40)
    assert small.predict(text)[0] == large.predict(text)[0] == "de"
