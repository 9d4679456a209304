"""Replacement of personal data. All names, numbers and secrets here are made up."""

import re

from patientlens.llm import surrogates
from tests.llm.rows import documents

KEY = b"a key made up for this test"
TEXTS = {
    1000: 'Write to Jane.Doe@mail.example.com or JANE.DOE@MAIL.EXAMPLE.COM, call +1 (212) 555-0123. token = "9f8e7d6c5b4a39281706"',
    1001: "Mr. John Smith met Mrs. Mary Jones and Mrs. Smith; Г-н Иван Петров, Frau Müller. From 172.16.254.1 at 4539 1488 0343 6467.",
    1002: "jane.doe@mail.example.com called 212-555-0123; version 2.0.1 of 2024-01-02 costs 1,234,567.",
}


def replaced(spark, key=KEY):
    rows = [(k, t, "en", "s1") for k, t in TEXTS.items()]
    docs = documents(spark, rows)
    return docs, {r["doc_id"]: r for r in surrogates.replace_entities(docs.withColumn("changes", docs["lang"]), key).collect()}


def test_entities_go_and_the_rest_stays(spark):
    docs, found = replaced(spark)
    assert {k: found[k]["n_replaced"] for k in TEXTS} == {1000: 4, 1001: 7, 1002: 2}
    text = " ".join(found[k]["text"] for k in TEXTS)
    for part in ("doe", "555-0123", "9f8e7d", "Smith", "Mary", "Иван", "Müller", "172.16", "4539 1488"):
        assert part.lower() not in text.lower()
    assert "version 2.0.1 of 2024-01-02 costs 1,234,567." in text
    for row in docs.collect():
        if row["doc_id"] not in TEXTS and "12 " not in (row["text"] or ""):
            assert found[row["doc_id"]]["text"] == row["text"]


def test_mentions_keep_form_gender_script_and_identity(spark):
    _, found = replaced(spark)
    first, upper = re.findall(r"\S+@[\w.-]+\w", found[1000]["text"])
    assert upper == first.upper() and first in found[1002]["text"]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", found[1000]["text"])
    assert re.search('token = "[0-9a-f]{20}"', found[1000]["text"])
    names = re.search(r"Mr\. (\w+) \w+ met Mrs\. (\w+) \w+ and Mrs\. \w+; Г-н (\w+) \w+, Frau \w+\. From 10(\.\d+){3} at ([\d ]+)\.", found[1001]["text"])
    assert names[1] in surrogates.FIRST["male", "latin"] and names[2] in surrogates.FIRST["female", "latin"]
    assert names[3] in surrogates.FIRST["male", "cyrillic"]
    assert surrogates._check_sum(names[5].replace(" ", "")) == 0
    assert replaced(spark)[1] == found and replaced(spark, b"another")[1] != found


def test_whole_names_go_and_people_stay_linked(spark):
    text = ("Mr John Paul Smith and Mrs Anna Weber-Klein met Mr O'Brien. Later Mr Smith left; Smith's car stayed. "
            "John Smith called Klein, O'Brien and Herr Ludwig van Hoven. Smithers and blacksmith stay.")
    row = surrogates.replace_entities(documents(spark, [(1000, text, "en", "s1")]), KEY).filter("doc_id = 1000").first()
    for part in ("John", "Paul", "Smith ", "Smith'", "Anna", "Weber", "Klein", "Brien", "Ludwig", "Hoven"):
        assert part not in row["text"]
    found = re.fullmatch(r"Mr (\w+) \w+ (\w+) and Mrs \w+ \w+-(\w+) met Mr (\w+)\. Later Mr \2 left; \2's car stayed\. "
                         r"\1 \2 called \3, \4 and Herr \w+ van \w+\. Smithers and blacksmith stay\.", row["text"])
    assert found and row["n_replaced"] == 9


def test_many_first_names_get_different_surrogates(spark):
    values = spark.createDataFrame([("male", f"name{chr(97 + k % 26)}{chr(97 + k // 26)}") for k in range(200)], "kind string, value string")
    found = surrogates.assign_surrogates(values, KEY).collect()
    assert len({r["replacement"] for r in found}) == len(found) == 200


def test_no_two_entities_share_a_surrogate(spark, monkeypatch):
    """Replacements from a small range clash at first."""
    monkeypatch.setattr(surrogates, "surrogate", lambda key, kind, value, attempt: str((int(value) * 7 + attempt * 13) % 97 + 10))
    values = spark.createDataFrame([("social", str(k)) for k in range(40)], "kind string, value string").coalesce(1)
    found = surrogates.assign_surrogates(values, KEY).collect()
    chosen = [r["replacement"] for r in found]
    assert len(found) == 40 and len(set(chosen)) == 40 and not set(chosen) & {str(k) for k in range(40)}


def test_no_documents(spark):
    assert surrogates.replace_entities(documents(spark).limit(0), KEY).count() == 0


def test_form_blanks_stay_and_scarce_values_end(spark):
    """Secrets made up for the test: blanks of a form, and two that leave no other value of their length."""
    rows = [(1, "Password: ________ token = --------", "en", "s1", 0), (2, "password: a_______ secret = Z-------", "en", "s1", 0)]
    rows += [(10 + k, f"password: {c}_______", "en", "s1", 0) for k, c in enumerate("bcdefghijklmnopqrstuvwxyz")]
    docs = spark.createDataFrame(rows, documents(spark).schema)
    found = {r["doc_id"]: r for r in surrogates.replace_entities(docs, KEY).collect()}
    assert (found[1]["text"], found[1]["n_replaced"]) == (rows[0][1], 0)
    secrets = {r["text"].split()[1] for k, r in found.items() if k > 1}
    assert len(secrets) == 26 and not secrets & {f"{c}_______" for c in "abcdefghijklmnopqrstuvwxyz"}
