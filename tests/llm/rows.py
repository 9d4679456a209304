"""Small documents for the tests. All texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the quick brown fox jumps over lazy dogs while rain keeps falling on quiet hills near town".split(),
         "de": "der schnelle braune fuchs springt über faule hunde während regen auf stille hügel bei städten fällt".split()}
SHARED = "This notice is printed below every one of these pages."


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    return " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(9)) * (rng.random() < 0.2) for _ in range(words))


def documents(spark: SparkSession, more: list[tuple] = ()) -> DataFrame:
    """Prose in two languages, copies, near copies, shared lines, NULLs, an empty and a long text."""
    rng, rows = random.Random(5), []
    for k in range(60):
        lang = "de" if k % 3 == 0 else "en"
        text = prose(rng, 30 + k, lang)
        if k % 4 == 0:
            text += "\n" + ("  " + SHARED.upper() + "\t" if k % 8 else SHARED) + "\nShort line\n" + SHARED
        rows.append((k, text, lang, f"s{k % 4}"))
    rows += [(100 + k, rows[7][1], "en", None) for k in range(5)]
    rows += [(120 + k, rows[20][1] + f" {k}", None, "s1") for k in range(5)]
    rows += [(200, None, None, None), (201, "", "en", "s1"), (202, " \n\t\n", "en", "s2"), (203, "12 %% 34", None, "é"),
             (204, prose(rng, 20000), "en", "s3"), (205, "один 日本語 🎉 á\x00b", "en", "s0"), (-1, "x", "en", "")]
    return spark.createDataFrame([(*r, len(r[1]) if r[1] else 0) for r in [*rows, *more]], SCHEMA).repartition(5)
