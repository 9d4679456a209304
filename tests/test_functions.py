"""Scalar helpers: age bands, sign-in text cleaning, pseudonyms, type checks."""

from pyspark.sql import functions as F

from patientlens.functions.scalars import age_group, pseudonym, sanitize_text


def test_age_bands(spark):
    ages = [(-1,), (0,), (29,), (30,), (44,), (45,), (59,), (60,), (999,), (None,)]
    df = spark.createDataFrame(ages, "Age int").select("Age", age_group("Age").alias("g"))
    got = {r.Age: r.g for r in df.collect()}
    assert got == {-1: "Under 30", 0: "Under 30", 29: "Under 30", 30: "30-44", 44: "30-44",
                   45: "45-59", 59: "45-59", 60: "60+", 999: "60+", None: "60+"}


def test_sanitize_removes_exactly_thirteen_characters(spark):
    # Made-up sign-in text for the test.
    texts = [("a#b-c@d.e;",), ("\"#$%&'()*+,-;",), (" Admin\t./:<=>?é ",), (None,)]
    df = spark.createDataFrame(texts, "t string")
    once = df.select(sanitize_text("t").alias("c"))
    twice = once.select(sanitize_text("c").alias("c"))
    assert [r.c for r in once.collect()] == ["abc@d.e", "", " Admin\t./:<=>?é ", None]
    assert [r.c for r in twice.collect()] == [r.c for r in once.collect()]


def test_pseudonym_properties(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (100000123,)], "id bigint")
    a = [r.m for r in df.select(pseudonym("id", "secret-one").alias("m")).collect()]
    b = [r.m for r in df.select(pseudonym("id", "secret-two").alias("m")).collect()]
    assert a[0] == a[1] and a[0] != a[2] and a[3] is None
    assert a[0] != b[0]
    assert "100000123" not in a[4] and a[4] != "100000123"
    again = [r.m for r in df.select(pseudonym(F.col("id"), "secret-one").alias("m")).collect()]
    assert again == a
