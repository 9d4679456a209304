"""Text values that differ only in letter case or white space.

White space means space, tab, line feed and carriage return.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patientlens.operators import rules
from patientlens.session import materialize

WHITE_SPACE = " \t\n\r"


def even_spaces(text: Column | str) -> Column:
    """No white space at either end, and one space for each run inside."""
    return F.regexp_replace(F.btrim(text, F.lit(WHITE_SPACE)), f"[{WHITE_SPACE}]+", " ")


def _if_alike(name: str, value: str) -> Column:
    """``value`` where the column differs from it in ASCII case or white space at most."""
    plain = F.translate(even_spaces(name), string.ascii_uppercase, string.ascii_lowercase)
    return F.when(plain == value.lower(), F.lit(value)).otherwise(F.col(name))


def anomalies_missed_by_spelling(patients: DataFrame, k: float = 2.0) -> DataFrame:
    """Results that the rules for untreated patients would give if case and white space didn't matter.

    One row per intake row and rule that matches only that way, with the stored values.
    """
    untreated = [rules.rule_by_number(n) for n in (1, 3, 7)]
    limits = rules.thresholds(patients, k)
    stored = ["TreatmentType", "OralCancerDiagnosis"]
    found = patients.select("*", rules.anomaly_labels(untreated, limits).alias("_found"), F.struct(*stored).alias("_stored"))
    alike = found.withColumns({"TreatmentType": _if_alike("TreatmentType", rules.NO_TREATMENT),
                               "OralCancerDiagnosis": _if_alike("OralCancerDiagnosis", "Yes")})
    missed = F.array_except(rules.anomaly_labels(untreated, limits), "_found")
    rows = alike.select("*", F.explode(missed).alias("AnomalyType")).withColumns({c: F.col(f"_stored.{c}") for c in stored})
    return rows.select(rules.result_projection(rows))


def spelling_variants(patients: DataFrame) -> DataFrame:
    """Values of text columns that have another spelling in their column, with the most used one.

    Spellings are equal in lower case with even spaces.  Rows are counted per value first, so the
    comparison works on distinct values only.
    """
    texts = [f.name for f in patients.schema.fields if isinstance(f.dataType, T.StringType)]
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("Column"), F.col(c).alias("Value")) for c in texts]))
    values = (patients.select(each.alias("v")).select("v.*").filter("Value IS NOT NULL")
              .groupBy("Column", "Value").agg(F.count("*").alias("Rows"))
              .withColumn("_plain", F.lower(even_spaces("Value"))))
    main = (values.groupBy("Column", "_plain")
            .agg(F.count("*").alias("_spellings"), F.min(F.struct(-F.col("Rows"), "Value")).alias("_main"))
            .filter("_spellings > 1").select("Column", "_plain", F.col("_main.Value").alias("MainSpelling")))
    return values.join(main, ["Column", "_plain"]).select("Column", "Value", "Rows", "MainSpelling")


def clean_spelling(patients: DataFrame) -> DataFrame:
    """All rows, with each value of ``spelling_variants`` replaced by its most used spelling.

    The map is stored first, so Spark knows its size when it chooses how to join it.
    """
    variants = materialize(spelling_variants(patients).filter("Value != MainSpelling"), "spellings")
    cleaned = patients
    for row in variants.select("Column").distinct().collect():  # at most one row for each text column
        name = row["Column"]
        spellings = variants.filter(F.col("Column") == name).select(F.col("Value").alias(name), "MainSpelling")
        cleaned = cleaned.join(spellings, name, "left").withColumn(name, F.coalesce("MainSpelling", name)).drop("MainSpelling")
    return cleaned.select(*patients.columns)
