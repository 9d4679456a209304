"""What tells diagnosed patients from others: rates per factor and a risk score.

Both take the accepted intake rows (``quality.accepted_rows``).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientlens.schemas import RISK_FACTOR_COLUMNS, SYMPTOM_COLUMNS

FLAGS = [c for c in RISK_FACTOR_COLUMNS if c != "Diet"] + SYMPTOM_COLUMNS  # the Yes/No columns
PENALTY = 0.0005  # of the sum of squared weights


def diagnosis_rate_by_factor(accepted: DataFrame) -> DataFrame:
    """Patients, diagnosed patients and their share in percent, per factor and stored value."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("Factor"), F.col(c).alias("Value"))
                               for c in RISK_FACTOR_COLUMNS + SYMPTOM_COLUMNS]))
    return (accepted.select(each.alias("f"), "OralCancerDiagnosis").groupBy("f.Factor", "f.Value")
            .agg(F.count("*").alias("Patients"), F.count_if(F.col("OralCancerDiagnosis") == "Yes").alias("Diagnosed"))
            .withColumn("RatePct", 100.0 * F.col("Diagnosed") / F.col("Patients")))


def _flag(name: str) -> Column:
    return F.coalesce((F.col(name) == "Yes").cast("double"), F.lit(0.0)).alias(name)


def screening_candidates(accepted: DataFrame) -> DataFrame:
    """``PatientID`` and ``Risk`` (0 to 1) of patients not diagnosed, by logistic regression.

    The model learns from all rows diagnosed 'Yes' or 'No'.  Rows with the same flags are counted
    first: however many patients there are, it fits a few thousand weighted rows.  Without rows of
    both outcomes nobody gets a score.
    """
    rows = accepted.select("ID", F.col("OralCancerDiagnosis").alias("outcome"), *map(_flag, FLAGS))
    patterns = (rows.filter(F.col("outcome").isin("Yes", "No"))
                .groupBy((F.col("outcome") == "Yes").cast("double").alias("label"), *FLAGS)
                .agg(F.count("*").cast("double").alias("weight")).coalesce(1).cache())
    others = rows.filter("outcome IS NULL OR outcome = 'No'")
    if patterns.select("label").distinct().count() < 2:
        patterns.unpersist()
        return others.select(F.col("ID").alias("PatientID"), F.lit(0.0).alias("Risk")).limit(0)
    # Spark halves the penalty's factor.
    model = LogisticRegression(weightCol="weight", regParam=2 * PENALTY, standardization=False, tol=1e-12, maxIter=500).fit(
        VectorAssembler(inputCols=FLAGS, outputCol="features").transform(patterns))
    patterns.unpersist()
    score = F.lit(float(model.intercept))
    for name, weight in zip(FLAGS, model.coefficients.toArray().tolist()):
        score = score + F.lit(weight) * F.col(name)
    return others.select(F.col("ID").alias("PatientID"), (1 / (1 + F.exp(-score))).alias("Risk"))
