"""The seven anomaly rules and the detection operator.

A rule is a label plus a predicate over the canonical intake columns.  Rules 5
and 7 compare against ``mean + k * sample standard deviation`` of a measure over
the whole input; both thresholds are scalar subqueries over one global
aggregate (Spark merges them into a single pass), so each task receives two
numbers, and the scan can already use them to skip row groups.

Detection is a single pass over the intake: every rule is evaluated on the same
row, the labels of the rules that hold are collected in an array and exploded,
so a row matching *n* rules gives *n* result rows and the input is scanned once
for the statistics and once for the flags.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientlens.schemas import RESULT_COLUMNS

# Names of the thresholds produced by ``threshold_row`` and ``thresholds``.
COST_THRESHOLD = "_cost_threshold"
BURDEN_THRESHOLD = "_burden_threshold"

# Measures with a mean + k * sigma threshold: output name -> intake column.
SIGMA_MEASURES = {"CostUSD": "CostUSD", "EconomicBurden": "EconomicBurden"}

NO_TREATMENT = "No Treatment"


@dataclass(frozen=True)
class Rule:
    """A labelled predicate; ``predicate`` receives the thresholds by name."""

    number: int
    label: str
    predicate: Callable[[dict], Column]
    needs_thresholds: bool = False


def _above(name: str, limit: float) -> Column:
    """Above the limit; NaN is, and saying so keeps file statistics that ignore it from hiding rows."""
    return (F.col(name) > limit) | F.isnan(name)


def _untreated() -> Column:
    return F.col("TreatmentType") == NO_TREATMENT


# The seven rules with their labels, as the results table stores them.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule(1, "Cancer Diagnosed but No Treatment",
         lambda t: (F.col("OralCancerDiagnosis") == "Yes") & _untreated()),
    Rule(2, "Early Stage with Low Survival Rate",
         lambda t: F.col("CancerStage").isin(1, 2) & (F.col("SurvivalRate") < 70)),
    Rule(3, "No Treatment but High Cost",
         lambda t: _untreated() & _above("CostUSD", 50000)),
    Rule(4, "Stage 4 with High Survival Rate",
         lambda t: (F.col("CancerStage") == 4) & _above("SurvivalRate", 25)),
    Rule(5, "Statistical Cost Outlier",
         lambda t: F.col("CostUSD") > t[COST_THRESHOLD], needs_thresholds=True),
    Rule(6, "Young Patient with Advanced Cancer",
         lambda t: (F.col("Age") < 30) & (F.col("CancerStage") >= 3)),
    Rule(7, "High Economic Burden with No Treatment",
         lambda t: _untreated() & (F.col("EconomicBurden") > t[BURDEN_THRESHOLD]),
         needs_thresholds=True),
)

FIXED_RULES = tuple(r for r in DEFAULT_RULES if not r.needs_thresholds)


def rule_by_number(number: int, rules=DEFAULT_RULES) -> Rule:
    for rule in rules:
        if rule.number == number:
            return rule
    raise KeyError(number)


def sigma_thresholds(patients: DataFrame, k: float = 2.0) -> DataFrame:
    """Count, mean, sample standard deviation and mean + k * sigma per measure.

    One aggregate pass over the whole input; exactly one row per measure.
    """
    aggs = []
    for name, column in SIGMA_MEASURES.items():
        value = F.col(column).cast("double")
        aggs += [
            F.count(value).alias(f"{name}_n"),
            F.avg(value).alias(f"{name}_mean"),
            F.stddev_samp(value).alias(f"{name}_std"),
        ]
    row = patients.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("Measure"),
            F.col(f"{name}_n").alias("Values"),
            F.col(f"{name}_mean").alias("Mean"),
            F.col(f"{name}_std").alias("StdDev"),
            (F.col(f"{name}_mean") + F.lit(float(k)) * F.col(f"{name}_std")).alias("Threshold"),
        )
        for name in SIGMA_MEASURES
    ]))
    return row.select(stacked.alias("m")).select("m.*")


def threshold_row(patients: DataFrame, k: float = 2.0) -> DataFrame:
    """One row holding the cost and burden thresholds of the whole input."""
    cost = F.col("CostUSD").cast("double")
    burden = F.col("EconomicBurden").cast("double")
    return patients.agg(
        (F.avg(cost) + F.lit(float(k)) * F.stddev_samp(cost)).alias(COST_THRESHOLD),
        (F.avg(burden) + F.lit(float(k)) * F.stddev_samp(burden)).alias(BURDEN_THRESHOLD),
    )


def thresholds(patients: DataFrame, k: float = 2.0) -> dict[str, Column]:
    """The whole-input thresholds as scalar subqueries, by name."""
    row = threshold_row(patients, k)
    return {COST_THRESHOLD: row.select(COST_THRESHOLD).scalar(),
            BURDEN_THRESHOLD: row.select(BURDEN_THRESHOLD).scalar()}


def _thresholds_for(patients: DataFrame, rules, k: float) -> dict[str, Column]:
    return thresholds(patients, k) if any(r.needs_thresholds for r in rules) else {}


def result_projection(anomalies: DataFrame) -> list[Column]:
    """The 13 result columns: ``ID`` becomes ``PatientID``, the rest are copied."""
    cols = [F.col("ID").cast("bigint").alias("PatientID")]
    cols += [F.col(c) for c in RESULT_COLUMNS[1:-1]]
    cols.append(F.col("AnomalyType"))
    return cols


def apply_rule(patients: DataFrame, rule: Rule, k: float = 2.0) -> DataFrame:
    """Rows matched by one rule, in the result layout."""
    flagged = (patients.filter(rule.predicate(_thresholds_for(patients, (rule,), k)))
               .withColumn("AnomalyType", F.lit(rule.label)))
    return flagged.select(result_projection(flagged))


def anomaly_labels(rules=DEFAULT_RULES, limits: dict | None = None) -> Column:
    """Array of the labels of every rule that holds for the row (possibly empty)."""
    limits = limits or {}
    return F.array_compact(F.array(*[F.when(r.predicate(limits), F.lit(r.label)) for r in rules]))


def detect_anomalies(patients: DataFrame, rules=DEFAULT_RULES, k: float = 2.0) -> DataFrame:
    """Bag union of all rules: one row per input row and matched rule."""
    rules = tuple(rules)
    labels = anomaly_labels(rules, _thresholds_for(patients, rules, k))
    flagged = patients.select("*", F.explode(labels).alias("AnomalyType"))
    return flagged.select(result_projection(flagged))


def flag_rows(patients: DataFrame, rules=DEFAULT_RULES, k: float = 2.0) -> DataFrame:
    """Every input row with the array of labels it matched (``AnomalyTypes``)."""
    rules = tuple(rules)
    labels = anomaly_labels(rules, _thresholds_for(patients, rules, k))
    return patients.select(*patients.columns, labels.alias("AnomalyTypes"))


def rule_hit_counts(patients: DataFrame, rules=DEFAULT_RULES, k: float = 2.0) -> DataFrame:
    """Matches per rule, zero counts included, with the total over all rules."""
    rules = tuple(rules)
    limits = _thresholds_for(patients, rules, k)
    counts = patients.agg(*[
        F.count_if(F.coalesce(r.predicate(limits), F.lit(False))).alias(f"c{r.number}")
        for r in rules
    ])
    total = sum((F.col(f"c{r.number}") for r in rules), F.lit(0).cast("bigint"))
    per_rule = F.explode(F.array(*[
        F.struct(
            F.lit(r.number).cast("int").alias("Rule"),
            F.lit(r.label).alias("AnomalyType"),
            F.col(f"c{r.number}").cast("bigint").alias("Count"),
        )
        for r in rules
    ]))
    return (counts.select(per_rule.alias("r"), total.cast("bigint").alias("Total"))
            .select("r.Rule", "r.AnomalyType", "r.Count", "Total"))
