"""Anomaly rules on hand-built boundary rows, and the one-pass detection laws."""

import math

from pyspark.sql import functions as F

from patientlens.operators import rules
from patientlens.schemas import INTAKE_SCHEMA
from tests.compare import bag

COLUMNS = ["ID", "Age", "CancerStage", "TreatmentType", "SurvivalRate", "CostUSD",
           "OralCancerDiagnosis"]

# (row, expected fixed rules); values sit on the rules' boundaries.
EDGES = [
    ((1, 50, 0, "No Treatment", 100.00, 0.00, "No"), set()),
    ((2, 50, 1, "No Treatment", 85.00, 0.00, "Yes"), {1}),
    ((3, 44, 2, "Surgery", 70.00, 30000.00, "Yes"), set()),
    ((4, 45, 2, "Surgery", 69.99, 30000.00, "Yes"), {2}),
    ((5, 59, 0, "No Treatment", 100.00, 50000.00, "No"), set()),
    ((6, 60, 0, "No Treatment", 100.00, 50000.01, "No"), {3}),
    ((7, 30, 4, "Radiation", 25.00, 30000.00, "Yes"), set()),
    ((8, 30, 4, "Radiation", 25.01, 30000.00, "Yes"), {4}),
    ((9, 29, 3, "Surgery", 40.00, 30000.00, "Yes"), {6}),
    ((10, 29, 4, "No Treatment", 30.00, 60000.00, "Yes"), {1, 3, 4, 6}),
    ((11, None, 3, None, None, None, "Yes"), set()),
    ((12, 50, 1, "no treatment", 85.00, 60000.00, "yes"), set()),
    ((13, 40, 4, "Surgery", float("nan"), 100.0, "Yes"), {4}),
    ((14, 40, 1, "Surgery", float("nan"), 100.0, "Yes"), set()),
    ((15, 40, 0, "No Treatment", 0.0, float("nan"), "No"), {3}),
    ((16, -1, 5, "No Treatment ", 10.0, 0.0, "Yes"), {6}),
]


def edge_frame(spark, rows=None):
    rows = [r for r, _ in EDGES] if rows is None else rows
    small = spark.createDataFrame(rows, ", ".join(
        f"{c} {INTAKE_SCHEMA[c].dataType.simpleString()}" for c in COLUMNS))
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in INTAKE_SCHEMA.fields
               if f.name not in COLUMNS]
    return small.select(*COLUMNS, *missing).select(*INTAKE_SCHEMA.names)


def test_fixed_rules_on_boundaries(spark):
    got = (rules.detect_anomalies(edge_frame(spark), rules=rules.FIXED_RULES)
           .groupBy("PatientID").agg(F.collect_set("AnomalyType").alias("t")).collect())
    labels = {r.label: r.number for r in rules.DEFAULT_RULES}
    found = {row["PatientID"]: {labels[t] for t in row["t"]} for row in got}
    for row, expected in EDGES:
        assert found.get(row[0], set()) == expected, row


def _with_costs(spark, costs):
    rows = [(i, 40, 0, "Surgery", 90.0, float(c), "No") for i, c in enumerate(costs)]
    return edge_frame(spark, rows) if rows else edge_frame(spark, [])


def test_cost_outlier_uses_sample_deviation(spark):
    # Population sigma would flag the 10; the sample sigma gives a threshold of 10.50.
    out = rules.apply_rule(_with_costs(spark, [0, 0, 0, 0, 4, 10]), rules.rule_by_number(5))
    assert out.count() == 0
    out = rules.apply_rule(_with_costs(spark, [0, 0, 0, 0, 0, 0, 0, 0, 0, 100]),
                           rules.rule_by_number(5))
    assert [r.CostUSD for r in out.collect()] == [100.0]


def test_cost_outlier_degenerate_inputs(spark):
    for costs in ([], [5.0], [3.0, 3.0, 3.0], [1.0, float("nan"), 1e9]):
        out = rules.apply_rule(_with_costs(spark, costs), rules.rule_by_number(5))
        assert out.count() == 0, costs


def test_sigma_thresholds_values(spark):
    stats = {r.Measure: r for r in rules.sigma_thresholds(_with_costs(spark, [1.0, 2.0, 3.0])).collect()}
    cost = stats["CostUSD"]
    assert cost.Values == 3 and math.isclose(cost.Mean, 2.0) and math.isclose(cost.StdDev, 1.0)
    assert math.isclose(cost.Threshold, 4.0)
    burden = stats["EconomicBurden"]
    assert burden.Values == 0 and burden.Mean is None and burden.Threshold is None


def test_detection_is_the_union_of_the_rules(spark):
    frame = edge_frame(spark)
    union = None
    for rule in rules.DEFAULT_RULES:
        part = rules.apply_rule(frame, rule)
        union = part if union is None else union.unionByName(part)
    together = rules.detect_anomalies(frame)
    assert bag(together.collect()) == bag(union.collect())
    counts = {r.Rule: r.Count for r in rules.rule_hit_counts(frame).collect()}
    assert len(counts) == 7 and sum(counts.values()) == together.count()


def test_exact_copies_each_count(spark):
    row = EDGES[9][0]
    out = rules.detect_anomalies(edge_frame(spark, [row, row]), rules=rules.FIXED_RULES)
    assert out.count() == 8
