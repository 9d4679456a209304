"""Property tests on generated intake rows (made up for the test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from patientlens.operators import rules
from patientlens.schemas import INTAKE_SCHEMA
from tests.compare import bag

TEXT = st.sampled_from(["Yes", "No", "yes", "Yes ", "", None])
TREATMENT = st.sampled_from(["No Treatment", "Surgery", "no treatment", "No  Treatment", None])
NUMBER = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-10, max_value=200000))
ROW = st.tuples(
    st.one_of(st.none(), st.integers(1, 40)), st.sampled_from(["Valmora", "Kesaria", None]),
    st.one_of(st.none(), st.integers(-1, 130)), st.sampled_from(["Male", "Female", None]),
    *[TEXT] * 13, NUMBER, st.one_of(st.none(), st.integers(0, 5)), TREATMENT, NUMBER, NUMBER,
    st.one_of(st.none(), st.integers(0, 400)), TEXT, TEXT)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=40))
def test_detection_equals_union_of_rules(spark, rows):
    frame = spark.createDataFrame(rows, INTAKE_SCHEMA)
    union = None
    for rule in rules.DEFAULT_RULES:
        part = rules.apply_rule(frame, rule)
        union = part if union is None else union.unionByName(part)
    together = rules.detect_anomalies(frame)
    assert bag(together.collect()) == bag(union.collect())
    total = rules.rule_hit_counts(frame).first().Total
    assert total == together.count()
