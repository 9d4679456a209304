"""The risk score against the same model fitted by Newton's method."""

import numpy as np

from patientlens.operators import screening

SCHEMA = "ID long, OralCancerDiagnosis string, " + ", ".join(f"{c} string" for c in screening.FLAGS)


def _newton(x, y):
    x, w = np.c_[np.ones(len(x)), x], np.zeros(x.shape[1] + 1)
    ridge = 2 * screening.PENALTY * np.r_[0, np.ones(x.shape[1] - 1)]
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + np.diag(ridge), x.T @ (p - y) / len(y) + ridge * w)
    return w


def test_risk_equals_the_penalised_fit(spark):
    rng = np.random.default_rng(1)
    x = rng.random((400, len(screening.FLAGS))) < 0.4
    y = rng.random(400) < 0.2 + 0.5 * x[:, 0]
    rows = [(k, "Yes" if y[k] else "No", *["Yes" if f else "No" for f in x[k].tolist()]) for k in range(400)]
    rows.append((400, None, None, *["yes"] * (len(screening.FLAGS) - 1)))  # nothing counts as exactly 'Yes'
    found = {r.PatientID: r.Risk for r in screening.screening_candidates(spark.createDataFrame(rows, SCHEMA)).collect()}
    w = _newton(x.astype(float), y.astype(float))
    expected = {k: 1 / (1 + np.exp(-w[0] - x[k] @ w[1:])) for k in range(400) if not y[k]} | {400: 1 / (1 + np.exp(-w[0]))}
    assert found.keys() == expected.keys()
    assert max(abs(found[k] - expected[k]) for k in found) < 1e-5


def test_nobody_is_scored_without_both_outcomes(spark):
    rows = [(k, "No", *["Yes"] * len(screening.FLAGS)) for k in range(3)]
    assert screening.screening_candidates(spark.createDataFrame(rows, SCHEMA)).count() == 0
