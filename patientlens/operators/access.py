"""Role views of the anomaly results and the pseudonymised patient view.

Each role sees a distinct projection of the results.  Views are column lists
plus ``distinct()``: Spark de-duplicates with a partial aggregate in every task
before the shuffle, so repeated rows of one patient never meet in one task
unless they are truly equal.  Views restrict columns for display; they are not
access control over the underlying table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientlens.functions.scalars import age_group, pseudonym

ADMIN_COLUMNS = [
    "PatientID", "Country", "Age", "Gender", "CancerStage", "TumorSize",
    "SurvivalRate", "TreatmentType", "CostUSD", "EconomicBurden",
    "OralCancerDiagnosis", "AnomalyType",
]
ANALYST_COLUMNS = [
    "PatientID", "Country", "Age", "CancerStage", "TumorSize", "SurvivalRate",
    "TreatmentType", "AnomalyType",
]
VIEWER_COLUMNS = [
    "MaskedPatientID", "Country", "Age", "CancerStage", "TreatmentType", "AnomalyType",
]
MASKED_COLUMNS = VIEWER_COLUMNS

ROLES = ("admin", "analyst", "viewer")


def mask_patient_id(results: DataFrame, secret: str) -> DataFrame:
    """Results with the patient id replaced by a stable secret-keyed pseudonym.

    One row per result row (no de-duplication).
    """
    return results.select(
        pseudonym("PatientID", secret).alias("MaskedPatientID"),
        "Country", "Age", "CancerStage", "TreatmentType", "AnomalyType",
    )


def view_admin(results: DataFrame) -> DataFrame:
    return results.select(*ADMIN_COLUMNS).distinct()


def view_analyst(results: DataFrame) -> DataFrame:
    return results.select(*ANALYST_COLUMNS).distinct()


def view_viewer(results: DataFrame, secret: str) -> DataFrame:
    return mask_patient_id(results, secret).select(*VIEWER_COLUMNS).distinct()


def role_name(role: str | None) -> str:
    """The view a role gets: 'admin', 'analyst', or 'viewer' for anything else."""
    return role if role in ("admin", "analyst") else "viewer"


def role_view(results: DataFrame, role: str | None, secret: str) -> DataFrame:
    """The anomaly view of a role; unknown roles (NULL, '', 'Admin', ...) get the viewer's."""
    name = role_name(role)
    if name == "admin":
        return view_admin(results)
    if name == "analyst":
        return view_analyst(results)
    return view_viewer(results, secret)


def role_views(results: DataFrame, secret: str) -> dict[str, DataFrame]:
    """All three views, each derived from the wider one.

    The analyst's columns are a subset of the administrator's and the viewer's
    of the analyst's, so de-duplicating the narrower projection of an already
    distinct view gives the same rows while the results are read only once
    (Spark reuses the administrator's shuffle in every branch).
    """
    admin = view_admin(results)
    analyst = admin.select(*ANALYST_COLUMNS).distinct()
    viewer = mask_patient_id(analyst, secret).select(*VIEWER_COLUMNS).distinct()
    return {"admin": admin, "analyst": analyst, "viewer": viewer}


def report_views(results: DataFrame, roles: tuple[str, ...] = ROLES) -> DataFrame:
    """The views of some roles in one table, tagged with ``Role``.

    Every result row is expanded into one row per role holding only the
    columns that role sees (the others are NULL), and a single ``distinct``
    de-duplicates all views at once: one read of the results and one
    shuffle instead of one per view.

    The pseudonym is one-to-one, so the viewer's view has exactly the rows of
    the same distinct projection with ``PatientID`` in place of
    ``MaskedPatientID``.  Reports only count rows and group by country, type,
    stage and age, so they use that projection and skip encrypting every id;
    never show the viewer's rows of this table with their ids.
    """
    viewer_rows = ["PatientID", "Country", "Age", "CancerStage", "TreatmentType", "AnomalyType"]
    visible = {"admin": ADMIN_COLUMNS, "analyst": ANALYST_COLUMNS, "viewer": viewer_rows}
    types = dict(results.select(*ADMIN_COLUMNS).dtypes)
    per_role = F.array(*[
        F.struct(F.lit(role).alias("Role"), *[
            (F.col(c) if c in cols else F.lit(None).cast(types[c])).alias(c)
            for c in ADMIN_COLUMNS])
        for role, cols in visible.items() if role in roles
    ])
    return results.select(F.explode(per_role).alias("v")).select("v.*").distinct()


def stack_views(views: dict[str, DataFrame]) -> DataFrame:
    """Role views given separately, as one ``Role``-tagged table (missing columns NULL)."""
    stacked = None
    for role, view in views.items():
        cols = [F.col(c) if c in view.columns else F.lit(None).alias(c)
                for c in ("Country", "Age", "CancerStage", "AnomalyType")]
        part = view.select(F.lit(role).alias("Role"), *cols)
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked


def tag_role(view: DataFrame, role: str) -> DataFrame:
    return view.withColumn("Role", F.lit(role))


def reidentification_risk(results: DataFrame, k: int = 5) -> DataFrame:
    """Combinations of what a viewer sees of a patient that fewer than ``k`` patients share.

    The pseudonym is one-to-one, so ids are counted without encrypting them.
    """
    return (results.groupBy("Country", "Age", "CancerStage", "TreatmentType")
            .agg(F.count_distinct("PatientID").alias("Patients"))
            .filter((F.col("Patients") >= 1) & (F.col("Patients") < k)))


def safe_release(results: DataFrame, secret: str, k: int = 5) -> DataFrame:
    """The viewer's masked rows with age bands, without those that fewer than ``k`` patients share.

    Patients are counted for each combination of country, age band, stage and treatment; NULL is a value of its
    own.  Rows without patient id are released where enough known patients share their combination.
    """
    visible = ["Country", "AgeGroup", "CancerStage", "TreatmentType"]
    rows = results.withColumn("AgeGroup", age_group("Age")).select("PatientID", *visible, "AnomalyType").distinct()
    # Counted per patient first, so a combination that many share isn't one task.
    shared = rows.groupBy(*visible).agg(F.count_distinct("PatientID").alias("_patients")).filter(F.col("_patients") >= k)
    same = [rows[c].eqNullSafe(shared[c]) for c in visible]
    return rows.join(shared, same, "left_semi").select(pseudonym("PatientID", secret).alias("MaskedPatientID"), *visible, "AnomalyType")
