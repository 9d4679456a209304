"""Dashboard pages as DataFrame plans: the per-role overview and the security panel.

Each page is built from the stored anomaly results, the intake (for the rate's
population) and, for the security panel, the audit trail.  The role views are
de-duplicated and stored once, and all numbers and panels of a page read them
there, so results that are still to be computed are computed once per page.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientlens.operators import access, audit as audit_ops, quality, reports
from patientlens.session import materialize


@dataclass
class Page:
    headline: DataFrame
    panels: dict[str, DataFrame] = field(default_factory=dict)


def role_dashboard_overview(results: DataFrame, patients: DataFrame) -> Page:
    """Per role: view rows, anomaly types, countries, and the admin's anomaly rate.

    Only counts and chart data leave this page, so the viewer's rows are
    counted on the id projection (see ``access.report_views``).
    """
    views = materialize(access.report_views(results), "role_views")
    kpis = reports.report_kpis(views)
    population = patients.agg(F.count(F.lit(1))).scalar()
    headline = kpis.select(
        "Role", "TotalAnomalies", "AnomalyTypes", "Countries",
        F.when(F.col("Role") == "admin", reports.rate_pct(F.col("TotalAnomalies"), population))
        .cast("double").alias("RatePct"),
    )
    return Page(headline, {
        "report_by_type": reports.report_by_type(views),
        "report_by_country": reports.report_by_country(views),
        "report_age_histogram": reports.report_age_histogram(views),
    })


def security_panel_report(role: str | None, results: DataFrame, patients: DataFrame,
                          audit: DataFrame, bulk_threshold: int = 10,
                          recent: int = 100) -> Page:
    """Administrator's security panel; every other role is refused."""
    if role != "admin":
        raise PermissionError("the security panel requires the admin role")
    admin = materialize(access.view_admin(results), "role_views")
    duplicates = quality.duplicate_patient_alert(patients)
    bulk = audit_ops.bulk_change_alert(audit, bulk_threshold)
    newest = audit_ops.audit_recent(audit, recent)
    # Each headline number is a scalar subquery over its own panel.
    counts = admin.agg(F.count(F.lit(1)).alias("TotalAnomalies"),
                       F.count_distinct("Country").alias("Countries"))
    population = patients.agg(F.count(F.lit(1))).scalar()
    headline = counts.select(
        F.col("TotalAnomalies").cast("bigint").alias("TotalAnomalies"),
        reports.rate_pct(F.col("TotalAnomalies"), population).alias("RatePct"),
        F.col("Countries").cast("bigint").alias("Countries"),
        duplicates.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("DuplicateIds"),
        bulk.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("BulkChangeGroups"),
        newest.agg(F.count(F.lit(1))).scalar().cast("bigint").alias("RecentEntries"),
    )
    by_country_type = reports.report_by_country_type({"admin": admin}).drop("Role")
    return Page(headline, {
        "audit_recent": newest,
        "duplicate_patient_alert": duplicates,
        "bulk_change_alert": bulk,
        "anomalies_by_country_type": by_country_type,
    })
