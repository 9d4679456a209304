"""Ready-to-run jobs over a data folder.

Every function here takes a Spark session and the folder holding the input
tables (``patient_records``, ``patient_deliveries``, ``audit_trail`` and
``user_activity`` as Parquet) and returns a DataFrame over the whole tables.  Jobs that publish
files or tables write them below a fresh folder in the cluster's shared
checkpoint location (``spark.checkpoint.dir``) and return what they stored.
Parameters take their documented defaults; the operator modules expose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patientlens.operators import (
    access, activity, audit as audit_ops, history, ordered, quality, regression, reports,
    rules, screening, spelling, warehouse,
)
from patientlens.plans import dashboard, deletion, loads
from patientlens.schemas import STAGING_SCHEMA
from patientlens.session import masking_secret, materialize, new_work_dir
from patientlens.sources.intake import (
    read_activity, read_audit, read_deliveries, read_intake, read_table, rename_positional, rename_staging as
    _rename_staging, table_path,
)
from patientlens.streaming import current_anomalies, monitors, source_load

# ---------------------------------------------------------------- inputs


def _patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_intake(spark, data_dir)


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.detect_anomalies(_patients(spark, data_dir))


def _views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return access.report_views(_results(spark, data_dir))


# ------------------------------------------------------- names and reading


def rename_positional_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intake's 25 columns named by position."""
    return rename_positional(read_table(spark, data_dir, "patient_records"))


def rename_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intake's staging names mapped to canonical names."""
    return _rename_staging(read_table(spark, data_dir, "patient_records"))


# ------------------------------------------------------------------ rules


def _rule(number: int):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return rules.apply_rule(_patients(spark, data_dir), rules.rule_by_number(number))
    run.__doc__ = f"Rows matched by rule {number}: {rules.rule_by_number(number).label}."
    return run


rule_untreated_cancer = _rule(1)
rule_early_low_survival = _rule(2)
rule_untreated_high_cost = _rule(3)
rule_stage4_high_survival = _rule(4)
rule_cost_outlier = _rule(5)
rule_young_advanced = _rule(6)
rule_untreated_high_burden = _rule(7)


def sigma_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and mean + 2 sigma of cost and burden over the whole intake."""
    return rules.sigma_thresholds(_patients(spark, data_dir))


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven rules: one result row per intake row and matched rule."""
    return _results(spark, data_dir)


def rule_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows matched by each rule (zeros included) and their total."""
    return rules.rule_hit_counts(_patients(spark, data_dir))


def cost_regression_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose cost lies more than two residual deviations above a least-squares fit."""
    return regression.cost_regression_outliers(_patients(spark, data_dir))


# -------------------------------------------------------- profile, summaries


def anomalies_missed_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that escape the rules for untreated patients only by letter case or white space."""
    return spelling.anomalies_missed_by_spelling(_patients(spark, data_dir))


def category_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values that differ only in case or white space, with the most used spelling."""
    return spelling.spelling_variants(_patients(spark, data_dir))


# ------------------------------------------------------------ role views


def mask_patient_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result rows with the patient id replaced by the keyed pseudonym."""
    return access.mask_patient_id(_results(spark, data_dir), masking_secret(spark))


def view_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The administrator's de-duplicated view of the results."""
    return access.view_admin(_results(spark, data_dir))


def view_analyst(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analyst's de-duplicated view of the results."""
    return access.view_analyst(_results(spark, data_dir))


def view_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewer's de-duplicated, pseudonymised view of the results."""
    return access.view_viewer(_results(spark, data_dir), masking_secret(spark))


def role_view(spark: SparkSession, data_dir: str, role: str = "auditor") -> DataFrame:
    """The view of a role that is neither admin nor analyst (the viewer's)."""
    return access.role_view(_results(spark, data_dir), role, masking_secret(spark))


def role_view_admin_analyst(spark: SparkSession, data_dir: str) -> DataFrame:
    """The administrator's and the analyst's view in one table, labelled by role."""
    return access.report_views(_results(spark, data_dir), ("admin", "analyst"))


def viewer_reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """What viewers see of fewer than 5 patients, whom masking therefore doesn't hide."""
    return access.reidentification_risk(_results(spark, data_dir), k=5)


def viewer_safe_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewer's masked rows that at least 5 patients share."""
    return access.safe_release(_results(spark, data_dir), masking_secret(spark), k=5)


# --------------------------------------------------------------- reports


def report_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, anomaly types and countries of each role's view."""
    return reports.report_kpis(_views(spark, data_dir))


def report_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Administrator's view rows per hundred intake rows."""
    patients = _patients(spark, data_dir)
    return reports.report_anomaly_rate(access.view_admin(rules.detect_anomalies(patients)), patients)


def report_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per anomaly type in each role's view."""
    return reports.report_by_type(_views(spark, data_dir))


def report_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country and share of the total in each role's view."""
    return reports.report_by_country(_views(spark, data_dir))


def report_by_country_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per country and anomaly type in each role's view."""
    return reports.report_by_country_type(_views(spark, data_dir))


def report_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year age histogram per anomaly type in each role's view."""
    return reports.report_age_histogram(_views(spark, data_dir))


def report_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values offered by the drill-down filters of each role's view."""
    return reports.report_filter_options(_views(spark, data_dir))


def report_filtered_count(spark: SparkSession, data_dir: str, country: str = reports.ALL,
                          anomaly_type: str = reports.ALL, stage=reports.ALL) -> DataFrame:
    """Drill-down rows per role after the country, type and stage filters."""
    return reports.report_filtered_count(_views(spark, data_dir), country, anomaly_type, stage)


def drilldown_filter(spark: SparkSession, data_dir: str, country: str = reports.ALL,
                     anomaly_type: str = reports.ALL, stage=reports.ALL) -> DataFrame:
    """Analyst's view rows matching the country, type and stage filters."""
    view = access.view_analyst(_results(spark, data_dir))
    return reports.drilldown_filter(view, country, anomaly_type, stage)


def drilldown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of every selection that the drill-down filters allow, per role."""
    return reports.drilldown_cube(access.report_views(_results(spark, data_dir)))


def scatter_points(spark: SparkSession, data_dir: str, country: str = reports.ALL,
                   anomaly_type: str = reports.ALL, stage=reports.ALL) -> DataFrame:
    """Tumour size against survival with the anomaly type, for the filtered analyst view."""
    return reports.scatter_points(drilldown_filter(spark, data_dir, country, anomaly_type, stage))


def role_dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overview numbers per role, with the administrator's anomaly rate."""
    page = dashboard.role_dashboard_overview(_results(spark, data_dir), _patients(spark, data_dir))
    return page.headline


def security_panel_report(spark: SparkSession, data_dir: str, role: str = "admin") -> DataFrame:
    """Administrator's security panel headline; other roles are refused."""
    page = dashboard.security_panel_report(
        role, _results(spark, data_dir), _patients(spark, data_dir), read_audit(spark, data_dir))
    return page.headline


# ------------------------------------------------------- quality and keys


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated patient ids, and audit entries naming no patient."""
    return quality.check_keys(_patients(spark, data_dir), read_audit(spark, data_dir))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake values that do not fit their stored type, per row and column."""
    return quality.check_column_types(_patients(spark, data_dir))


def data_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct intake rows that cannot be loaded, with every reason."""
    return quality.data_quality_gate(_patients(spark, data_dir))


def duplicate_patient_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids found in more than one intake row, most repeated first."""
    return quality.duplicate_patient_alert(_patients(spark, data_dir))


def duplicate_patient_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated patient ids: harmless copies or conflicting versions."""
    return quality.duplicate_patient_conflicts(_patients(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense numbers over the whole audit trail in time order."""
    numbered = ordered.dense_number(read_audit(spark, data_dir), ["ActionDate", "LogID"], "RowKey")
    return numbered.select("RowKey", "LogID", "ActionDate")


# ------------------------------------------------- normalised tables, star


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted intake rows, stored once in the shared folder.

    Validation runs once; the numbering, joins and dimension builds that follow
    read the stored rows instead of repeating it.
    """
    return materialize(quality.accepted_rows(_patients(spark, data_dir)), "accepted_rows")


def _source_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load one normalised table in a new namespace; the stored rows."""
    work = new_work_dir(spark, "source_table")
    return loads.load_source_table(_accepted(spark, data_dir), table, _namespace(work, "patient_source"), work)


def _star_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load one table of the star schema in a new namespace; the stored rows."""
    work = new_work_dir(spark, "star_table")
    return loads.load_star_table(_accepted(spark, data_dir), table, _namespace(work, "patient_dwh"), work)


def diagnosis_rate_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of diagnosed patients for each value of every risk factor and symptom."""
    return screening.diagnosis_rate_by_factor(quality.accepted_rows(_patients(spark, data_dir)))


def screening_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score of patients without a diagnosis, by their likeness to diagnosed ones."""
    return screening.screening_candidates(_accepted(spark, data_dir))


def load_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Patient table of the accepted intake rows."""
    return _source_table(spark, data_dir, "Patient")


def load_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The RiskFactors table of the accepted intake rows."""
    return _source_table(spark, data_dir, "RiskFactors")


def load_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Symptoms table of the accepted intake rows."""
    return _source_table(spark, data_dir, "Symptoms")


def load_tumor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Tumor table of the accepted intake rows."""
    return _source_table(spark, data_dir, "Tumor")


def load_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Treatment table of the accepted intake rows."""
    return _source_table(spark, data_dir, "Treatment")


def load_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Outcome table of the accepted intake rows."""
    return _source_table(spark, data_dir, "Outcome")


def rejoin_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table rebuilt from the six normalised tables."""
    work = new_work_dir(spark, "rejoin")
    source = _namespace(work, "patient_source")
    loads.source_schema_load(_patients(spark, data_dir), source, location=work)
    return warehouse.rejoin_normalised(loads.read_normalised(spark, source))


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient dimension, keyed by patient id order."""
    return _star_table(spark, data_dir, "DimPatient")


def dim_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk-factor dimension of observed combinations."""
    return _star_table(spark, data_dir, "DimRiskFactors")


def dim_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The symptom dimension of observed combinations."""
    return _star_table(spark, data_dir, "DimSymptoms")


def dim_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The treatment dimension of observed types."""
    return _star_table(spark, data_dir, "DimTreatment")


def fact_patient_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient health fact with its four dimension keys."""
    return _star_table(spark, data_dir, "FactPatientHealth")


def star_survival_by_treatment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients, mean survival and mean burden per treatment type and stage."""
    star = warehouse.star_schema(_accepted(spark, data_dir))
    return warehouse.star_survival_by_treatment(star["FactPatientHealth"], star["DimTreatment"])


def _namespace(work: str, prefix: str) -> str:
    return f"{prefix}_{work.rsplit('/', 1)[-1][:12]}"


def source_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normalised tables into a new namespace; row count per table."""
    work = new_work_dir(spark, "source_schema")
    return loads.source_schema_load(_patients(spark, data_dir), _namespace(work, "patient_source"),
                                    location=work)


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the normalised tables, then the star schema; row count per star table."""
    work = new_work_dir(spark, "star_schema")
    source_ns = _namespace(work, "patient_source")
    loads.source_schema_load(_patients(spark, data_dir), source_ns, location=f"{work}/source")
    return loads.star_schema_load(spark, source_ns, _namespace(work, "patient_dwh"),
                                  location=f"{work}/warehouse")


# ----------------------------------------------------------------- audit


def audit_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 newest audit entries, newest first."""
    return audit_ops.audit_recent(read_audit(spark, data_dir))


def bulk_change_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account, table, action and day groups with more than ten changes."""
    return audit_ops.bulk_change_alert(read_audit(spark, data_dir))


def audit_changes_by_table_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily change volume per changed table and action."""
    return audit_ops.audit_changes_by_table_day(read_audit(spark, data_dir))


def patient_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change history of every patient key in the audit trail."""
    return audit_ops.patient_change_history(read_audit(spark, data_dir), _patients(spark, data_dir))


def flagged_patient_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged patients with their recorded changes."""
    return audit_ops.flagged_patient_changes(_results(spark, data_dir), read_audit(spark, data_dir))


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients logged as deleted but present, or logged as existing but missing."""
    return audit_ops.audit_reconciliation(read_audit(spark, data_dir), _patients(spark, data_dir))


def account_security_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes, bulk changes, failed sign-ins, exports and lockout of every account."""
    return audit_ops.account_security_review(read_audit(spark, data_dir), read_activity(spark, data_dir))


# ------------------------------------------------- deliveries over time


def _episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.anomaly_lifecycle(history.dated_records(read_deliveries(spark, data_dir)))


def anomaly_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each patient's anomaly first appeared, and when a later record cleared it."""
    return _episodes(spark, data_dir)


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies opened, cleared and open at the end of every month."""
    return history.anomaly_trend(_episodes(spark, data_dir), read_deliveries(spark, data_dir))


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, unusable records and new, changed and unchanged patients of each delivery."""
    deliveries = read_deliveries(spark, data_dir)
    return history.delivery_report(deliveries, history.dated_records(deliveries))


def edits_before_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last audit entry about a patient before each of its anomalies."""
    return history.edits_before_anomalies(_episodes(spark, data_dir), read_audit(spark, data_dir))


# -------------------------------------------------------------- activity


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard sessions split after more than 900 idle seconds."""
    return activity.activity_sessions(read_activity(spark, data_dir))


def login_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts locked by three failed sign-ins in a row."""
    return activity.login_lockouts(read_activity(spark, data_dir))


def session_summary_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, events, failed sign-ins and longest session per account."""
    return activity.session_summary_by_user(read_activity(spark, data_dir))


def sanitize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed account names without the sign-in form's forbidden characters."""
    from patientlens.functions.scalars import sanitize_text as clean
    return read_activity(spark, data_dir).select("EventID", "UserName",
                                                 clean("UserName").alias("Cleaned"))


# ------------------------------------------------------ outputs and jobs


def _embedded_database(work: str) -> str:
    return f"jdbc:derby:memory:{work.rsplit('/', 1)[-1]};create=true"


# ------------------------------------------------------------- streaming


def stream_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the intake file through the five fixed rules; the appended results."""
    work = new_work_dir(spark, "stream_flags")
    source = monitors.stream_table(spark, data_dir, STAGING_SCHEMA, "patient_records.parquet")
    monitors.stream_anomaly_flags(source, f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink")


def stream_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide patients from the six normalised tables that the streaming load keeps, quarantine included."""
    work = new_work_dir(spark, "stream_source")
    for keep, table in ((source_load.stream_source_tables, "source"), (source_load.stream_staged_rows, "staged")):
        source = monitors.stream_table(spark, data_dir, STAGING_SCHEMA, "patient_records.parquet")
        keep(source, f"{work}/{table}", f"{work}/{table}_checkpoint")
    source_load.refresh_quarantine(spark, f"{work}/staged", f"{work}/quarantine")
    return warehouse.rejoin_normalised(source_load.read_source_tables(spark, f"{work}/source"))


def stream_current_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries; the anomalies of each patient's newest record."""
    work = new_work_dir(spark, "stream_current")
    source = monitors.stream_table(spark, data_dir, current_anomalies.DELIVERY_SCHEMA, "patient_deliveries.parquet")
    current_anomalies.stream_current_anomalies(source, f"{work}/results", f"{work}/checkpoint")
    return current_anomalies.read_current_anomalies(spark, f"{work}/results")


def stream_bulk_change_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-change groups kept by the streaming audit monitor."""
    work = new_work_dir(spark, "stream_bulk")
    source = monitors.audit_stream(spark, data_dir, "audit_trail.parquet")
    monitors.stream_bulk_change_counts(source, f"{work}/sink", f"{work}/checkpoint")
    return monitors.read_bulk_change_alert(spark, f"{work}/sink")


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions kept by the streaming sessionizer."""
    work = new_work_dir(spark, "stream_sessions")
    source = monitors.activity_stream(spark, data_dir, "user_activity.parquet")
    monitors.stream_activity_sessions(source, f"{work}/log", f"{work}/sink", f"{work}/checkpoint")
    return monitors.read_activity_sessions(spark, f"{work}/sink")


def stream_login_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lockouts reported by the streaming detector."""
    work = new_work_dir(spark, "stream_lockouts")
    source = monitors.activity_stream(spark, data_dir, "user_activity.parquet")
    monitors.stream_login_lockouts(source, f"{work}/log", f"{work}/sink", f"{work}/checkpoint")
    return monitors.read_login_lockouts(spark, f"{work}/sink")


