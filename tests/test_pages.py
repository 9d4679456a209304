"""Catalog definitions and the dashboard pages."""

import os

import pytest

from patientlens.operators import rules
from patientlens.plans import catalog, dashboard
from patientlens.sources.intake import read_audit, read_intake
from tests.conftest import data_dir


def test_catalog_tables_have_the_declared_columns(spark, scratch_dir):
    catalog.create_source_schema(spark, "ddl_source", os.path.join(scratch_dir, "ddl_source"))
    catalog.create_star_schema(spark, "ddl_star", os.path.join(scratch_dir, "ddl_star"))
    assert catalog.table_columns(spark, "ddl_source", "Tumor") == [
        "TumorID", "PatientID", "TumorSize", "CancerStage"]
    assert catalog.table_columns(spark, "ddl_star", "FactPatientHealth") == [
        "FactID", "PatientKey", "RiskKey", "SymptomKey", "TreatmentKey", "TumorSize",
        "CancerStage", "SurvivalRate", "EconomicBurden"]
    # Creating again leaves the definitions as they are.
    catalog.create_source_schema(spark, "ddl_source", os.path.join(scratch_dir, "ddl_source"))
    assert len(catalog.table_columns(spark, "ddl_source", "Outcome")) == 6


def test_security_panel_is_admin_only(spark):
    folder = data_dir("sf0.001")
    patients = read_intake(spark, folder)
    results = rules.detect_anomalies(patients)
    audit = read_audit(spark, folder)
    for role in ("analyst", "viewer", "Admin", None):
        with pytest.raises(PermissionError):
            dashboard.security_panel_report(role, results, patients, audit)
    page = dashboard.security_panel_report("admin", results, patients, audit)
    row = page.headline.first()
    assert row.RecentEntries == page.panels["audit_recent"].count() == 100
    assert row.BulkChangeGroups == page.panels["bulk_change_alert"].count()
    assert row.DuplicateIds == page.panels["duplicate_patient_alert"].count()


def test_overview_page_has_chart_data_for_every_role(spark):
    folder = data_dir("sf0.001")
    patients = read_intake(spark, folder)
    page = dashboard.role_dashboard_overview(rules.detect_anomalies(patients), patients)
    rates = {r.Role: r.RatePct for r in page.headline.collect()}
    assert set(rates) == {"admin", "analyst", "viewer"}
    assert rates["admin"] is not None and rates["analyst"] is None
    for panel in page.panels.values():
        assert {r.Role for r in panel.select("Role").distinct().collect()} == set(rates)
