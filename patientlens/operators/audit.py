"""Audit-trail reports: newest entries, bulk changes, change volume and history.

The exported audit trail repeats some entries as exact copies (same ``LogID``),
so every report counts distinct ``LogID`` values.  Counting distinct ids per
group is planned by Spark as an aggregation on (group, LogID) followed by one on
the group, both with map-side combining, so a busy account or table is spread
over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientlens.operators.activity import login_lockouts, unique_events
from patientlens.schemas import AUDIT_COLUMNS


def unique_entries(audit: DataFrame) -> DataFrame:
    """One row per ``LogID``: repeated rows of an entry are identical copies.

    ``distinct`` is a hash aggregate with map-side combining, cheaper than a
    key-only ``dropDuplicates``, which sorts.
    """
    return audit.select(*AUDIT_COLUMNS).distinct()


def audit_recent(audit: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest entries by ``ActionDate``, ties by ``LogID``, newest first.

    Only the two ordering columns are de-duplicated; the ``n`` newest pairs are
    then joined back to their rows.
    """
    order = [F.desc("ActionDate"), F.desc("LogID")]
    newest = (audit.select("ActionDate", "LogID").distinct().orderBy(*order).limit(n)
              .toDF("_date", "_id"))
    rows = audit.join(F.broadcast(newest), audit["LogID"].eqNullSafe(newest["_id"])
                      & audit["ActionDate"].eqNullSafe(newest["_date"]), "left_semi")
    return unique_entries(rows).orderBy(*order).limit(n)


def change_date() -> F.Column:
    """Calendar date of the stored ``ActionDate`` (no time-zone shift)."""
    return F.to_date(F.col("ActionDate")).alias("ChangeDate")


def bulk_change_groups(audit: DataFrame) -> DataFrame:
    """Distinct entries per (account, table, action, day)."""
    return (audit.groupBy("ActionBy", "TableName", "ActionType", change_date())
            .agg(F.count_distinct("LogID").alias("ChangeCount")))


def bulk_change_alert(audit: DataFrame, threshold: int = 10) -> DataFrame:
    """Groups with more than ``threshold`` changes on one day, newest day first."""
    return (bulk_change_groups(audit)
            .filter(F.col("ChangeCount") > threshold)
            .select("ActionBy", "TableName", "ActionType", "ChangeDate",
                    F.col("ChangeCount").cast("bigint").alias("ChangeCount"))
            .orderBy(F.desc("ChangeDate"), "ActionBy", "TableName", "ActionType"))


def audit_changes_by_table_day(audit: DataFrame) -> DataFrame:
    """Daily distinct changes, accounts and patients per changed table and action."""
    return (unique_entries(audit)
            .groupBy(change_date(), "TableName", "ActionType")
            .agg(F.count(F.lit(1)).alias("Changes"),
                 F.count_distinct("ActionBy").alias("Actors"),
                 F.count_distinct("PatientKey").alias("PatientsTouched"))
            .select("ChangeDate", "TableName", "ActionType",
                    *[F.col(c).cast("bigint").alias(c)
                      for c in ("Changes", "Actors", "PatientsTouched")])
            .orderBy("ChangeDate", "TableName", "ActionType"))


def _changes_per_patient(audit: DataFrame) -> DataFrame:
    return (unique_entries(audit).filter(F.col("PatientKey").isNotNull())
            .groupBy("PatientKey")
            .agg(F.count(F.lit(1)).alias("Changes"),
                 F.count_if(F.col("ActionType") == "DELETE").alias("Deletes"),
                 F.count_distinct("ActionBy").alias("Actors"),
                 F.min("ActionDate").alias("FirstChange"),
                 F.max("ActionDate").alias("LastChange")))


def patient_change_history(audit: DataFrame, patients: DataFrame) -> DataFrame:
    """Per patient key: changes, deletes, accounts, first and last change, still known."""
    known = (patients.filter(F.col("ID").isNotNull()).select(F.col("ID").alias("PatientKey"))
             .distinct().withColumn("KnownPatient", F.lit(True)))
    return (_changes_per_patient(audit).join(known, "PatientKey", "left")
            .select(F.col("PatientKey").cast("bigint").alias("PatientKey"),
                    *[F.col(c).cast("bigint").alias(c) for c in ("Changes", "Deletes", "Actors")],
                    "FirstChange", "LastChange",
                    F.coalesce("KnownPatient", F.lit(False)).alias("KnownPatient")))


def flagged_patient_changes(anomalies: DataFrame, audit: DataFrame) -> DataFrame:
    """Flagged patients with the number of rules they hit and their recorded changes."""
    flagged = (anomalies.filter(F.col("PatientID").isNotNull())
               .groupBy("PatientID")
               .agg(F.count_distinct("AnomalyType").alias("RuleCount")))
    changes = _changes_per_patient(audit).withColumnRenamed("PatientKey", "PatientID")
    return (flagged.join(changes, "PatientID", "left")
            .select(F.col("PatientID").cast("bigint").alias("PatientID"),
                    F.col("RuleCount").cast("int").alias("RuleCount"),
                    F.coalesce(F.col("Changes"), F.lit(0)).cast("bigint").alias("Changes"),
                    F.coalesce(F.col("Actors"), F.lit(0)).cast("bigint").alias("Actors"),
                    F.col("LastChange")))


def audit_reconciliation(audit: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients whose last logged change disagrees with the intake.

    The last entry about a patient is the newest by ``ActionDate``, then ``LogID``.  Copies of an entry
    don't change it.
    """
    last = (audit.filter((F.col("TableName") == "Patient") & F.col("PatientKey").isNotNull())
            .groupBy("PatientKey").agg(F.max(F.struct("ActionDate", "LogID", "ActionType")).alias("last")))
    present = patients.filter("ID IS NOT NULL").select(F.col("ID").alias("PatientKey")).distinct().withColumn("_present", F.lit(True))
    deleted, there = F.col("last.ActionType") == "DELETE", F.col("_present").isNotNull()
    finding = F.when(deleted & there, "deleted_but_present").when(~deleted & ~there, "logged_but_missing")
    return (last.join(present, "PatientKey", "left").withColumn("Finding", finding).filter("Finding IS NOT NULL")
            .select("PatientKey", "Finding", F.col("last.ActionType").alias("LastAction"),
                    F.col("last.ActionDate").alias("LastChange"), F.col("last.LogID").alias("LastLogID")))


def account_security_review(audit: DataFrame, activity: DataFrame) -> DataFrame:
    """Per account: changes, bulk-change groups, failed sign-ins, exports, lockout and changes after it.

    Every part is summed up per account before the parts meet, so a busy account is one row there.
    """
    locked = login_lockouts(activity).select(F.col("UserName").alias("Account"), "LockedAt")
    later = (audit.select(F.col("ActionBy").alias("Account"), "LogID", "ActionDate").join(locked, "Account")
             .filter(F.col("ActionDate") > F.col("LockedAt")))
    failed = (F.col("Action") == "login") & ~F.col("Success")
    parts = [
        audit.groupBy(F.col("ActionBy").alias("Account")).agg(F.count_distinct("LogID").alias("Changes")),
        bulk_change_alert(audit).groupBy(F.col("ActionBy").alias("Account")).agg(F.count("*").alias("BulkGroups")),
        unique_events(activity).groupBy(F.col("UserName").alias("Account")).agg(
            F.count_if(failed).alias("FailedLogins"), F.count_if(F.col("Action") == "export").alias("Exports")),
        locked,
        later.groupBy("Account").agg(F.count_distinct("LogID").alias("ChangesAfterLock")),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    total = {c: F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("Changes", "BulkGroups", "FailedLogins", "Exports", "ChangesAfterLock")}
    last = total.pop("ChangesAfterLock")
    return every.groupBy("Account").agg(*total.values(), F.max("LockedAt").alias("LockedAt"), last)
