"""What dated deliveries tell about patients over time: versions of their records, and anomalies that come and go.

A patient's records are ordered by load time.  They lie in sorted ranges of bounded size (see
``ordered``), so one patient with very many records spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientlens.operators import ordered, quality, rules
from patientlens.operators.audit import unique_entries
from patientlens.schemas import CANONICAL_COLUMNS

VALUES = CANONICAL_COLUMNS[1:]


def dated_records(deliveries: DataFrame) -> DataFrame:
    """Each patient's records in order: one for each ``LoadedAt``, that with the highest ``LoadID``.

    Copies of a record count once, and records without id are left out.
    """
    loads = deliveries.filter("ID IS NOT NULL")
    last = loads.groupBy("ID", "LoadedAt").agg(F.max("LoadID").alias("LoadID"))
    # Dropping copies sorts whole records, so they are dealt to tasks of bounded size first.
    record = ["ID", "LoadedAt", "LoadID"]
    loads = loads.repartition(loads.count() // ordered.TASK_ROWS + 1, *record)
    # Copies are equal in all columns, and rare enough to be dropped after the others are gone.
    records = loads.join(last, record, "left_semi").dropDuplicates(record)
    return ordered.in_tasks(ordered.in_ranges(records.select("ID", "LoadedAt", *VALUES), ["ID", "LoadedAt"]))


def _with_changes(records: DataFrame) -> DataFrame:
    """The records with ``_first`` and ``_changed``: a patient's first one, and those that differ from the one before."""
    values = F.struct(*VALUES)
    known = ordered.carry(records, "ID", {"_before": values}, skip_own=True)
    return known.withColumns({"_first": F.col("_before").isNull(), "_changed": ~F.col("_before").eqNullSafe(values)}).drop("_before")


def patient_history(records: DataFrame) -> DataFrame:
    """Every version of each patient's record with the period in which it held, from ``dated_records``.

    Equal records in a row are one version.  The last version has no ``ValidTo``.
    """
    versions = _with_changes(records).filter("_changed")
    dated = ordered.carry(versions, "ID", {"ValidTo": F.col("LoadedAt")}, skip_own=True, backwards=True)
    return dated.select(F.col("ID").alias("PatientID"), F.col("LoadedAt").alias("ValidFrom"), "ValidTo", *VALUES)


def anomaly_lifecycle(records: DataFrame, k: float = 2.0) -> DataFrame:
    """When each anomaly of a patient appeared and was cleared, from ``dated_records``.

    An episode is a longest run of a patient's records that match one rule.  ``ClearedAt`` is the time of
    the first record after it, if there is one.  Thresholds come from all records together.
    """
    limits = rules.thresholds(records, k)
    hits = {f"_hit_{r.number}": F.coalesce(r.predicate(limits), F.lit(False)) for r in rules.DEFAULT_RULES}
    rows = ordered.number_rows(records.select("ID", "LoadedAt", "_range", "_place", *(hit.alias(c) for c, hit in hits.items())), "_number")
    rows = ordered.carry(rows, "ID", {"_before": F.struct(*hits)}, skip_own=True)
    rows = ordered.carry(rows, "ID", {"_later": F.lit(True)}, skip_own=True, backwards=True)
    # A run ends before the next record without a hit, or behind the patient's last record.
    number = F.col("_number")
    behind = F.when(F.col("_later").isNull(), F.struct((number + 1).alias("number"), F.lit(None).cast("timestamp_ntz").alias("at")))
    rows = ordered.carry(rows, "ID", {f"_end{c}": F.when(~F.col(c), F.struct(number.alias("number"), F.col("LoadedAt").alias("at")))
                                      .otherwise(behind) for c in hits}, backwards=True)
    opened = F.array_compact(F.array(*(
        F.when(F.col(c) & ~F.coalesce(F.col(f"_before.{c}"), F.lit(False)), F.struct(F.lit(r.label).alias("type"), F.col(f"_end{c}").alias("end")))
        for r, c in zip(rules.DEFAULT_RULES, hits))))
    return rows.select("ID", "LoadedAt", "_number", F.explode(opened).alias("e")).select(
        F.col("ID").alias("PatientID"), F.col("e.type").alias("AnomalyType"), F.col("LoadedAt").alias("OpenedAt"),
        F.col("e.end.at").alias("ClearedAt"), (F.col("e.end.number") - number).alias("Records"))


def anomaly_trend(episodes: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per month and anomaly type: episodes opened, cleared, and open at the month's end.

    Months run from the first delivery's to the last one's, those without deliveries included.
    """
    def month(time: str) -> Column:
        return F.trunc(F.col(time).cast("date"), "month")

    span = deliveries.agg(F.min("LoadedAt").alias("low"), F.max("LoadedAt").alias("high")).filter("low IS NOT NULL")
    months = span.select(F.explode(F.sequence(month("low"), month("high"), F.expr("INTERVAL 1 MONTH"))).alias("Month"))
    types = F.explode(F.array(*(F.lit(r.label) for r in rules.DEFAULT_RULES))).alias("AnomalyType")
    moves = F.explode(F.array(F.struct(month("OpenedAt").alias("Month"), F.lit(1).alias("opened")),
                              F.struct(month("ClearedAt").alias("Month"), F.lit(0).alias("opened")))).alias("m")
    counts = (episodes.select("AnomalyType", moves).select("AnomalyType", "m.*").filter("Month IS NOT NULL")
              .groupBy("Month", "AnomalyType").agg(F.count_if(F.col("opened") == 1).alias("Opened"), F.count_if(F.col("opened") == 0).alias("Cleared")))
    every = months.select("Month", types).join(counts, ["Month", "AnomalyType"], "left").fillna(0, ["Opened", "Cleared"])
    so_far = Window.partitionBy("AnomalyType").orderBy("Month")  # a row per month
    return every.select("Month", "AnomalyType", "Opened", "Cleared", F.sum(F.col("Opened") - F.col("Cleared")).over(so_far).alias("OpenAtEnd"))


def delivery_report(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """What each delivery brought: records, unusable ones, and new, changed and unchanged patients.

    ``records`` are the ``dated_records`` of ``deliveries``.  Unusable records lack an id or hold a value
    that doesn't fit its stored type.
    """
    bad = F.col("ID").isNull() | (F.size(quality.type_violations()) > 0)
    loads = (deliveries.select("LoadedAt", "LoadID", bad.alias("bad")).distinct()
             .groupBy("LoadedAt").agg(F.count("*").alias("Records"), F.count_if("bad").alias("Unusable")))
    patients = _with_changes(records).groupBy("LoadedAt").agg(
        F.count_if("_first").alias("NewPatients"), F.count_if(F.col("_changed") & ~F.col("_first")).alias("ChangedPatients"),
        F.count_if(~F.col("_changed")).alias("UnchangedPatients"))
    return loads.join(patients, "LoadedAt", "left").fillna(0)


def edits_before_anomalies(episodes: DataFrame, audit: DataFrame) -> DataFrame:
    """Each episode with the last audit entry about its patient up to the time at which it opened.

    Entries and episodes are sorted together, and every episode takes the entry that it follows.
    """
    entry = F.struct("LogID", "ActionDate", "ActionBy", "TableName", "ActionType")
    edits = unique_entries(audit).filter("PatientKey IS NOT NULL").select(
        F.col("PatientKey").alias("PatientID"), F.col("ActionDate").alias("_at"), F.lit(0).alias("_order"), "LogID", entry.alias("_entry"))
    opened = episodes.select("PatientID", "AnomalyType", "OpenedAt", F.col("OpenedAt").alias("_at"), F.lit(1).alias("_order"))
    both = edits.unionByName(opened, allowMissingColumns=True)
    rows = ordered.in_tasks(ordered.in_ranges(both, ["PatientID", "_at", "_order", "LogID", "AnomalyType"]))
    found = ordered.carry(rows, "PatientID", {"_edit": F.col("_entry")}).filter("_order = 1")
    names = {"LogID": "EditLogID", "ActionDate": "EditedAt", "ActionBy": "EditedBy", "TableName": "EditedTable", "ActionType": "EditAction"}
    return found.select("PatientID", "AnomalyType", "OpenedAt", *(F.col(f"_edit.{c}").alias(name) for c, name in names.items()))
