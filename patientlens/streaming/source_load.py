"""Keeping the normalised patient tables right while deliveries arrive.

Two streams read the intake, each with progress of its own:

* ``stream_source_tables`` stores one row of every patient id, and whether another one differed from it.
  A micro-batch is compared with the stored rows of its patients.  A patient with one version is loaded
  if it passes the type checks.  As soon as another version arrives, the id conflicts and leaves all six
  tables, however late that is.  Neither the order nor the batches in which rows arrive matter, and a
  batch that is repeated after a restart only meets copies of its own rows.
* ``stream_staged_rows`` stores the rows as they arrive, from which the quarantine follows.

A micro-batch writes only the patients that it touched, for all six tables (see ``changes``).
``compact`` merges the batches so far, to keep reading fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientlens.functions.scalars import to_decimal
from patientlens.operators import quality
from patientlens.schemas import CANONICAL_COLUMNS, DECIMAL_TYPES, RISK_FACTOR_COLUMNS, SYMPTOM_COLUMNS
from patientlens.sources import snapshots
from patientlens.sources.intake import rename_positional
from patientlens.streaming import changes
from patientlens.streaming.monitors import run_stream

TABLE_COLUMNS = {
    "Patient": ["Country", "Age", "Gender"],
    "RiskFactors": list(RISK_FACTOR_COLUMNS),
    "Symptoms": list(SYMPTOM_COLUMNS),
    "Tumor": ["TumorSize", "CancerStage"],
    "Treatment": ["TreatmentType", "CostUSD"],
    "Outcome": ["SurvivalRate", "EconomicBurden", "EarlyDiagnosis", "Diagnosis"],
}
# Besides the six tables, what later batches are compared with.
TABLES = {table: ["Loaded", *columns] for table, columns in TABLE_COLUMNS.items()} | {"Known": ["Row", "Conflict"]}


def patient_versions(rows: DataFrame, known: DataFrame | None) -> DataFrame:
    """``ID``, the smallest ``Row`` of each patient in ``rows``, and whether there is a ``Conflict`` with another one.

    ``known`` has the same for patients that arrived before.
    """
    versions = rows.filter("ID IS NOT NULL").select("ID", F.struct(*CANONICAL_COLUMNS).alias("Row"), F.lit(False).alias("Conflict"))
    if known is not None:
        touched = versions.select("ID").distinct()
        versions = versions.unionByName(known.withColumnRenamed("PatientID", "ID").join(touched, "ID", "left_semi"))
    single, others = quality.split_by_id(versions)
    differs = F.max("Conflict") | ~F.min("Row").eqNullSafe(F.max("Row"))
    return single.select("ID", "Row", "Conflict").unionByName(
        others.groupBy("ID").agg(F.min("Row").alias("Row"), differs.alias("Conflict")))


def patient_changes(versions: DataFrame) -> DataFrame:
    """From ``patient_versions``: whether each patient is loaded, and with which values."""
    rows = versions.select("Row.*", "Row", "Conflict")
    rows = rows.withColumn("Loaded", ~F.col("Conflict") & (F.size(quality.type_violations()) == 0))
    decimals = {c: F.when(F.col("Loaded"), to_decimal(c, *kind)) for c, kind in DECIMAL_TYPES.items()}
    rows = rows.withColumns(decimals).withColumnsRenamed({"ID": "PatientID", "OralCancerDiagnosis": "Diagnosis"})
    values = [c for columns in TABLE_COLUMNS.values() for c in columns]
    return rows.select(F.col("PatientID").cast("bigint").alias("PatientID"), "Loaded", "Row", "Conflict",
                       *(F.when(F.col("Loaded"), F.col(c)).alias(c) for c in values))


def stream_source_tables(intake: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Keep the six tables below ``folder`` up to date with the intake stream."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = changes.read_newest(spark, folder, {"Known": TABLES["Known"]})["Known"] if changes.visible_versions(spark, folder) else None
        changes.write_batch(patient_changes(patient_versions(batch, known)), folder, batch_id, TABLES)

    writer = rename_positional(intake).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def stream_staged_rows(intake: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Keep every intake row below ``folder``."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        changes.write_batch(batch, folder, batch_id)

    writer = rename_positional(intake).writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def read_source_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six tables after the same batch, without the patients that were withdrawn."""
    newest = changes.read_newest(spark, folder, {table: TABLES[table] for table in TABLE_COLUMNS})
    return {table: rows.filter("Loaded").drop("Loaded") for table, rows in newest.items()}


def compact(spark: SparkSession, folder: str) -> None:
    """Merge the batches of the six tables so far; see ``changes.compact``."""
    changes.compact(spark, folder, TABLES)


def read_staged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every intake row so far, copies included."""
    return spark.read.parquet(*(snapshots.version_path(folder, name) for name in changes.visible_versions(spark, folder)))


def refresh_quarantine(spark: SparkSession, staged: str, quarantine: str) -> DataFrame:
    """Replace the quarantine table: distinct rows that can't be loaded, with ``Copies`` and ``Reasons``."""
    return snapshots.replace_table(quality.rejected_rows(read_staged_rows(spark, staged)), quarantine)
