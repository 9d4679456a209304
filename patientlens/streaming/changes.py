"""Tables keyed by patient that a stream keeps current by writing only what each micro-batch changed.

A batch writes the new rows of the patients that it touched, for all tables of a folder, and then becomes
visible in one step, so the tables always agree.  Readers take each patient's newest row.  A batch
repeated after a restart takes the place of its first attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientlens.session import materialize
from patientlens.sources import snapshots

BATCH, MERGED = "-", "~"  # in names of versions; merged ones sort behind the batches that they hold
Tables = dict[str, list[str]]  # columns of each table, besides PatientID


def _name(batch_id: int, kind: str) -> str:
    return f"{batch_id:012d}{kind}{uuid.uuid4().hex}"


def visible_versions(spark: SparkSession, folder: str) -> list[str]:
    """The newest merged version and the last attempt of every batch after it."""
    names = snapshots.complete_versions(spark, folder)
    merged = max((n for n in names if MERGED in n), default="")
    last = {n.split(BATCH)[0]: n for n in names if MERGED not in n and n > merged}
    return ([merged] if merged else []) + list(last.values())


def write_batch(rows: DataFrame, folder: str, batch_id: int, tables: Tables | None = None) -> None:
    """Write a batch's rows, dealt to ``tables`` if there are any, and let readers see them."""
    name = _name(batch_id, BATCH)
    path = snapshots.version_path(folder, name)
    if tables is None:
        rows.write.parquet(path)
    else:
        rows = materialize(rows, "changes")
        for table, columns in tables.items():
            rows.select("PatientID", *columns).write.parquet(f"{path}/{table}")
    snapshots.complete(rows.sparkSession, folder, name)


def _newest(spark: SparkSession, folder: str, names: list[str], table: str, columns: list[str]) -> DataFrame:
    paths = [f"{snapshots.version_path(folder, name)}/{table}" for name in names]
    if len(paths) == 1:  # a version has one row of each patient
        return spark.read.parquet(*paths).select("PatientID", *columns)
    version = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)  # names sort by batch
    rows = spark.read.parquet(*paths).withColumn("_version", version)
    return rows.groupBy("PatientID").agg(F.max_by(F.struct(*columns), "_version").alias("_row")).select("PatientID", "_row.*")


def read_newest(spark: SparkSession, folder: str, tables: Tables) -> dict[str, DataFrame]:
    """Each patient's newest row in every table, all after the same batch."""
    names = visible_versions(spark, folder)
    if not names:
        raise FileNotFoundError(f"nothing was loaded into {folder} yet")
    return {table: _newest(spark, folder, names, table, columns) for table, columns in tables.items()}


def compact(spark: SparkSession, folder: str, tables: Tables) -> None:
    """Merge the batches so far into one version, to keep reading fast; run it between batches, not during one.

    Streams go on as before.  The merged batches stay for readers that have begun with them.
    """
    names = visible_versions(spark, folder)
    if len(names) > 1:
        merged = _name(int(names[-1][:12]), MERGED)
        for table, columns in tables.items():
            _newest(spark, folder, names, table, columns).write.parquet(f"{snapshots.version_path(folder, merged)}/{table}")
        snapshots.complete(spark, folder, merged)
