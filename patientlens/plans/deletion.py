"""Removal of single patients from everything that the loads and the detection have stored."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patientlens.operators import quality
from patientlens.plans.catalog import DEFAULT_BUCKETS, SOURCE_TABLES, qualified
from patientlens.session import materialize
from patientlens.sources.snapshots import read_table_version, replace_table


def purge_patients(ids: DataFrame, source_namespace: str, star_namespace: str, results: str,
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Remove the patients in ``ids.PatientID`` from the normalised tables, the warehouse and the results.

    Children and facts go before their patients, so no row is ever left without its parent, and a run
    that stopped between two tables is completed by the next one.  Other rows keep their values and
    keys, those without an id included.  Tables that hold none of the patients aren't rewritten.  The
    rows that stay are stored in the shared folder before a table is replaced by them.

    The catalog's tables are replaced in place: let nobody read them meanwhile.  Versions of the results
    from before the removal still hold the patients until the storage's retention policy clears them,
    and so do files in the shared folder.

    Returns ``TableName``, ``Removed`` and ``Remaining``, the numbers of rows removed and left.
    """
    spark = ids.sparkSession
    ids = materialize(ids.select("PatientID").filter("PatientID IS NOT NULL").distinct(), "purged_ids")
    counts = []

    def purge(name: str, rows: DataFrame, key: str, gone: DataFrame, replace) -> None:
        gone = quality.sent(gone.toDF(key))
        removed, total = rows.join(gone, key, "left_semi").count(), rows.count()
        if removed:
            replace(materialize(rows.join(gone, key, "left_anti").select(*rows.columns), "kept_rows"))
        counts.append((name, removed, total - removed))

    # Rows of a bucket lie together and stay so, unless the ids are too many to be sent to them.
    moved = ids.count() > quality.SENT_IDS

    def purge_table(namespace: str, table: str, key: str, gone: DataFrame = ids, bucketed: bool = False) -> None:
        name = qualified(namespace, table)
        purge(table, spark.table(name), key, gone, lambda kept: (
            kept.repartition(buckets, key) if bucketed and moved else kept).write.insertInto(name, overwrite=True))

    purge("SparkAnomalyResults", read_table_version(spark, results), "PatientID", ids, lambda kept: replace_table(kept, results))
    patients = spark.table(qualified(star_namespace, "DimPatient")).join(ids, "PatientID", "left_semi")
    purge_table(star_namespace, "FactPatientHealth", "PatientKey", patients.select("PatientKey"))
    purge_table(star_namespace, "DimPatient", "PatientID")
    for table in sorted(SOURCE_TABLES, key=lambda t: t == "Patient"):
        purge_table(source_namespace, table, "PatientID", bucketed=True)
    purge_table(source_namespace, "Quarantine", "ID")
    return spark.createDataFrame(counts, "TableName string, Removed bigint, Remaining bigint")
