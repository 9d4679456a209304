"""Staging-to-source and source-to-warehouse loads.

``source_schema_load`` validates the intake once, writes the accepted rows to
the shared work folder (which cuts the lineage, so the six loads, the key
numbering and the checks all read one materialised table instead of repeating
the validation), fails if a key is NULL or repeated, and only then replaces the
six normalised tables and the quarantine.

``star_schema_load`` rebuilds the wide rows from the normalised tables, builds
the four dimensions and the fact, fails if a fact key has no parent, and then
replaces the tables.
Reruns replace every table, so they never append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientlens.operators import quality, warehouse
from patientlens.plans.catalog import (
    DEFAULT_BUCKETS, SOURCE_TABLES, STAR_TABLES, create_source_schema, create_star_schema,
    qualified,
)
from patientlens.session import materialize, new_work_dir


class LoadCheckError(RuntimeError):
    """A key check failed; the load is stopped."""


def _replace_table(spark: SparkSession, df: DataFrame, namespace: str, table: str) -> None:
    target = qualified(namespace, table)
    columns = spark.table(target).columns
    df.select(*columns).write.insertInto(target, overwrite=True)


def _counts(spark: SparkSession, namespace: str, tables) -> DataFrame:
    rows = [(t, spark.table(qualified(namespace, t)).count()) for t in tables]
    return spark.createDataFrame(rows, "TableName string, Rows bigint")


def _check_keys(accepted: DataFrame) -> None:
    """Raise unless every row has an id of its own; the six tables then agree, as all come from these rows."""
    bad = (accepted.groupBy("ID").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("ID").isNull() | (F.col("n") > 1)))
    if not bad.isEmpty():
        raise LoadCheckError("the patients to load have a NULL or repeated id")


def load_source_table(accepted: DataFrame, table: str, namespace: str, location: str | None = None,
                      buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Check the keys of the accepted rows, replace one normalised table and return what it stores."""
    spark = accepted.sparkSession
    _check_keys(accepted)
    create_source_schema(spark, namespace, location, buckets)
    rows = warehouse.LOADERS[table](accepted)
    _replace_table(spark, rows.repartition(buckets, "PatientID"), namespace, table)
    return spark.table(qualified(namespace, table))


def load_star_table(accepted: DataFrame, table: str, namespace: str, location: str | None = None) -> DataFrame:
    """Check keys, replace one table of the star schema and return what it stores."""
    spark = accepted.sparkSession
    _check_keys(accepted)
    rows = warehouse.star_schema(accepted)[table] if table == "FactPatientHealth" else warehouse.DIMENSION_LOADERS[table](accepted)
    keys = [c for c in rows.columns if c.endswith("Key")]
    if not rows.filter(" OR ".join(f"{c} IS NULL" for c in keys)).isEmpty():
        raise LoadCheckError(f"{table} has a row without a key")
    create_star_schema(spark, namespace, location)
    _replace_table(spark, rows, namespace, table)
    return spark.table(qualified(namespace, table))


def source_schema_load(patients: DataFrame, namespace: str, location: str | None = None,
                       fail_on_rejects: bool = False, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Validate the intake and load the six normalised tables and the quarantine.

    The tables are bucketed by ``PatientID``; rows are dealt to the same buckets
    once, before the first table is written.
    Returns one row per written table with its row count.
    """
    spark = patients.sparkSession
    create_source_schema(spark, namespace, location, buckets)
    gate_path = new_work_dir(spark, "quality_gate")
    quality.quality_gate(patients).write.parquet(gate_path)
    gate = spark.read.parquet(gate_path)
    rejected = gate.filter(F.size("Reasons") > 0)
    if fail_on_rejects and rejected.limit(1).count():
        raise LoadCheckError("the intake has rows that cannot be loaded")
    accepted = gate.filter(F.size("Reasons") == 0).drop("Copies", "Reasons")
    _check_keys(accepted)
    for table, df in warehouse.normalised_tables(accepted, buckets).items():
        _replace_table(spark, df, namespace, table)
    _replace_table(spark, rejected, namespace, "Quarantine")
    return _counts(spark, namespace, list(SOURCE_TABLES) + ["Quarantine"])


def read_normalised(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    return {t: spark.table(qualified(namespace, t)) for t in SOURCE_TABLES}


def star_schema_load(spark: SparkSession, source_namespace: str, namespace: str,
                     location: str | None = None) -> DataFrame:
    """Build and replace the four dimensions and the fact from the normalised tables."""
    create_star_schema(spark, namespace, location)
    wide = materialize(warehouse.rejoin_normalised(read_normalised(spark, source_namespace)),
                       "star_input")
    star = warehouse.star_schema(wide)
    if not warehouse.fact_orphans(star).isEmpty():
        raise LoadCheckError("FactPatientHealth has a key without a parent")
    for table in STAR_TABLES:
        _replace_table(spark, star[table], namespace, table)
    return _counts(spark, namespace, STAR_TABLES)
