"""Reading the patient intake and naming its columns.

The intake arrives as one wide 25-column table.  Columns are named either by
position (the stored header text is ignored) or by mapping staging names to
canonical names.  Both give the canonical layout of ``schemas.INTAKE_SCHEMA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientlens.schemas import (
    ACTIVITY_SCHEMA, AUDIT_SCHEMA, CANONICAL_COLUMNS, INTAKE_SCHEMA,
    STAGING_TO_CANONICAL,
)


class IntakeLayoutError(ValueError):
    """The intake does not have the 25-column layout."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def rename_positional(raw: DataFrame) -> DataFrame:
    """Name the columns by position with the canonical names.

    Any stored header text is ignored; an input of another width is rejected.
    Values are cast to the canonical types, which is a no-op when the stored
    types already match.
    """
    if len(raw.columns) != len(CANONICAL_COLUMNS):
        raise IntakeLayoutError(
            f"intake has {len(raw.columns)} columns, expected {len(CANONICAL_COLUMNS)}"
        )
    renamed = raw.toDF(*CANONICAL_COLUMNS)
    return renamed.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in INTAKE_SCHEMA.fields]
    )


def rename_staging(staging: DataFrame,
                   mapping: dict[str, str] | None = None) -> DataFrame:
    """Map staging names to canonical names by name and return the canonical layout."""
    mapping = STAGING_TO_CANONICAL if mapping is None else mapping
    renamed = staging.withColumnsRenamed(
        {k: v for k, v in mapping.items() if k in staging.columns}
    )
    missing = [c for c in CANONICAL_COLUMNS if c not in renamed.columns]
    if missing:
        raise IntakeLayoutError(f"intake lacks columns {missing}")
    return renamed.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in INTAKE_SCHEMA.fields]
    )


def read_intake(spark: SparkSession, data_dir: str, name: str = "patient_records") -> DataFrame:
    """The stored intake table named by position into the canonical layout."""
    return rename_positional(read_table(spark, data_dir, name))


def read_deliveries(spark: SparkSession, data_dir: str, name: str = "patient_deliveries") -> DataFrame:
    """Delivered records: ``LoadID``, ``LoadedAt`` and the intake's columns in the canonical layout."""
    raw = read_table(spark, data_dir, name)
    return raw.select(F.col(raw.columns[0]).cast("bigint").alias("LoadID"), F.col(raw.columns[1]).cast("timestamp_ntz").alias("LoadedAt"),
                      *(F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(raw.columns[2:], INTAKE_SCHEMA.fields, strict=True)))


def read_audit(spark: SparkSession, data_dir: str, name: str = "audit_trail") -> DataFrame:
    df = read_table(spark, data_dir, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA.fields])


def read_activity(spark: SparkSession, data_dir: str, name: str = "user_activity") -> DataFrame:
    df = read_table(spark, data_dir, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in ACTIVITY_SCHEMA.fields])
