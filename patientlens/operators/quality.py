"""Key and type constraints, duplicate detection and the intake quality gate.

Spark's catalog enforces neither primary keys nor stored lengths on Parquet
tables, so the constraints of the normalised schema are checked here as
operators that return the offending rows.

Every duplicate and conflict check aggregates first (per distinct row, then per
id) and joins the small per-id result back, instead of using a window over the
id: a window would pull every row of a hot id, or every NULL id, into a single
task, while the aggregation pre-combines in each task and a skewed join key is
split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientlens.functions.scalars import decimal_overflow, not_finite, text_too_long
from patientlens.schemas import CANONICAL_COLUMNS, DECIMAL_TYPES, TEXT_LIMITS
from patientlens.session import materialize

SENT_IDS = 4_000_000  # 32 MB

REASON_TOO_LONG = "too_long"
REASON_NOT_A_NUMBER = "not_a_number"
REASON_OVERFLOW = "overflow"
REASON_NULL_KEY = "null_key"
REASON_CONFLICTING_KEY = "conflicting_key"


def type_violations(text_limits=None, decimals=None) -> Column:
    """Array of (Column, Reason) structs for every stored-type violation of the row."""
    text_limits = TEXT_LIMITS if text_limits is None else text_limits
    decimals = DECIMAL_TYPES if decimals is None else decimals
    checks = []
    for name in CANONICAL_COLUMNS:
        if name in text_limits:
            checks.append((name, REASON_TOO_LONG, text_too_long(name, text_limits[name])))
        if name in decimals:
            precision, scale = decimals[name]
            checks.append((name, REASON_NOT_A_NUMBER, not_finite(name)))
            checks.append((name, REASON_OVERFLOW, decimal_overflow(name, precision, scale)))
    return F.array_compact(F.array(*[
        F.when(cond, F.struct(F.lit(col).alias("Column"), F.lit(reason).alias("Reason")))
        for col, reason, cond in checks
    ]))


def check_column_types(patients: DataFrame) -> DataFrame:
    """One row per (input row, column) whose value does not fit its stored type."""
    return (patients.select("ID", F.explode(type_violations()).alias("v"))
            .select(F.col("ID").cast("bigint").alias("ID"), "v.Column", "v.Reason"))


def check_keys(patients: DataFrame, audit: DataFrame) -> DataFrame:
    """NULL and repeated patient ids, and audit entries referring to no patient."""
    per_id = patients.groupBy("ID").agg(F.count(F.lit(1)).alias("Rows"))
    null_key = (per_id.filter(F.col("ID").isNull())
                .select(F.lit(REASON_NULL_KEY).alias("Constraint"),
                        F.lit(None).cast("bigint").alias("Key"), "Rows"))
    duplicate = (per_id.filter(F.col("ID").isNotNull() & (F.col("Rows") > 1))
                 .select(F.lit("duplicate_key").alias("Constraint"),
                         F.col("ID").alias("Key"), "Rows"))
    known = per_id.filter(F.col("ID").isNotNull()).select(F.col("ID").alias("PatientKey"))
    # Entries are counted per key before the anti-join, so a key referenced by
    # a large share of the log reaches the join as one row.
    orphans = (audit.filter(F.col("PatientKey").isNotNull())
               .groupBy("PatientKey").agg(F.count_distinct("LogID").alias("Rows"))
               .join(known, "PatientKey", "left_anti")
               .select(F.lit("orphan_key").alias("Constraint"),
                       F.col("PatientKey").alias("Key"), "Rows"))
    return (null_key.unionByName(duplicate).unionByName(orphans)
            .select("Constraint", F.col("Key").cast("bigint").alias("Key"),
                    F.col("Rows").cast("bigint").alias("Rows")))


def distinct_rows(patients: DataFrame) -> DataFrame:
    """Distinct intake rows with the number of input copies (``Copies``).

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return patients.groupBy(*patients.columns).agg(F.count(F.lit(1)).alias("Copies"))


def _versions_per_id(distinct: DataFrame) -> DataFrame:
    """Distinct rows and input rows per id (the NULL id forms one group).

    No filter sits between the distinct rows and this aggregate, so when both
    feed one plan Spark reuses the distinct rows' shuffle instead of
    recomputing it.
    """
    # Every distinct row has Copies >= 1; counting through Copies keeps the
    # count in the shared distinct-row aggregate instead of letting it be pruned.
    return distinct.groupBy("ID").agg(F.count_if(F.col("Copies") > 0).alias("Versions"),
                                      F.sum("Copies").alias("IdRows"))


def quality_gate(patients: DataFrame) -> DataFrame:
    """Every distinct intake row with its sorted rejection reasons (possibly none).

    Columns: the 25 intake columns, ``Copies`` and ``Reasons``.

    Only rows with a repeated id or none are compared in all columns: the others are distinct anyway.
    """
    single, others = split_by_id(patients)
    reasons = F.array_sort(F.array_distinct(_type_reasons()))
    judged = single.select(*CANONICAL_COLUMNS, F.lit(1).cast("bigint").alias("Copies"), reasons.alias("Reasons"))
    return judged.unionByName(judge_rows(distinct_rows(others)))


def split_by_id(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``ID`` no other row has, and all others, those without one included.

    Only the ids are counted over the whole table.  As long as few are repeated, those are sent to every
    task, so whole rows stay where they are.
    """
    repeated = materialize(rows.groupBy("ID").agg(F.count(F.lit(1)).alias("Rows"))
                           .filter("ID IS NOT NULL AND Rows > 1").select("ID"), "repeated_ids")
    repeated = sent(repeated)
    return (rows.filter("ID IS NOT NULL").join(repeated, "ID", "left_anti"),
            rows.join(repeated, "ID", "left_semi").unionByName(rows.filter("ID IS NULL")))


def sent(ids: DataFrame) -> DataFrame:
    """The ids, marked to be sent to every task if there are at most ``SENT_IDS``; what they are joined to then stays."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


def _type_reasons() -> Column:
    return F.transform(type_violations(), lambda v: v["Reason"])


def judge_rows(distinct: DataFrame) -> DataFrame:
    """``quality_gate`` for rows that are distinct already, with their ``Copies``."""
    versions = _versions_per_id(distinct).select(F.col("ID").alias("_vid"), "Versions")
    # A NULL-safe join keeps Spark from inferring an "ID is not NULL" filter on
    # the version side, so both sides share one plan for the distinct rows and
    # the shuffle behind it is computed once.
    joined = distinct.join(versions, distinct["ID"].eqNullSafe(versions["_vid"]), "left")
    key_reasons = F.array_compact(F.array(
        F.when(F.col("ID").isNull(), F.lit(REASON_NULL_KEY)),
        F.when(F.col("ID").isNotNull() & (F.col("Versions") > 1), F.lit(REASON_CONFLICTING_KEY)),
    ))
    reasons = F.array_sort(F.array_distinct(F.concat(key_reasons, _type_reasons())))
    return joined.select(*CANONICAL_COLUMNS, "Copies", reasons.alias("Reasons"))


def data_quality_gate(patients: DataFrame) -> DataFrame:
    """Distinct intake rows that cannot be loaded: id, copies and all reasons."""
    gate = quality_gate(patients)
    return (gate.filter(F.size("Reasons") > 0)
            .select(F.col("ID").cast("bigint").alias("ID"),
                    F.col("Copies").cast("bigint").alias("Copies"), "Reasons"))


def accepted_rows(patients: DataFrame) -> DataFrame:
    """Distinct intake rows that pass every check, in the canonical layout.

    Exact copies count once; rows with a NULL id, an id shared by another
    distinct row, or a stored-type violation are left out.
    """
    gate = quality_gate(patients)
    return gate.filter(F.size("Reasons") == 0).select(*CANONICAL_COLUMNS)


def rejected_rows(patients: DataFrame) -> DataFrame:
    """Distinct intake rows that fail a check, with copies and reasons (quarantine)."""
    gate = quality_gate(patients)
    return gate.filter(F.size("Reasons") > 0)


def duplicate_patient_alert(patients: DataFrame) -> DataFrame:
    """Non-NULL ids found in more than one intake row, most repeated first."""
    return (patients.filter(F.col("ID").isNotNull())
            .groupBy("ID").agg(F.count(F.lit(1)).alias("DuplicateCount"))
            .filter(F.col("DuplicateCount") > 1)
            .select(F.col("ID").cast("bigint").alias("ID"),
                    F.col("DuplicateCount").cast("bigint").alias("DuplicateCount"))
            .orderBy(F.desc("DuplicateCount"), F.asc("ID")))


def duplicate_patient_conflicts(patients: DataFrame) -> DataFrame:
    """Repeated ids with their copies and distinct versions; conflicting if versions differ."""
    versions = _versions_per_id(distinct_rows(patients))
    return (versions.filter(F.col("ID").isNotNull() & (F.col("IdRows") > 1))
            .select(F.col("ID").cast("bigint").alias("ID"),
                    F.col("IdRows").cast("bigint").alias("Copies"),
                    F.col("Versions").cast("bigint").alias("Versions"),
                    (F.col("Versions") > 1).alias("Conflicting")))
