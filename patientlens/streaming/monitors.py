"""Structured Streaming versions of the intake flags and the audit/activity monitors.

Every stream keeps its progress in a checkpoint folder, so a stopped job
restarts where it stopped and no micro-batch is lost or counted twice:

* ``stream_anomaly_flags`` is stateless: each arriving intake row is checked
  against the five fixed rules and appended to a file sink, whose commit log
  makes the output exactly-once.
* ``stream_bulk_change_alert`` drops copies of an entry across batches with
  streaming de-duplication on ``LogID`` and keeps daily counts per group in the
  state store; each batch's changed groups are written under their batch id,
  and the latest value of each group is the result.
* ``stream_activity_sessions`` and ``stream_login_lockouts`` accept events of
  any lateness.  Each micro-batch appends the new events (copies removed
  against everything stored) to an event log bucketed by account, then
  recomputes, with the batch operators, only the part of the touched
  accounts' results that the new events can change.  Outputs are written per
  batch id with dynamic partition overwrite, so replaying a batch after a
  restart rewrites the same files instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from patientlens.operators import activity, rules
from patientlens.schemas import ACTIVITY_SCHEMA, AUDIT_SCHEMA
from patientlens.sources.files import is_folder
from patientlens.sources.intake import rename_positional

USER_BUCKETS = 64


def stream_table(spark: SparkSession, folder: str, schema: T.StructType,
                 file_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder`` (optionally filtered by name).

    If ``file_glob`` names a folder, as a table of many files is, its files are streamed.
    """
    reader = spark.readStream.schema(schema)
    if file_glob and is_folder(spark, f"{folder}/{file_glob}"):
        folder = f"{folder}/{file_glob}"
    elif file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_stream(writer, available_now: bool):
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_anomaly_flags(intake: DataFrame, sink: str, checkpoint: str,
                         available_now: bool = True):
    """Append rows matching the five fixed rules (1, 2, 3, 4, 6) to a Parquet sink."""
    flagged = rules.detect_anomalies(rename_positional(intake), rules=rules.FIXED_RULES)
    writer = (flagged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return run_stream(writer, available_now)


def stream_bulk_change_counts(audit: DataFrame, sink: str, checkpoint: str,
                              available_now: bool = True):
    """Keep distinct-entry counts per (account, table, action, day) as entries arrive."""
    counts = (audit.dropDuplicates(["LogID"])
              .groupBy("ActionBy", "TableName", "ActionType",
                       F.to_date("ActionDate").alias("ChangeDate"))
              .agg(F.count(F.lit(1)).alias("ChangeCount")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(sink))

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, available_now)


def latest_per_key(published: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The value columns of each key from the newest batch that wrote it."""
    newest = published.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_bulk_change_alert(spark: SparkSession, sink: str, threshold: int = 10) -> DataFrame:
    counts = latest_per_key(spark.read.parquet(sink),
                            ["ActionBy", "TableName", "ActionType", "ChangeDate"], ["ChangeCount"])
    return (counts.filter(F.col("ChangeCount") > threshold)
            .select("ActionBy", "TableName", "ActionType", "ChangeDate",
                    F.col("ChangeCount").cast("bigint").alias("ChangeCount"))
            .orderBy(F.desc("ChangeDate"), "ActionBy", "TableName", "ActionType"))


def _user_bucket() -> F.Column:
    return F.pmod(F.xxhash64("UserName"), F.lit(USER_BUCKETS)).cast("int")


def _stored_events(spark: SparkSession, log: str) -> DataFrame | None:
    try:
        return spark.read.parquet(log)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _incremental_by_user(activity_stream: DataFrame, log: str, sink: str, checkpoint: str,
                         refresh, available_now: bool):
    """Run ``refresh(new_events, history, published)`` per micro-batch for the touched accounts.

    ``new_events`` are this batch's events not seen before, ``history`` every
    stored event of the touched account buckets, ``published`` the earlier
    output of those buckets (or None).  What ``refresh`` returns is written
    under the batch id, replacing an earlier attempt of the same batch.
    """
    spark = activity_stream.sparkSession
    columns = [f.name for f in ACTIVITY_SCHEMA.fields]

    def publish(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*columns).distinct().withColumn("_ub", _user_bucket())
        batch_buckets = [r[0] for r in fresh.select("_ub").distinct().collect()]
        stored = _stored_events(spark, log)
        if stored is not None:
            # Copies of an event share its account, so only the batch's buckets are read.
            earlier = (stored.filter((F.col("epoch") < batch_id) & F.col("_ub").isin(batch_buckets))
                       .select("EventID"))
            fresh = fresh.join(earlier, "EventID", "left_anti")
        # One file per account bucket and batch keeps the log's file count bounded.
        (fresh.repartition("_ub").withColumn("epoch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch", "_ub").parquet(log))
        new = spark.read.parquet(log).filter(F.col("epoch") == batch_id)
        buckets = [r[0] for r in new.select("_ub").distinct().collect()]
        if not buckets:
            return
        history = (spark.read.parquet(log)
                   .filter(F.col("_ub").isin(buckets) & (F.col("epoch") <= batch_id)))
        published = _stored_events(spark, sink)
        if published is not None:
            published = published.filter((F.col("epoch") < batch_id) & F.col("_ub").isin(buckets))
        out = refresh(new.select(*columns), history.select(*columns), published)
        (out.withColumn("_ub", _user_bucket()).repartition("_ub").withColumn("epoch", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch", "_ub").parquet(sink))

    writer = (activity_stream.writeStream.foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, available_now)


def _valid_sessions(published: DataFrame) -> DataFrame:
    """Published sessions not replaced by a later batch.

    A batch republishes an account's sessions from its ``_cut`` on, so a row
    stands unless a later batch of the same account cut at or before its start.
    """
    cuts = published.select("UserName", "epoch", "_cut").distinct()
    later = Window.partitionBy("UserName").orderBy("epoch").rowsBetween(1, Window.unboundedFollowing)
    cuts = cuts.withColumn("_later_cut", F.min("_cut").over(later)).drop("_cut")
    return (published.join(cuts, ["UserName", "epoch"])
            .filter(F.col("_later_cut").isNull() | (F.col("SessionStart") < F.col("_later_cut")))
            .drop("_later_cut"))


def _session_refresh(gap_seconds: int):
    gap = F.expr(f"INTERVAL '{int(gap_seconds)}' SECOND")

    def refresh(new: DataFrame, history: DataFrame, published: DataFrame | None) -> DataFrame:
        # Sessions ending more than one gap before an account's earliest new
        # event cannot change; everything from the first session that can is
        # recomputed from the stored events.
        first_new = new.groupBy("UserName").agg(F.min("EventTime").alias("_t0"))
        if published is None:
            cuts = first_new.select("UserName", F.col("_t0").alias("_cut"))
        else:
            near = (_valid_sessions(published).join(first_new, "UserName")
                    .filter(F.col("SessionEnd") >= F.col("_t0") - gap)
                    .groupBy("UserName").agg(F.min("SessionStart").alias("_near")))
            cuts = first_new.join(near, "UserName", "left").select(
                "UserName", F.least(F.col("_t0"), F.coalesce("_near", "_t0")).alias("_cut"))
        recent = (history.join(cuts, "UserName")
                  .filter(F.col("EventTime") >= F.col("_cut")).drop("_cut"))
        sessions = activity.activity_sessions(recent, gap_seconds)
        return sessions.join(cuts, "UserName")

    return refresh


def stream_activity_sessions(activity_stream: DataFrame, log: str, sink: str, checkpoint: str,
                             gap_seconds: int = activity.DEFAULT_GAP_SECONDS,
                             available_now: bool = True):
    """Sessionize arriving activity; late events, however late, merge or split sessions.

    Each batch recomputes only the sessions of the touched accounts that can
    change: those from the first session ending within one gap of the
    account's earliest new event.
    """
    return _incremental_by_user(activity_stream, log, sink, checkpoint,
                                _session_refresh(gap_seconds), available_now)


def read_activity_sessions(spark: SparkSession, sink: str) -> DataFrame:
    return (_valid_sessions(spark.read.parquet(sink))
            .select("UserName", "SessionStart", "SessionEnd", "Events"))


def _latest_user_rows(published: DataFrame) -> DataFrame:
    """Rows of each account's newest recomputation."""
    newest = published.groupBy("UserName").agg(F.max("epoch").alias("epoch"))
    return published.join(newest, ["UserName", "epoch"])


def _lockout_refresh(limit: int):
    def refresh(new: DataFrame, history: DataFrame, published: DataFrame | None) -> DataFrame:
        key = F.struct("EventTime", "EventID")
        first_new = (activity.login_attempts(new).groupBy("UserName")
                     .agg(F.min(key).alias("_t0")))
        if published is None:
            affected = first_new
        else:
            # A lock set before every new attempt is final: nothing lifts it.
            current = _latest_user_rows(published).select("UserName", "LockedAt", "LockEventID")
            affected = (first_new.join(current, "UserName", "left")
                        .filter(F.col("LockedAt").isNull()
                                | (F.struct(F.col("LockedAt").alias("EventTime"),
                                            F.col("LockEventID").alias("EventID")) > F.col("_t0")))
                        .select("UserName", "_t0"))
        attempts = activity.login_attempts(history).join(affected, "UserName")
        # A success resets the run, so attempts from the last success before
        # the earliest new attempt on decide the lock.
        restart = (attempts.filter(F.col("Success") & (key < F.col("_t0")))
                   .groupBy("UserName").agg(F.max(key).alias("_from")))
        recent = (attempts.join(restart, "UserName", "left")
                  .filter(F.col("_from").isNull() | (key >= F.col("_from")))
                  .select("UserName", "EventTime", "EventID", "Success",
                          F.lit("login").alias("Action")))
        locks = activity.login_lockouts(recent, limit)
        return affected.select("UserName").join(locks, "UserName", "left")

    return refresh


def stream_login_lockouts(activity_stream: DataFrame, log: str, sink: str, checkpoint: str,
                          limit: int = activity.DEFAULT_FAILURE_LIMIT,
                          available_now: bool = True):
    """Report each account as soon as it has ``limit`` failed sign-ins in a row.

    Accounts already locked before all of a batch's attempts are left alone;
    others are recomputed from their last success before the new attempts.
    """
    return _incremental_by_user(activity_stream, log, sink, checkpoint,
                                _lockout_refresh(limit), available_now)


def read_login_lockouts(spark: SparkSession, sink: str) -> DataFrame:
    return (_latest_user_rows(spark.read.parquet(sink)).filter(F.col("LockedAt").isNotNull())
            .select("UserName", "LockedAt", "LockEventID"))


def audit_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, AUDIT_SCHEMA, file_glob, max_files_per_trigger)


def activity_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, folder, ACTIVITY_SCHEMA, file_glob, max_files_per_trigger)
