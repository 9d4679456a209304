"""Anomaly results that follow each patient's newest record while deliveries arrive.

The stream remembers the newest record of every patient.  A batch writes the newest record of the patients
that it touched with all rules that it matches, possibly none, which takes the place of earlier flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patientlens.operators import rules
from patientlens.schemas import INTAKE_SCHEMA, RESULT_COLUMNS, STAGING_SCHEMA
from patientlens.streaming import changes
from patientlens.streaming.monitors import run_stream

DELIVERY_SCHEMA = T.StructType([T.StructField("LoadID", T.LongType()), T.StructField("LoadedAt", T.TimestampNTZType()), *STAGING_SCHEMA.fields])
TABLES = {"Results": [*RESULT_COLUMNS[1:-1], "AnomalyTypes"]}


def stream_current_anomalies(deliveries: DataFrame, folder: str, checkpoint: str, available_now: bool = True):
    """Keep the flags of each patient's newest record below ``folder``, by the five rules without thresholds.

    The newest record has the latest ``LoadedAt``, then the highest ``LoadID``.  Older ones that arrive late
    change nothing, and neither do copies.  Records without id are left out.
    """
    named = deliveries.toDF("LoadID", "LoadedAt", *INTAKE_SCHEMA.names).filter("ID IS NOT NULL")
    newest = named.groupBy("ID").agg(F.max_by(F.struct(*INTAKE_SCHEMA.names[1:]), F.struct("LoadedAt", "LoadID")).alias("record"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        flags = rules.flag_rows(batch.select("ID", "record.*"), rules.FIXED_RULES).withColumnRenamed("ID", "PatientID")
        changes.write_batch(flags, folder, batch_id, TABLES)

    writer = newest.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run_stream(writer, available_now)


def read_current_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """One result row for each patient and rule that the patient's newest record matches."""
    rows = changes.read_newest(spark, folder, TABLES)["Results"]
    return rows.select(*RESULT_COLUMNS[:-1], F.explode("AnomalyTypes").alias("AnomalyType"))
