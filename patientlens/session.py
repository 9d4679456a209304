"""Spark session settings and shared storage locations.

The library never picks a machine-local folder for data it writes on a
cluster.  Intermediate and published tables go below the shared folder that
the cluster names in ``spark.checkpoint.dir``; only when that setting is unset
(a laptop or a test) does the library fall back to Spark's own warehouse
folder and register it as the checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a deployment should carry; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streams that count or compare keep a row for each key; on disk it may outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "patientlens",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, setting one if unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    fallback = f"{warehouse}/_patientlens_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/patientlens/{purpose}/{uuid.uuid4().hex}"


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet below the shared folder and read it back.

    This cuts the lineage: later steps read the stored rows (with column
    pruning and filter push-down) instead of recomputing them, and a lost
    executor costs a re-read, not a recomputation of everything upstream.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


SECRET_CONF = "spark.patientlens.maskingSecret"


def masking_secret(spark: SparkSession) -> str:
    """The deployment's masking secret, from ``spark.patientlens.maskingSecret``; it must be set."""
    secret = spark.conf.get(SECRET_CONF, None)
    if not secret:
        raise RuntimeError(f"set {SECRET_CONF} to a secret; pseudonyms can be reversed with it")
    return secret
