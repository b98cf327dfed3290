"""Session helpers: defaults for batch analytics, the shared checkpoint folder and
lineage cuts."""

from __future__ import annotations

import hashlib
import logging
import re
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "faultline",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and skew-join splitting on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session.

    Uses the folder already registered with the context, else ``spark.checkpoint.dir``.
    Only a local-mode session without either (tests, a laptop) gets a fresh local
    folder; on a cluster the setting must name shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        try:
            conf = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf = None
    if not conf:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running on a cluster")
        conf = tempfile.mkdtemp(prefix="faultline-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and continue from the stored copy.

    Multi-stage operators (two-level ranks, bracketed percentiles) read their input
    several times; cutting lineage at pipeline boundaries keeps plans small, avoids
    recomputation, and lets a lost executor's work be re-read instead of re-derived.
    """
    checkpoint_dir(df.sparkSession)
    # a reliable checkpoint writes in a second job; caching first lets that job read the
    # computed rows instead of computing them again
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored = cached.checkpoint(eager=True)
    cached.unpersist(blocking=False)
    return stored


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint folder for one run's intermediate tables."""
    import uuid
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_path(spark: SparkSession, name: str, source: str) -> str:
    """The same folder in every session for a job's lasting results from ``source``."""
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/{name}-{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint folder and read it back, so that each
    later step reads only the columns it needs."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


log = logging.getLogger("faultline")


def report(job: str, **counts) -> None:
    """Log a job's side counts (skipped, quarantined, ...) on the driver."""
    log.warning("%s: %s", job, ", ".join(f"{k}={v}" for k, v in counts.items()))
