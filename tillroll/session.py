"""Session settings the job relies on, and where it keeps its outputs.

Outputs (marts, quarantine, ledger log, snapshots, stream checkpoints) live under
one warehouse root: ``tillroll.warehouse.dir`` if set, else a ``tillroll`` folder
under the session's ``spark.sql.warehouse.dir``, which on a cluster is shared
storage. Checkpoints go to the session's ``spark.checkpoint.dir``; only when that
is unset does the job choose a folder under the warehouse root.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings for large runs: adaptive execution re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions; UTC
# keeps dates and months independent of the cluster's time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Keep encryption keys (hex literals) out of plan text and logs.
    "spark.sql.redaction.string.regex": "[0-9a-fA-F]{32,}",
}


def build_session(master: str | None = None, app_name: str = "tillroll", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    explicit = spark.conf.get("tillroll.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/tillroll"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse only if unset."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    chosen = f"{warehouse_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def run_time(spark: SparkSession) -> dt.datetime:
    """The run's single clock reading: ``tillroll.run.time`` (ISO-8601, UTC) if
    set, else now, truncated to the second."""
    text = spark.conf.get("tillroll.run.time", None)
    if text:
        t = dt.datetime.fromisoformat(text)
        t = t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    else:
        t = dt.datetime.now(dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(microsecond=0)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the warehouse root for one invocation."""
    return f"{warehouse_root(spark)}/{purpose}/{uuid.uuid4().hex}"


@contextmanager
def at_most(spark: SparkSession, setting: str, number: int) -> Iterator[None]:
    """Keep a numeric session setting from being above ``number`` for a while."""
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), number)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Cuts the lineage where a result feeds several branches of a plan, so the
    work upstream (CSV parse, star join) runs once, and a lost executor only
    costs a re-read of shared storage.
    """
    folder = f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
