"""Session settings the jobs rely on, and the shared folder for their outputs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings for a session that runs these jobs. UTC is the zone of message timestamps;
# the library itself never depends on the session zone, but printed timestamps then
# read as UTC. AQE re-plans joins and shuffle partitions from measured sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tickstream", master: str | None = None, **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` (dots written as underscores)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **{k.replace("_", "."): v for k, v in conf.items()}}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared ``spark.checkpoint.dir``.

    Outputs that other jobs or a restart must find (result folders, quarantine tables,
    stream checkpoints) live there, never on one machine's local disk.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return "/".join([base.rstrip("/"), *parts])


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for the files of one run, so no run reads what another wrote."""
    return shared_dir(spark, "tickstream", f"{name}-{uuid.uuid4().hex}")


@contextmanager
def _shuffles_freed(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, whose shuffle files Spark deletes as soon as an action on it has ended.

    Otherwise they stay until the driver happens to collect garbage, so the steps of a long
    job fill the disks together.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting, None)
    conf.set(setting, "true")
    try:
        # A frame keeps the setting that it was made under.
        yield df.select("*")
    finally:
        conf.unset(setting) if before is None else conf.set(setting, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in a new shared folder, for results that later steps read."""
    path = run_dir(df.sparkSession, name)
    with _shuffles_freed(df) as rows:
        rows.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, for plans that use it twice.

    Spark cannot share one computation between two branches of a plan that prune it
    differently, so an expensive intermediate (decoded and aggregated records) would be
    computed once per branch. Checkpointing it runs it once, keeps it safe from lost
    executors and cuts the lineage. The session needs ``spark.checkpoint.dir``.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    with _shuffles_freed(df) as rows:
        return rows.checkpoint(eager=True)
