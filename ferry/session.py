"""Session settings and the shared work folder.

Jobs that cut lineage (page numbering) or keep streaming state need a folder
every executor can reach.  The cluster names it in ``spark.checkpoint.dir``;
the library reads that setting and never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every ferry job relies on: UTC wall clock for text timestamps,
# adaptive execution for runtime re-planning and skew splitting, JSON objects
# with repeated keys accepted (RFC 8259 allows them), batches for Python
# workers bounded in bytes, since texts may be long, and checkpoints deleted
# once no DataFrame uses them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "ferry",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def bound_python_batches(spark: SparkSession) -> None:
    """Limit the bytes of a batch that goes to a Python worker, in a session not built here."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(name, RECOMMENDED_CONF[name])


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent, a folder below the session's warehouse
    directory (the cluster's shared table storage) is used instead.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ferry_work"
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared work folder."""
    return f"{work_dir(spark)}/ferry-{label}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared work folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(work_dir(spark) + "/rdd-checkpoints")
