"""Session settings and the shared folder for written tables.

Jobs that write layers or streaming checkpoints put them under the shared
folder named by ``spark.checkpoint.dir``, which every executor can reach.
The setting is read from the running session; ``build_session`` only fills
it when it is unset (local runs and tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# handling, and no web UI.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "podium",
    master: str | None = None,
    conf: dict[str, str] | None = None,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """Create or get a session with ``BASE_CONF`` plus ``conf``.

    ``checkpoint_dir`` is applied only when the cluster names none.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``)."""
    value = _configured_dir(spark)
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "written tables and streaming checkpoints"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/podium/{name}/{uuid.uuid4().hex}"
