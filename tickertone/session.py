"""Spark session defaults and the shared working folder.

Jobs that write stage tables, checkpoints or streaming state put them under the
folder the cluster names in ``spark.checkpoint.dir``: on a cluster that is shared
storage every executor can reach, so a lost executor never loses written output.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every job expects: UTC for all date arithmetic, ANSI SQL,
#: adaptive execution with partition coalescing and skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tickertone",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode session
    without that setting gets a fresh folder of its own, which is then also made
    the session's checkpoint folder; a cluster session without it is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark adds a random folder for each session; state must outlive it.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="tickertone-")
    sc.setCheckpointDir(folder)
    return folder


def output_dir(spark: SparkSession, job: str) -> str:
    """A new folder for the tables that one run of a job writes, so earlier results stay readable."""
    return os.path.join(shared_dir(spark), "tickertone", job, uuid.uuid4().hex)


def source_output_dir(spark: SparkSession, job: str, source: str) -> str:
    """Folder for a job whose written state belongs to one input (a keyed table, a stream).

    Runs over the same input share the folder, so they resume or merge idempotently;
    runs over another input get their own.
    """
    place = source if "://" in source else os.path.abspath(source)
    return os.path.join(shared_dir(spark), "tickertone", job, hashlib.sha1(place.encode()).hexdigest()[:12])
