"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders made for sessions that name no shared folder, one per SparkContext.
_LOCAL_DIRS: dict[int, str] = {}

# Settings every job assumes: UTC times, adaptive execution with skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "churnlens", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. When a local session (a single machine or a test)
    names none, a fresh folder is created and recorded in the session so later calls agree;
    a cluster session without it is refused rather than given a machine-local folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None
    )
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
            "a machine-local folder would lose work when an executor is lost"
        )
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="churnlens-")
        spark.sparkContext.setCheckpointDir(_LOCAL_DIRS[key])
    return _LOCAL_DIRS[key]


def table_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Where ``job`` keeps its table for ``data_dir`` inside the shared folder, in every run."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), job, source)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared folder."""
    return os.path.join(shared_dir(spark), job, uuid.uuid4().hex)


# Rows that one task holds at a time when it sorts or caches whole records.
ROWS_PER_TASK = 250_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """How many tasks to deal ``rows`` records out to, so that a task's share doesn't grow with the table."""
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
