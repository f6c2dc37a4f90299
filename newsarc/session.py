"""Where jobs keep the tables they write.

Jobs that cut lineage or keep state (the ingested archive, merged partial counts,
streaming checkpoints, checkpointed rounds of iterative jobs) write under the shared
folder the cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session.  Only when a session has no checkpoint folder at all is one set, under the
session's warehouse folder (a shared location on a cluster, a local folder in a
local session), so that ``DataFrame.checkpoint()`` works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _context_dir(spark: SparkSession) -> str | None:
    ctx_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    return str(ctx_dir.get()).rstrip("/") if ctx_dir.isDefined() else None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set from its settings if the context has none yet."""
    current = _context_dir(spark)
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    target = conf.rstrip("/") if conf else spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return _context_dir(spark) or target


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir``, else the context's checkpoint folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    return ensure_checkpoint_dir(spark)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared folder, unique to this run."""
    return f"{shared_dir(spark)}/newsarc/{purpose}-{uuid.uuid4().hex[:12]}"


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand rows to Python ``rows`` at a time, unless the session has a number of its own.

    An executor holds a batch several times over, on both sides, so Spark's 10,000 whole texts fill much of its memory.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
