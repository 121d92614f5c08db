"""Shared storage for job outputs, stream checkpoints and lineage cuts.

A cluster names one folder that every executor can reach in
``spark.checkpoint.dir``. Jobs write their outputs, stream checkpoints and
materialised intermediates below it, never to a machine-local folder, so that a
lost executor can be replaced without losing state.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, the same for every application that names it.

    It is the value of ``spark.checkpoint.dir``; Spark's own checkpoints go to a folder of
    the application below it. Only a ``local[...]``
    master, where driver and executors share one machine, may fall back to a new
    folder of its own; a cluster without the setting is an error.
    """
    sc = spark.sparkContext
    found = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not found and sc.master.startswith("local"):
        found = tempfile.mkdtemp(prefix="tessera-shared-")
    if not found:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def job_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for ``job`` below the shared folder (reruns reuse it)."""
    return "/".join([shared_dir(spark), "tessera", job, *parts])


def input_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder of ``job`` for one input folder: a rerun replaces its own result alone."""
    return job_dir(spark, job, hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16])


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` below the shared folder, never reused."""
    return job_dir(spark, job, uuid.uuid4().hex)


def write_parquet_replacing(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, replacing what the folder held, and read it back.

    The returned DataFrame reads the stored files, so it is exactly what was
    written and does not recompute ``df``. A rerun leaves one copy.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder.

    Used where a plan would otherwise grow every round (iterative graph jobs) or
    where a value must be computed exactly once (random nonces, positions after a
    range sort). Reliable checkpoints survive executor loss; local ones do not.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
