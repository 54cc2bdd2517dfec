"""Session settings and the shared work folder.

Jobs that write (batch outputs, commit logs, streaming checkpoints, exported
tables) place them under the folder the cluster names in
``spark.checkpoint.dir``; on a cluster that folder is on shared storage, so
any executor can read what another wrote and a restarted job finds its state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. They are SQL settings that can be changed on a
# running session; a caller's explicit choice for the others is kept.
JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or set on the context).

    Without one, a folder in the warehouse, which all executors share as well.
    """
    jsc = spark.sparkContext
    root = jsc.getCheckpointDir()
    if not root:
        root = jsc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    if jsc.getCheckpointDir() is None:
        jsc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared checkpoint folder.

    A new run id gives a fresh folder; passing the id of an earlier run gives
    its folder back, which is how a stopped job resumes.
    """
    run_id = run_id or uuid.uuid4().hex
    return _join(checkpoint_root(spark), "termscope", job, run_id)


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists in the storage it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def apply_job_settings(spark: SparkSession) -> None:
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)
