"""Where jobs keep their intermediate and output files.

Jobs that write (exports, tables, streaming checkpoints) need a folder that
every executor can reach.  That folder is the cluster's
``spark.checkpoint.dir``.  Only on a local master, where one machine is the
whole cluster, is a private temporary folder an acceptable fallback.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    If it is unset and the master is local, a fresh temporary folder is made
    and installed as the checkpoint folder.  On a cluster an unset folder is
    an error: a machine-local path would not be visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="eventscope-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return f"{shared_dir(spark)}/eventscope/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of ``path`` if it is on the local file system."""
    if path.startswith("file:"):
        path = path[len("file:") :]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
