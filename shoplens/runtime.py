"""Where jobs put the tables they write.

Jobs that persist output (the event table, quarantine, streaming state and
sinks) write under the shared folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent and Spark runs in
local mode (tests, a laptop) is a fresh local folder created and registered
as the checkpoint directory. Every run takes a new, uniquely named
sub-folder, so no job overwrites or deletes data it did not create.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a "
            "folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="shoplens-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run's output, under the checkpoint root."""
    root = checkpoint_root(spark)
    return _join(root, f"shoplens-{purpose}-{uuid.uuid4().hex[:12]}")


def _join(root: str, name: str) -> str:
    if ":" in root.split("/", 1)[0]:
        return root.rstrip("/") + "/" + name
    return os.path.join(root, name)
