"""Where jobs keep what they write: stored tables, reports, models, stream state.

Jobs that store results take an explicit folder. When none is given they use a
fresh folder under the session's ``spark.checkpoint.dir``, the shared folder a
cluster names for checkpoints, so output survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster the folder must be named in ``spark.checkpoint.dir``; without
    it this raises. A local-mode session (one machine, so its disk is the
    shared storage) that names none gets a fresh folder, set as its
    checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no shared folder for job output: set spark.checkpoint.dir on the session "
                "or pass an explicit output folder"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="termsift-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A new folder for one run of ``job`` under ``base`` or the checkpoint root."""
    root = (base or checkpoint_root(spark)).rstrip("/")
    return f"{root}/termsift/{job}/{uuid.uuid4().hex}"
