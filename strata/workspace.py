"""Where jobs put the files they write for themselves.

Intermediate tables, checkpoints and stream state must live on storage every executor
can reach. The cluster names that folder in ``spark.checkpoint.dir``; jobs read it from
the session and create a fresh sub-folder per run, so reruns never collide and nothing
is deleted that another run made. Only a single-machine ``local`` session without the
setting gets a private temporary folder (as tests do).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _context(spark: SparkSession):
    """The SparkContext, or None on a remote (Spark Connect) session, which has none."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    A local session with neither gets a private temporary folder as its checkpoint folder;
    any other session without one is an error, since a machine-local folder would not
    survive the loss of an executor.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or (sc.getCheckpointDir() if sc else None)
    if root:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage "
            "(HDFS, S3, ...) so intermediate tables survive executor loss"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable on this session."""
    shared_root(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark)}/strata/{name}-{uuid.uuid4().hex[:12]}"
