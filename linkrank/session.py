"""Where jobs keep their intermediate state, and how they clean up after themselves.

Iterative jobs cut their lineage by writing each finished step as a table.  Those
tables must live in storage that every executor and a restarted driver can reach,
so they go below the folder the cluster names in ``spark.checkpoint.dir``.  The
setting is read from the session; only a single-machine session without one gets a
local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state: ``spark.checkpoint.dir`` or the context's checkpoint dir.

    On a cluster the setting is required.  A single-machine session (``local`` master)
    without one gets a fresh folder in the machine's temp area, since there every
    task runs on that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared state folder: set spark.checkpoint.dir (or call "
                "sparkContext.setCheckpointDir) to a location every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkrank-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the shared state folder (not created yet)."""
    return f"{checkpoint_root(spark)}/linkrank-{label}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that this library created earlier in the same run.

    Callers pass only folders obtained from :func:`new_scratch_dir` or created
    below one, never a path that came from a user argument or from the data.
    """
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
