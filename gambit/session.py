"""Session helpers: shared scratch folders and lineage cuts.

Jobs that write intermediate results or checkpoints use the folder the session
names in ``spark.checkpoint.dir``. On a cluster that folder must be shared
storage; only a local session without one gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating one only for local sessions."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for checkpoints"
        )
    root = tempfile.mkdtemp(prefix="gambit-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    for folders in _open_scopes:
        folders.append(path)
    return path


_open_scopes: list[list[str]] = []


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders made inside the block at its end, also when it fails.

    What the block returns must not read them.
    """
    folders: list[str] = []
    _open_scopes.append(folders)
    try:
        yield
    finally:
        _open_scopes.remove(folders)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in a new folder under the checkpoint root and read it back.

    The written table survives executor loss, and later stages start from it
    instead of recomputing the plan. One write job, unlike an RDD checkpoint,
    which computes an unpersisted plan twice.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that local-only helpers can use plain paths."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
