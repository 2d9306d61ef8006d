"""Shared scratch space for jobs that write intermediate or output tables.

Jobs that must cut lineage or leave files behind (streaming checkpoints,
exported reports, appended fact tables) write below the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared by all executors,
unlike a machine-local temporary directory, so the files survive the loss of
any executor.  Every run takes a new uniquely named subfolder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session.

    A local session without one gets a fresh folder of its own; on a cluster
    the setting must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="boxoffice-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the configured checkpoint folder with the context so ``DataFrame.checkpoint`` can use it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


_made: set[str] = set()


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/boxoffice/{name}-{uuid.uuid4().hex[:12]}"
    _made.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that :func:`new_folder` named in this process; any other path is refused."""
    if folder not in _made:
        raise ValueError(f"{folder} was not made by this run")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    _made.remove(folder)


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is nothing yet; any other fault is raised.

    With a ``schema``, a folder to which only empty results were written gives no rows.
    """
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
