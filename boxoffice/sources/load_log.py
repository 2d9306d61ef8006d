"""A stored table that grows by whole loads and survives a stop at any moment.

Every load writes to a new folder below ``target`` and is then entered in the
log, a table with one small row for each load. Only logged folders are part of
the table. A load that stops before its entry leaves the table as it was, and
nothing that a load has written is changed later. Loads must run one at a
time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from boxoffice.workspace import read_if_present

_ENTRY = "load_no int, folder string, last_id long"


class LoadLog:
    """The finished loads of the table in ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target

    def loads(self) -> list[Row]:
        """One row for each finished load, in order."""
        log = read_if_present(self.spark, f"{self.target}/log")
        return log.orderBy("load_no").collect() if log is not None else []

    def new_folder(self) -> str:
        """The name of a folder for the next load."""
        return f"load-{uuid.uuid4().hex[:12]}"

    def path(self, folder: str, part: str) -> str:
        return f"{self.target}/{folder}/{part}"

    def read(self, part: str, first: int = 0) -> DataFrame | None:
        """The rows of one part of all loads from number ``first``; None if there is no such load."""
        paths = [self.path(load.folder, part) for load in self.loads() if load.load_no >= first]
        return self.spark.read.parquet(*paths) if paths else None

    def finish(self, load_no: int, folder: str, last_id: int = 0) -> None:
        """Enter a written load, which makes it part of the table."""
        self.spark.createDataFrame([(load_no, folder, last_id)], _ENTRY).coalesce(1).write.mode("append").parquet(f"{self.target}/log")
