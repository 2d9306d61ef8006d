"""The warehouse as a set of named DataFrames.

A ``Warehouse`` maps the table names of the star schema to DataFrames.  It
can be opened from a folder of Parquet tables (``<folder>/<table>.parquet``),
from a catalog namespace, or assembled from DataFrames in memory.  Tables the
source does not store (the calendar and the clock are fully defined by
parameters) are built on demand.

Jobs receive a warehouse or anything ``Warehouse.open`` accepts, so the same
report code runs on generated, stored and streamed data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from boxoffice import schema as S
from boxoffice.functions import calendar as cal

# Largest measured size, in bytes, of the dimension columns that a job broadcasts.
BROADCAST_MAX_BYTES = 128 << 20


class Warehouse:
    """Named tables of the ticket warehouse plus its calendar range."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame] | None = None,
        folder: str | None = None,
        namespace: str | None = None,
        start: str = S.DEFAULT_START,
        end: str = S.DEFAULT_END,
        broadcast_max_bytes: int = BROADCAST_MAX_BYTES,
    ):
        self.spark = spark
        self.broadcast_max_bytes = broadcast_max_bytes
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self.folder = folder.rstrip("/") if folder else None
        self.namespace = namespace
        self.start = start
        self.end = end
        self._sizes: dict[tuple[str, ...], int] = {}

    @classmethod
    def open(cls, spark: SparkSession, source: Warehouse | str | Mapping[str, DataFrame], **kw) -> Warehouse:
        """A warehouse from a folder path, a ``catalog:<namespace>`` name, a dict, or a warehouse."""
        if isinstance(source, Warehouse):
            return source
        if isinstance(source, Mapping):
            return cls(spark, tables=source, **kw)
        if source.startswith("catalog:"):
            return cls(spark, namespace=source.split(":", 1)[1], **kw)
        return cls(spark, folder=source, **kw)

    def with_tables(self, **tables: DataFrame) -> Warehouse:
        """A copy with some tables replaced."""
        merged = dict(self._tables)
        merged.update(tables)
        copy = Warehouse(self.spark, merged, self.folder, self.namespace, self.start, self.end, self.broadcast_max_bytes)
        copy._sizes = {k: v for k, v in self._sizes.items() if k[0] not in tables}
        return copy

    def path(self, name: str) -> str:
        if not self.folder:
            raise ValueError("warehouse has no folder")
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The named table: given, stored, or (calendar and clock) built from parameters."""
        if name not in self._tables:
            self._tables[name] = self._load(name)
        return self._tables[name]

    def _load(self, name: str) -> DataFrame:
        built = name in ("dim_date", "dim_time")
        try:
            if self.namespace:
                return self.spark.table(f"{self.namespace}.{name}")
            if self.folder:
                return self.spark.read.parquet(self.path(name))
            if not built:
                raise KeyError(f"warehouse has no table {name}")
        except AnalysisException:
            if not built:
                raise
        from boxoffice.plans import dimensions

        if name == "dim_date":
            return dimensions.dim_date(self.spark, self.start, self.end)
        return dimensions.dim_time(self.spark)

    def broadcast_bytes(self, name: str, *cols: str) -> int:
        """The size of the table's columns as broadcast rows: 8 bytes a value and 16 a row, and the bytes of texts.

        Measured once per warehouse object.
        """
        key = (name, *cols)
        if key not in self._sizes:
            table = self.table(name).select(*cols)
            texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, kind in table.dtypes if kind == "string"]
            row = sum(texts, F.lit(16 + 8 * len(cols)).cast("long"))
            self._sizes[key] = table.agg(F.coalesce(F.sum(row), F.lit(0))).first()[0]
        return self._sizes[key]

    def fits_broadcast(self, name: str, *cols: str) -> bool:
        """Whether these columns of a dimension were measured at or below ``broadcast_max_bytes`` and may be broadcast."""
        return self.broadcast_bytes(name, *cols) <= self.broadcast_max_bytes

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_ticket_sales")

    def sales(self, years: tuple[int, int] | None = None, fact: DataFrame | None = None) -> DataFrame:
        """Fact rows whose date_key is a real day of the calendar range, with their sale-date parts.

        Adds ``sale_date``, ``year_num`` (int), ``month_num`` (int) and
        ``week_start`` (the Monday on or before the sale date).  The key is
        decoded by column expressions, so there is no join: a key that names
        no real day, or a day outside the calendar range, is dropped.  The
        range (narrowed to ``years`` when given) is also applied to the raw
        ``date_key``, which reaches the Parquet scan as a pushed filter and
        prunes row groups.
        """
        fact = self.fact if fact is None else fact
        first, last = str(self.start), str(self.end)
        lo_key, hi_key = int(first.replace("-", "")), int(last.replace("-", ""))
        if years is not None:
            lo, hi = years
            lo_key, hi_key = max(lo_key, lo * 10000 + 101), min(hi_key, hi * 10000 + 1231)
        if S.FACT_PARTITION in fact.columns:
            # A fact laid out by sale year: prune whole year folders as well.
            fact = fact.where(F.col(S.FACT_PARTITION).between(lo_key // 10000, hi_key // 10000))
        # Inside the key range, a key that names a real day is a day of the calendar range.
        return (
            fact.where(F.col("date_key").between(lo_key, hi_key) & cal.date_key_valid("date_key"))
            .withColumn("sale_date", cal.date_of_valid_key("date_key"))
            .withColumn("year_num", F.floor(F.col("date_key") / 10000).cast("int"))
            .withColumn("month_num", (F.floor(F.col("date_key") / 100) % 100).cast("int"))
            .withColumn("week_start", cal.week_start("sale_date"))
        )

