"""Warehouse tables to and from a relational database over JDBC.

Writes go through Spark's JDBC sink in batches of ``batch_size`` rows per
statement, one connection per task.  Reads are split into ``partitions``
range queries over a numeric key column, so executors fetch disjoint key
ranges in parallel instead of one task pulling the whole table.  Rows read
back are cast to the table's declared schema, since databases widen some
types (a smallint may come back as an int).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice import schema as S

DEFAULT_BATCH_SIZE = 5_000


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = DEFAULT_BATCH_SIZE, mode: str = "overwrite") -> None:
    """Write a DataFrame to a database table in batched inserts."""
    props = dict(properties or {})
    df.write.mode(mode).option("batchsize", batch_size).jdbc(url, table, properties=props)


def read_table(spark: SparkSession, url: str, table: str, key: str, partitions: int,
               schema: T.StructType | None = None, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``partitions`` parallel range queries over ``key``.

    The key's bounds come from one small ``min``/``max`` query; they only
    shape the ranges, every row is read whatever its key.
    """
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds", properties=props)
        .collect()[0]
    )
    lo, hi = bounds
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                             numPartitions=partitions, properties=props)
    if schema is None:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def round_trip(spark: SparkSession, df: DataFrame, url: str, table: str, key: str, schema: T.StructType,
               partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Write ``df`` to ``table`` and read it back typed by ``schema``."""
    write_table(df, url, table, properties)
    return read_table(spark, url, table, key, partitions, schema, properties)


def customer_round_trip(spark: SparkSession, source, url: str, table: str = "dim_customer",
                        properties: dict | None = None) -> DataFrame:
    """The customer dimension written to a database and read back with its declared types."""
    from boxoffice.warehouse import Warehouse

    wh = Warehouse.open(spark, source)
    return round_trip(spark, wh.table("dim_customer"), url, table, "customer_key", S.DIM_CUSTOMER,
                      properties=properties)
