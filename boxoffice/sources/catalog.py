"""Warehouse namespaces in the Spark catalog.

Tables are registered as external Parquet tables whose files live in a folder
written by the same run, so replacing a namespace only changes catalog
entries and a refresh is published by swapping which folder the names point
to, after the new folder has passed its checks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from boxoffice import schema as S


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    """Drop the namespace with all its tables and views."""
    spark.sql(f"DROP DATABASE IF EXISTS `{namespace}` CASCADE")


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE `{namespace}` LOCATION '{location}/_namespace'")


def register_table(spark: SparkSession, namespace: str, name: str, schema: T.StructType, path: str,
                   partition_by: tuple[str, ...] = ()) -> None:
    """Register ``path`` as the Parquet table ``namespace.name`` with a declared schema.

    Partition columns are storage-only integer columns appended to the schema;
    the folder's existing partitions are recovered into the catalog.
    """
    cols = _ddl(schema) + "".join(f", `{c}` int" for c in partition_by)
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE `{namespace}`.`{name}` ({cols}) USING parquet{parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE `{namespace}`.`{name}` RECOVER PARTITIONS")


def replace_namespace(spark: SparkSession, namespace: str, location: str, tables: dict[str, str],
                      partitions: dict[str, tuple[str, ...]] | None = None) -> None:
    """Point the namespace at a new set of table folders, replacing whatever it held."""
    drop_namespace(spark, namespace)
    create_namespace(spark, namespace, location)
    for name, path in tables.items():
        register_table(spark, namespace, name, S.TABLES[name], path, (partitions or {}).get(name, ()))


def ensure_fact_table(spark: SparkSession, namespace: str) -> None:
    if not spark.catalog.tableExists(f"`{namespace}`.`fact_ticket_sales`"):
        raise RuntimeError(f"schema build failed: {namespace}.fact_ticket_sales not created")
