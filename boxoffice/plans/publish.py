"""Publishing received tables as a checked, numbered warehouse.

For every received row ``warehouse_publish`` decides whether it may enter the
warehouse. A row that breaks a declared rule is set aside with the first rule
it breaks; the others are written, the fact with a dense ``fact_id`` in
arrival order. The integrity report then runs over the written files, and a
warehouse with violations is not published.

Fact keys are looked up by distinct value, not by row: the few values without
a dimension row are found on pre-aggregated keys, and the fact meets only
those. So a fact with billions of rows is neither shuffled by customer nor by
showing, and a customer with a third of all tickets costs nothing extra.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.operators.dense_ids import number_rows
from boxoffice.plans import integrity
from boxoffice.plans.generate import write_fact
from boxoffice.sources import catalog
from boxoffice.warehouse import Warehouse
from boxoffice.workspace import discard, new_folder

FACT = "fact_ticket_sales"
DIMENSIONS = ("dim_customer", "dim_showing", "dim_channel", "dim_promotion")
OUTCOMES = ("published", "not_null", "not_unique", "foreign_key")


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, conditions, F.lit(False))


def arrival_order(fact: DataFrame) -> list[Column]:
    """``received_at``, then ``ticket_id``, then the other columns, NULLs first."""
    leading = ["received_at", "ticket_id"]
    return [F.col(c).asc_nulls_first() for c in leading + [c for c in fact.columns if c not in leading]]


def judge_dimension(table: DataFrame, name: str, folder: str) -> DataFrame:
    """The dimension's rows with their ``outcome``, read from a numbered copy in ``folder``.

    Of the rows that share a value of a unique column, the one with the
    lowest surrogate key keeps it, the first one of those that share the key
    as well. This also holds where that row is set aside itself.
    """
    key = S.UNIQUE[name][0]
    table.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = table.sparkSession.read.parquet(folder)
    place = F.struct(F.col(key).isNull(), key, "__row")
    taken = []
    for column in S.UNIQUE[name]:
        holders = rows.where(F.col(column).isNotNull()).groupBy(column).agg(F.min(place)["__row"].alias(f"__first_{column}"), F.count(F.lit(1)).alias("__holders"))
        rows = rows.join(holders.where("__holders > 1").drop("__holders"), column, "left")
        taken.append(F.coalesce(F.col(f"__first_{column}") != F.col("__row"), F.lit(False)))
    missing = _any([F.col(c).isNull() for c in S.REQUIRED[name]])
    return rows.select(*table.columns, F.when(missing, "not_null").when(_any(taken), "not_unique").otherwise("published").alias("outcome"))


def mark_unknown_keys(wh: Warehouse, rows: DataFrame, name: str, folder: str) -> DataFrame:
    """Add ``name``: whether one of the six keys of a fact row has no dimension row in ``wh``.

    The unknown values are written to ``folder`` first, since each key reads them.
    """
    integrity.check_foreign_keys(wh.spark, wh.with_tables(**{FACT: rows})).write.parquet(folder)
    unknown = wh.spark.read.parquet(folder)
    columns = rows.columns
    for key in S.FOREIGN_KEYS:
        values = unknown.where(F.col("column_name") == key).select(F.col("key_value").alias(f"__value_{key}"))
        rows = rows.join(values, F.col(key) == F.col(f"__value_{key}"), "left")
    return rows.select(*columns, _any([F.col(f"__value_{key}").isNotNull() for key in S.FOREIGN_KEYS]).alias(name))


def publish_tables(spark: SparkSession, source, target: str) -> Warehouse:
    """Write the tables of ``source`` below ``target``: ``published/<table>.parquet`` and ``set_aside/<table>.parquet``.

    Set-aside rows keep all their columns and carry their ``outcome``. The
    calendar and clock tables are written beside the published ones. Raises
    :class:`~boxoffice.plans.integrity.IntegrityError` if the written
    warehouse breaks a rule.
    """
    wh = Warehouse.open(spark, source)
    published = {name: f"{target}/published/{name}.parquet" for name in (FACT, *DIMENSIONS, "dim_date", "dim_time")}
    staged = new_folder(spark, "publish")
    for name in DIMENSIONS:
        judge_dimension(wh.table(name), name, f"{staged}/numbered/{name}").write.parquet(f"{staged}/{name}")
        rows = spark.read.parquet(f"{staged}/{name}")
        rows.where("outcome = 'published'").drop("outcome").write.parquet(published[name])
        rows.where("outcome <> 'published'").write.parquet(f"{target}/set_aside/{name}.parquet")
    for name in ("dim_date", "dim_time"):
        wh.table(name).write.parquet(published[name])

    checked = Warehouse(spark, {name: spark.read.parquet(path) for name, path in published.items() if name != FACT}, start=wh.start, end=wh.end)
    marked = mark_unknown_keys(checked, wh.fact, "__unknown", f"{staged}/unknown_keys")
    missing = _any([F.col(c).isNull() for c in S.REQUIRED[FACT]])
    judged = marked.select(*wh.fact.columns, F.when(missing, "not_null").when(F.col("__unknown"), "foreign_key").otherwise("published").alias("outcome"))
    judged.where("outcome <> 'published'").write.parquet(f"{target}/set_aside/{FACT}.parquet")
    accepted, received = judged.where("outcome = 'published'").drop("outcome"), wh.fact.count()
    write_fact(number_rows(accepted, arrival_order(accepted), "fact_id", f"{staged}/fact", received), published[FACT], received)
    discard(spark, staged)

    tables = {name: spark.read.parquet(path) for name, path in published.items()}
    written = Warehouse(spark, tables | {"ticket_feed": spark.createDataFrame([], S.TICKET_FEED)}, start=wh.start, end=wh.end)
    integrity.assert_publishable(integrity.warehouse_integrity_report(spark, written))
    return written


def warehouse_publish(spark: SparkSession, source, target: str | None = None, namespace: str | None = None) -> DataFrame:
    """Publish the received tables and count the rows of each table by outcome, zeros included.

    Outcomes, of which the first that applies counts: ``not_null`` (a required
    column is NULL), ``not_unique`` (a dimension row shares a unique value
    with one of lower key), ``foreign_key`` (a fact key has no published
    dimension row), ``published``. With ``namespace``, the published tables
    also replace that namespace of the catalog.
    """
    target = target or new_folder(spark, "warehouse")
    written = publish_tables(spark, source, target)
    if namespace:
        paths = {name: f"{target}/published/{name}.parquet" for name in S.TABLES}
        catalog.replace_namespace(spark, namespace, target, paths, {FACT: (S.FACT_PARTITION,)})
    counts = []
    for name in (FACT, *DIMENSIONS):
        kept = written.table(name).select(F.lit("published").alias("outcome"))
        aside = spark.read.parquet(f"{target}/set_aside/{name}.parquet").select("outcome")
        counts.append(kept.union(aside).groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "*"))
    every = spark.createDataFrame([(name, outcome) for name in (FACT, *DIMENSIONS) for outcome in OUTCOMES], "table_name string, outcome string")
    found = reduce(DataFrame.unionByName, counts)
    return every.join(found, ["table_name", "outcome"], "left").select("table_name", "outcome", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


# ---------------------------------------------------------------------------
# The same counts in DuckDB SQL over views named after the received tables.
# ---------------------------------------------------------------------------


def _dimension_outcomes_sql(name: str) -> str:
    key = S.UNIQUE[name][0]
    missing = " OR ".join(f"{c} IS NULL" for c in S.REQUIRED[name])
    shared = " OR ".join(f"EXISTS (SELECT 1 FROM {name} lower WHERE lower.{c} = d.{c} AND lower.{key} < d.{key})" for c in S.UNIQUE[name])
    return f"judged_{name} AS (SELECT {key} AS key, CASE WHEN {missing} THEN 'not_null' WHEN {shared} THEN 'not_unique' ELSE 'published' END AS outcome FROM {name} d)"


_UNKNOWN_KEY_SQL = " OR ".join(
    f"f.{fact_key} NOT IN (SELECT key FROM judged_{dim} WHERE outcome = 'published')" for fact_key, (dim, _) in S.FOREIGN_KEYS.items() if dim in DIMENSIONS
)

WAREHOUSE_PUBLISH_SQL = f"""
WITH {", ".join(map(_dimension_outcomes_sql, DIMENSIONS))},
days AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS key FROM generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS t(d)),
slots AS (SELECT (m // 60) * 10000 + (m % 60) * 100 AS key FROM range(0, 1440, 5) AS t(m)),
judged_{FACT} AS (
  SELECT CASE WHEN {" OR ".join(f"f.{c} IS NULL" for c in S.REQUIRED[FACT])} THEN 'not_null'
              WHEN f.date_key NOT IN (SELECT key FROM days) OR f.time_key NOT IN (SELECT key FROM slots) OR {_UNKNOWN_KEY_SQL} THEN 'foreign_key'
              ELSE 'published' END AS outcome
  FROM {FACT} f
)
SELECT t.table_name, o.outcome, COUNT(j.outcome) AS row_count
FROM (VALUES {", ".join(f"('{name}')" for name in (FACT, *DIMENSIONS))}) t(table_name)
CROSS JOIN (VALUES {", ".join(f"('{outcome}')" for outcome in OUTCOMES)}) o(outcome)
LEFT JOIN ({" UNION ALL ".join(f"SELECT '{name}' AS table_name, outcome FROM judged_{name}" for name in (FACT, *DIMENSIONS))}) j
  ON j.table_name = t.table_name AND j.outcome = o.outcome
GROUP BY ALL
"""
