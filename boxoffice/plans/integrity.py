"""Integrity checks of the warehouse: required columns, unique keys, foreign keys.

Spark's Parquet tables enforce none of the declared constraints, so each
check is a job returning a DataFrame of violations, and a load is published
only when ``assert_publishable`` finds every count at zero.

Each check reads a table once: the columns under test are unpivoted into
(column, value) rows and grouped together, so one scan and one shuffle of
partial counts serves all columns of a table.  Foreign keys are checked on
the distinct key values of the fact (pre-aggregated map-side) against the
dimension keys with an anti join, never on raw fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.plans.reports import CALENDAR_CTE_SQL
from boxoffice.warehouse import Warehouse

# Tables counted by ``table_row_count``.
COUNTED_TABLES = ("fact_ticket_sales", "dim_customer", "dim_showing", "dim_channel", "dim_promotion", "ticket_feed")


class IntegrityError(RuntimeError):
    """Raised when a load has violations and must not be published."""


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _pairs(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Unpivot ``columns`` into (column_name, key_value bigint) rows."""
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("key_value")) for c in columns]
    return df.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def check_not_null(spark: SparkSession, source, required: dict[str, tuple[str, ...]] = S.REQUIRED) -> DataFrame:
    """One row per required column, zeros included: the number of rows where it is NULL."""
    wh = Warehouse.open(spark, source)
    parts = []
    for table, cols in required.items():
        counts = wh.table(table).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], list(cols), "column_name", "null_count").select(
                F.lit(table).alias("table_name"), "column_name", "null_count"
            )
        )
    return _union(parts)


def unique_columns(wh: Warehouse) -> dict[str, tuple[str, ...]]:
    """Declared unique columns, plus the fact's surrogate key when the fact stores one."""
    cols = dict(S.UNIQUE)
    if "fact_id" in wh.fact.columns:
        cols["fact_ticket_sales"] = ("fact_id",)
    return cols


def check_unique(spark: SparkSession, source, unique: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Values occurring in two or more rows of a primary or unique key column; NULLs never collide."""
    wh = Warehouse.open(spark, source)
    parts = []
    for table, cols in (unique or unique_columns(wh)).items():
        repeated = (
            _pairs(wh.table(table), cols)
            .where(F.col("key_value").isNotNull())
            .groupBy("column_name", "key_value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
        parts.append(repeated.select(F.lit(table).alias("table_name"), "column_name", "key_value", "occurrences"))
    return _union(parts)


def dimension_keys(wh: Warehouse) -> DataFrame:
    """(column_name, key_value) for every key the fact's foreign keys may hold."""
    parts = [
        wh.table(dim).select(F.lit(fact_col).alias("column_name"), F.col(dim_col).cast("bigint").alias("key_value"))
        for fact_col, (dim, dim_col) in S.FOREIGN_KEYS.items()
    ]
    return _union(parts).distinct()


def check_foreign_keys(spark: SparkSession, source) -> DataFrame:
    """Fact key values with no row in their dimension, with the number of fact rows holding each.

    A date key matches a real day of the calendar range and a time key a
    five-minute slot; the other keys match their dimension's key column.
    """
    wh = Warehouse.open(spark, source)
    fact_keys = (
        _pairs(wh.fact, tuple(S.FOREIGN_KEYS))
        .where(F.col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    # A left join with a match marker, rather than an anti join: Catalyst pushes anti joins below
    # aggregates, which would probe every exploded fact row instead of each distinct key once.
    known = dimension_keys(wh).withColumn("__known", F.lit(True))
    return (
        fact_keys.join(known, ["column_name", "key_value"], "left")
        .where(F.col("__known").isNull())
        .select("column_name", "key_value", "row_count")
    )


def _checked_columns(spark: SparkSession, wh: Warehouse) -> DataFrame:
    rows = [(t, "not_null", c) for t, cols in S.REQUIRED.items() for c in cols]
    rows += [(t, "unique", c) for t, cols in unique_columns(wh).items() for c in cols]
    rows += [("fact_ticket_sales", "foreign_key", c) for c in S.FOREIGN_KEYS]
    return spark.createDataFrame(rows, "table_name string, check_name string, column_name string")


def warehouse_integrity_report(spark: SparkSession, source) -> DataFrame:
    """Violations per table, check and column, zeros included.

    ``not_null`` counts NULL rows, ``unique`` counts values held by two or more
    rows, and ``foreign_key`` counts fact rows without a dimension match.
    """
    wh = Warehouse.open(spark, source)
    found = _union(
        [
            check_not_null(spark, wh).select("table_name", F.lit("not_null").alias("check_name"), "column_name",
                                             F.col("null_count").alias("violations")),
            check_unique(spark, wh).groupBy("table_name", "column_name").agg(F.count(F.lit(1)).alias("violations"))
            .select("table_name", F.lit("unique").alias("check_name"), "column_name", "violations"),
            check_foreign_keys(spark, wh).groupBy("column_name").agg(F.sum("row_count").alias("violations"))
            .select(F.lit("fact_ticket_sales").alias("table_name"), F.lit("foreign_key").alias("check_name"),
                    "column_name", "violations"),
        ]
    )
    keys = ["table_name", "check_name", "column_name"]
    return _checked_columns(spark, wh).join(found, keys, "left").select(
        *keys, F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def assert_publishable(report: DataFrame) -> None:
    """Raise ``IntegrityError`` if any check of an integrity report found a violation."""
    bad = report.where(F.col("violations") > 0).limit(20).collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name} {r.check_name}={r.violations}" for r in bad)
        raise IntegrityError(f"load has integrity violations: {detail}")


def table_row_count(spark: SparkSession, source, tables: tuple[str, ...] = COUNTED_TABLES) -> DataFrame:
    """Rows per table, repeated rows and rows full of NULLs counted."""
    wh = Warehouse.open(spark, source)
    return _union(
        [wh.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
         for t in tables]
    )


# ---------------------------------------------------------------------------
# Independent statements in DuckDB SQL, spelled out per column from the rules.
# ---------------------------------------------------------------------------

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {t}"
    for t, cols in S.REQUIRED.items()
    for c in cols
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS key_value, COUNT(*) AS occurrences "
    f"FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for t, cols in S.UNIQUE.items()
    for c in cols
)

# Valid clock keys: every five-minute slot of the day as hhmmss.
_CLOCK_CTE_SQL = """
clock AS (
  SELECT CAST((m // 60) * 10000 + (m % 60) * 100 AS INTEGER) AS time_key FROM range(0, 1440, 5) AS t(m)
)"""

_FK_TARGETS = {
    "date_key": "SELECT date_key AS k FROM calendar",
    "time_key": "SELECT time_key AS k FROM clock",
    "customer_key": "SELECT customer_key AS k FROM dim_customer",
    "promotion_key": "SELECT promotion_key AS k FROM dim_promotion",
    "channel_key": "SELECT channel_key AS k FROM dim_channel",
    "showing_key": "SELECT showing_key AS k FROM dim_showing",
}

_FK_ORPHANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(f.{c} AS BIGINT) AS key_value, COUNT(*) AS row_count "
    f"FROM fact_ticket_sales f WHERE f.{c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM ({q}) d WHERE d.k = f.{c}) GROUP BY f.{c}"
    for c, q in _FK_TARGETS.items()
)

CHECK_FOREIGN_KEYS_SQL = f"WITH {CALENDAR_CTE_SQL},{_CLOCK_CTE_SQL}\n{_FK_ORPHANS_SQL}"

_CHECKED_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, 'not_null' AS check_name, '{c}' AS column_name" for t, cols in S.REQUIRED.items() for c in cols]
    + [f"SELECT '{t}', 'unique', '{c}'" for t, cols in S.UNIQUE.items() for c in cols]
    + [f"SELECT 'fact_ticket_sales', 'foreign_key', '{c}'" for c in S.FOREIGN_KEYS]
)

WAREHOUSE_INTEGRITY_REPORT_SQL = f"""
WITH {CALENDAR_CTE_SQL},{_CLOCK_CTE_SQL},
checked AS ({_CHECKED_SQL}),
nn AS ({CHECK_NOT_NULL_SQL}),
uq AS ({CHECK_UNIQUE_SQL}),
fk AS ({_FK_ORPHANS_SQL}),
found AS (
  SELECT table_name, 'not_null' AS check_name, column_name, null_count AS violations FROM nn
  UNION ALL
  SELECT table_name, 'unique', column_name, COUNT(*) FROM uq GROUP BY table_name, column_name
  UNION ALL
  SELECT 'fact_ticket_sales', 'foreign_key', column_name, SUM(row_count) FROM fk GROUP BY column_name
)
SELECT c.table_name, c.check_name, c.column_name, CAST(coalesce(f.violations, 0) AS BIGINT) AS violations
FROM checked c LEFT JOIN found f
  ON f.table_name = c.table_name AND f.check_name = c.check_name AND f.column_name = c.column_name
"""

TABLE_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}" for t in COUNTED_TABLES
)
