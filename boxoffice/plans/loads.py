"""Loading, exporting and keying the fact table.

- ``ticket_feed_load`` / ``ticket_feed_check``: type the raw ticket export and
  list the lines a load would reject.  ``publish_feed`` is the all-or-nothing
  load: it writes nothing while any line is invalid.
- ``table_append``: append the valid feed lines under the load's explicit
  column list.  A line is known by its file and number and only new or changed
  lines are written, so a rerun after a stop, or after success, appends nothing
  twice and loses nothing.
- ``column_defaults``: a load under a column list gets the declared defaults
  for omitted columns; supplied NULLs stay NULL.
- ``tsv_export``: the fact in its headerless ten-column TSV load layout.
- ``surrogate_keys``: a dense 1-based ``fact_id`` in arrival order.
- ``csv_report_export`` / ``run_reports``: reports written as sorted CSV.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice import schema as S
from boxoffice.operators.dense_ids import dense_ids
from boxoffice.plans import reports
from boxoffice.sources import delimited, feed
from boxoffice.warehouse import Warehouse
from boxoffice.workspace import new_folder, read_if_present

LOAD_COLUMNS = S.FACT_LOAD.fieldNames()
BATCH_COLUMN = "load_batch"

# Appended feed lines lie in this many folders, dealt by file name, so that an append reads only those of its own files.
FILE_GROUPS = 1024
GROUP_COLUMN = "file_group"
APPENDED = T.StructType(
    [S.TICKET_FEED["file_name"], S.TICKET_FEED["line_no"], T.StructField("accepted", T.BooleanType()), *S.FACT_LOAD.fields]
    + [T.StructField(BATCH_COLUMN, T.IntegerType()), T.StructField(GROUP_COLUMN, T.IntegerType())]
)


class FeedRejected(RuntimeError):
    """Raised by the all-or-nothing load when any feed line is invalid."""


def ticket_feed_load(spark: SparkSession, source) -> DataFrame:
    """The valid lines of the ticket export as typed fact rows, keyed by feed line."""
    wh = Warehouse.open(spark, source)
    return feed.valid_lines(wh.table("ticket_feed"))


def ticket_feed_check(spark: SparkSession, source) -> DataFrame:
    """Every line of the ticket export that a load rejects, with its file, line number and first problem."""
    wh = Warehouse.open(spark, source)
    return feed.rejected_lines(wh.table("ticket_feed"))


def publish_feed(spark: SparkSession, feed_lines: DataFrame, target: str) -> int:
    """All-or-nothing load of a feed into a fact folder: raise ``FeedRejected`` if any line is invalid.

    Returns the number of rows the feed holds.  Nothing is written when a line
    is rejected; what earlier feeds published stays.
    """
    bad = feed.rejected_lines(feed_lines).limit(10).collect()
    if bad:
        detail = "; ".join(f"{r.file_name}:{r.line_no} {r.reason}" for r in bad)
        raise FeedRejected(f"ticket feed has invalid lines, nothing loaded: {detail}")
    append_feed(spark, feed_lines, target)
    return feed_lines.count()


def insert_columns(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Rows loaded under an explicit column list, in the table's column order.

    Listed columns are taken from ``df`` as given (NULLs stay NULL); omitted
    columns get their declared default, or NULL when none is declared.
    """
    schema = S.TABLES[table] if table != "fact_load" else S.FACT_LOAD
    defaults = S.DEFAULTS.get("fact_ticket_sales" if table == "fact_load" else table, {})
    out = []
    for field in schema.fields:
        if field.name in columns:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            value, dtype = defaults[field.name]
            out.append(F.lit(value).cast(dtype).alias(field.name))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def column_defaults(spark: SparkSession, source) -> DataFrame:
    """The fact loaded under the nine-column list without ticket_count, which then defaults to 1."""
    wh = Warehouse.open(spark, source)
    listed = [c for c in LOAD_COLUMNS if c != "ticket_count"]
    return insert_columns(wh.fact, "fact_load", listed)


def file_group() -> Column:
    """The folder for the lines of a feed file."""
    return F.pmod(F.xxhash64("file_name"), F.lit(FILE_GROUPS)).cast("int")


def newest_lines(written: DataFrame) -> DataFrame:
    """The newest state of every appended feed line."""
    state = F.max_by(F.struct("accepted", *LOAD_COLUMNS), BATCH_COLUMN).alias("state")
    return written.groupBy("file_name", "line_no").agg(state).select("file_name", "line_no", "state.*")


def appended_lines(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest state of every feed line appended to ``target``, rejected ones included; None before the first append."""
    written = read_if_present(spark, target, APPENDED)
    return None if written is None else newest_lines(written)


def append_feed(spark: SparkSession, feed_lines: DataFrame, target: str) -> None:
    """Append the feed lines that ``target`` lacks or holds in another state.

    A line is known by its file and number.  A rerun finds nothing new, later
    lines of a file are added, and a corrected line takes the place of the old
    one, also when the correction makes it invalid.  Files already written are
    never touched, and only folders that hold lines of the feed's files are read.
    """
    columns = ["file_name", "line_no", "accepted", *LOAD_COLUMNS]
    lines, written, batch = feed.parse_feed(feed_lines).select(*columns), read_if_present(spark, target, APPENDED), 0
    if written is not None:
        groups = [row[0] for row in feed_lines.select(file_group()).distinct().collect()]  # at most FILE_GROUPS numbers
        written = written.where(F.col(GROUP_COLUMN).isin(groups))
        newest, known = written.agg(F.max(BATCH_COLUMN)).first()[0], newest_lines(written)
        batch = 0 if newest is None else newest + 1
        same = [lines[name].eqNullSafe(known[name]) for name in columns]
        lines = lines.join(known, same, "left_anti")
    stored = lines.withColumn(BATCH_COLUMN, F.lit(batch)).withColumn(GROUP_COLUMN, file_group())
    stored.write.mode("append").partitionBy(GROUP_COLUMN).parquet(target)


def table_append(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """The fact table with the export's valid lines appended; rerunnable without loss or repeats.

    Only the feed's rows are written, to ``target``; the fact stays in place.
    """
    wh = Warehouse.open(spark, source)
    target = target or new_folder(spark, "fact-append")
    append_feed(spark, wh.table("ticket_feed"), target)
    appended = appended_lines(spark, target).where("accepted").select(*LOAD_COLUMNS)
    return insert_columns(wh.fact, "fact_load", LOAD_COLUMNS).unionByName(appended)


def tsv_export(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the fact as headerless ten-column TSV and return the written lines."""
    wh = Warehouse.open(spark, source)
    target = target or new_folder(spark, "fact-tsv")
    delimited.write_tsv(wh.fact, target)
    return delimited.read_tsv_lines(spark, target)


def surrogate_keys(spark: SparkSession, source) -> DataFrame:
    """Every received fact row with a dense 1-based ``fact_id`` in arrival order.

    Order: ``received_at``, then ``ticket_id``, then the remaining columns,
    NULLs first.  Identical rows take consecutive ids.
    """
    wh = Warehouse.open(spark, source)
    fact = wh.fact
    leading = ["received_at", "ticket_id"]
    order = [F.col(c).asc_nulls_first() for c in leading + [c for c in fact.columns if c not in leading]]
    keyed = dense_ids(fact, order, "fact_id")
    return keyed.select("fact_id", *fact.columns)


def report_schema(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])


def csv_report_export(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the Q11 report as sorted CSV with a header and read it back with its types."""
    report = reports.cinema_sales_rank(spark, source)
    target = target or new_folder(spark, "q11-csv")
    delimited.write_csv_report(report, target)
    return delimited.read_csv_report(spark, target, report_schema(report)).orderBy(*reports.cinema_rank_order())


def run_reports(spark: SparkSession, source, outdir: str | None = None, names: Sequence[str] | None = None) -> DataFrame:
    """Run the reports with default parameters, write each as ``<outdir>/<name>`` CSV, count rows written."""
    wh = Warehouse.open(spark, source)
    outdir = outdir or new_folder(spark, "reports")
    counts = []
    for name in names or list(reports.REPORTS):
        report = reports.REPORTS[name](spark, wh)
        path = f"{outdir}/{name}"
        delimited.write_csv_report(report, path)
        written = delimited.read_csv_report(spark, path, report_schema(report))
        counts.append(written.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("report_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------
# Independent statements in DuckDB SQL over views named after the tables.
# ---------------------------------------------------------------------------

# The ten feed fields split out of each line, with their count.
FEED_FIELDS_CTE_SQL = """
split_lines AS (
  SELECT feed_line_id, file_name, line_no, line, string_split(line, chr(9)) AS f,
         len(string_split(line, chr(9))) AS n
  FROM ticket_feed
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS ticket_id,
    CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS transaction_id,
    CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS date_key,
    CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS time_key,
    CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS customer_key,
    CASE WHEN regexp_full_match(f[6], '-?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS promotion_key,
    CASE WHEN regexp_full_match(f[7], '-?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS channel_key,
    CASE WHEN regexp_full_match(f[8], '-?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS showing_key,
    CASE WHEN regexp_full_match(f[9], '[0-9]+([.][0-9]{1,2})?') AND TRY_CAST(f[9] AS DECIMAL(38,2)) < 1000000
         THEN CAST(TRY_CAST(f[9] AS DECIMAL(38,2)) AS DECIMAL(8,2)) END AS ticket_price,
    CASE WHEN regexp_full_match(f[10], '[0-9]+') THEN TRY_CAST(f[10] AS SMALLINT) END AS ticket_count
  FROM split_lines
),
checked AS (
  SELECT *,
    CASE
      WHEN line IS NULL OR length(line) = 0 THEN 'empty line'
      WHEN n <> 10 THEN n || ' fields, expected 10'
""" + "".join(
    f"""      WHEN f[{i + 1}] = '' THEN '{c} is empty'
      WHEN f[{i + 1}] = '\\N' THEN '{c} is NULL'
      WHEN {c} IS NULL THEN '{c} is malformed or out of range'
"""
    for i, c in enumerate(LOAD_COLUMNS)
) + """    END AS reason
  FROM typed
)"""

TICKET_FEED_LOAD_SQL = f"""
WITH {FEED_FIELDS_CTE_SQL}
SELECT feed_line_id, {", ".join(LOAD_COLUMNS)} FROM checked WHERE reason IS NULL
"""

TICKET_FEED_CHECK_SQL = f"""
WITH {FEED_FIELDS_CTE_SQL}
SELECT feed_line_id, file_name, line_no, reason FROM checked WHERE reason IS NOT NULL
"""

TABLE_APPEND_SQL = f"""
WITH {FEED_FIELDS_CTE_SQL}
SELECT {", ".join(LOAD_COLUMNS)} FROM fact_ticket_sales
UNION ALL
SELECT {", ".join(LOAD_COLUMNS)} FROM checked WHERE reason IS NULL
"""

COLUMN_DEFAULTS_SQL = f"""
SELECT {", ".join(c for c in LOAD_COLUMNS if c != "ticket_count")}, CAST(1 AS SMALLINT) AS ticket_count
FROM fact_ticket_sales
"""

TSV_EXPORT_SQL = """
SELECT concat_ws(chr(9), """ + ", ".join(f"coalesce(CAST({c} AS VARCHAR), '\\N')" for c in LOAD_COLUMNS) + """) AS line
FROM fact_ticket_sales
"""

SURROGATE_KEYS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY received_at NULLS FIRST, ticket_id NULLS FIRST, transaction_id NULLS FIRST,
         date_key NULLS FIRST, time_key NULLS FIRST, customer_key NULLS FIRST, promotion_key NULLS FIRST,
         channel_key NULLS FIRST, showing_key NULLS FIRST, ticket_price NULLS FIRST, ticket_count NULLS FIRST) AS fact_id,
       ticket_id, transaction_id, date_key, time_key, customer_key, promotion_key, channel_key, showing_key,
       ticket_price, ticket_count, received_at
FROM fact_ticket_sales
"""
