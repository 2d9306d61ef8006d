"""Appending ticket exports to a numbered fact table, with their keys checked.

The stored fact is a series of loads (see :mod:`boxoffice.sources.load_log`).
The first load numbers the received fact; every later one adds an export's
accepted lines under the ids that follow, and keeps a record of what became of
each line. So a run that stops anywhere leaves the table as it was, running it
again appends every line exactly once, and stored rows are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators.dense_ids import number_rows
from boxoffice.plans.loads import FEED_FIELDS_CTE_SQL, LOAD_COLUMNS
from boxoffice.plans.publish import FACT, arrival_order, mark_unknown_keys
from boxoffice.sources import feed
from boxoffice.sources.load_log import LoadLog
from boxoffice.warehouse import Warehouse
from boxoffice.workspace import discard, new_folder

LINE = ["file_name", "line_no", "feed_line_id"]


def new_lines(export: DataFrame, known: DataFrame | None) -> DataFrame:
    """The lines of an export that are not among the ``known`` ones, by file, number and id."""
    if known is None:
        return export
    renamed = known.select(*[F.col(name).alias(f"__{name}") for name in LINE])
    return export.join(renamed, [F.col(name).eqNullSafe(F.col(f"__{name}")) for name in LINE], "left_anti")


class NumberedFact:
    """A fact table whose rows carry ids from 1 without gaps, stored load by load below ``target``."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.log = spark, LoadLog(spark, target)

    def rows(self) -> DataFrame:
        """All stored rows with their ``fact_id``."""
        return self.log.read("fact").select("fact_id", *LOAD_COLUMNS)

    def lines(self) -> DataFrame | None:
        """What became of every line loaded so far: the line, ``outcome`` and ``fact_id``; None before the first export."""
        return self.log.read("lines", first=1)

    def start(self, fact: DataFrame) -> None:
        """Store the received fact under ids from 1 in arrival order, unless the table has been started."""
        if self.log.loads():
            return
        folder, staged, count = self.log.new_folder(), new_folder(self.spark, "numbered-fact"), fact.count()
        number_rows(fact, arrival_order(fact), "fact_id", staged, count).write.parquet(self.log.path(folder, "fact"))
        discard(self.spark, staged)
        self.log.finish(0, folder, count)

    def append(self, wh: Warehouse, export: DataFrame) -> None:
        """Judge the lines of ``export`` that no earlier load holds, and append the accepted ones.

        A line is known by its file, its number and its id. Accepted lines are
        numbered in that order; lines equal in all three take consecutive ids.
        """
        last, export = self.log.loads()[-1], new_lines(export, self.lines())
        if export.isEmpty():
            return
        staged, folder = new_folder(self.spark, "checked-feed"), self.log.new_folder()
        feed.parse_feed(export).write.parquet(f"{staged}/parsed")
        parsed = self.spark.read.parquet(f"{staged}/parsed")
        marked = mark_unknown_keys(wh, parsed, "unknown", f"{staged}/unknown_keys")
        judged = marked.withColumn("outcome", F.when(~F.col("accepted"), "malformed").when(F.col("unknown"), "unknown_key").otherwise("appended"))
        accepted = judged.where("outcome = 'appended'").select(*LINE, *LOAD_COLUMNS)
        numbered = number_rows(accepted, [F.col(name).asc_nulls_first() for name in LINE], "fact_id", f"{staged}/sorted", parsed.count(), last.last_id + 1)
        numbered.write.parquet(self.log.path(folder, "fact"))

        stored = self.spark.read.parquet(self.log.path(folder, "fact"))
        rejected = judged.where("outcome <> 'appended'").select(*LINE, "outcome", F.lit(None).cast("long").alias("fact_id"), "reason")
        appended = stored.select(*LINE, F.lit("appended").alias("outcome"), "fact_id", F.lit(None).cast("string").alias("reason"))
        appended.union(rejected).write.parquet(self.log.path(folder, "lines"))
        self.log.finish(last.load_no + 1, folder, last.last_id + stored.count())
        discard(self.spark, staged)


def checked_feed_append(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Append the ticket export to the numbered fact in ``target`` and tell what became of each of its lines.

    ``outcome`` is ``malformed`` (the feed load rejects the line),
    ``unknown_key`` (one of its six keys has no dimension row) or
    ``appended``, with the line's ``fact_id``. Where ``target`` holds no table
    yet, it is started from the received fact. Running it again, also after a
    stop, changes nothing that is stored.
    """
    wh = Warehouse.open(spark, source)
    table = NumberedFact(spark, target or new_folder(spark, "numbered-fact"))
    table.start(wh.fact)
    table.append(wh, wh.table("ticket_feed"))
    lines = table.lines()
    if lines is None:
        return spark.createDataFrame([], "feed_line_id long, outcome string, fact_id long")
    return lines.select("feed_line_id", "outcome", "fact_id")


# The outcomes in DuckDB SQL over views named after the tables.
CHECKED_FEED_APPEND_SQL = f"""
WITH {FEED_FIELDS_CTE_SQL},
days AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS k FROM generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS t(d)),
slots AS (SELECT (m // 60) * 10000 + (m % 60) * 100 AS k FROM range(0, 1440, 5) AS t(m)),
judged AS (
  SELECT *, CASE
    WHEN reason IS NOT NULL THEN 'malformed'
    WHEN date_key NOT IN (SELECT k FROM days) OR time_key NOT IN (SELECT k FROM slots)
      OR NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_key = checked.customer_key)
      OR NOT EXISTS (SELECT 1 FROM dim_promotion d WHERE d.promotion_key = checked.promotion_key)
      OR NOT EXISTS (SELECT 1 FROM dim_channel d WHERE d.channel_key = checked.channel_key)
      OR NOT EXISTS (SELECT 1 FROM dim_showing d WHERE d.showing_key = checked.showing_key) THEN 'unknown_key'
    ELSE 'appended' END AS outcome
  FROM checked
)
SELECT feed_line_id, outcome,
       CASE WHEN outcome = 'appended' THEN (SELECT COUNT(*) FROM {FACT})
         + ROW_NUMBER() OVER (PARTITION BY outcome ORDER BY file_name, line_no, feed_line_id) END AS fact_id
FROM judged
"""
