"""Builders of the parameter-defined dimensions: calendar, clock, promotion, channel.

These tables are fully determined by their parameters.  They are built from
``spark.range`` or literal rows, so they are small, deterministic and need no
input data; the calendar and clock sizes are known before the job runs, which
is what lets joins broadcast them safely.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.functions import calendar as cal

# Promotion rows: (promotion_key, promotion_id, description, discount, dated).
# Key 1 is the no-promotion member with no id and no validity dates.
PROMOTIONS = [
    (1, None, "No Promotion", "0.00", False),
    (2, 1, "Discount", "10.00", True),
    (3, 2, "Student", "15.00", True),
    (4, 3, "Weekend Deal", "12.50", True),
]

# Channel attribute domains, in key order.
PAY_METHODS = ["Cash", "Card", "BenefitPay", "ApplePay", "GooglePay"]
SYSTEMS = ["iOS", "Android", "Web"]
BROWSERS = ["Chrome", "Safari", "Firefox", "Edge"]


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def calendar_days(start: str | dt.date = S.DEFAULT_START, end: str | dt.date = S.DEFAULT_END) -> int:
    """Number of rows of the calendar for an inclusive range (0 if reversed)."""
    return max((_as_date(end) - _as_date(start)).days + 1, 0)


def date_series(spark: SparkSession, start: str | dt.date, end: str | dt.date, name: str = "full_date") -> DataFrame:
    """Every day of an inclusive range as one date column; empty when start is after end."""
    first = _as_date(start)
    return spark.range(calendar_days(start, end)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name)
    )


def dim_date(spark: SparkSession, start: str | dt.date = S.DEFAULT_START, end: str | dt.date = S.DEFAULT_END) -> DataFrame:
    """The calendar dimension: one row per day with key, parts, weekend flag, week start, ISO week."""
    d = F.col("full_date")
    short = "smallint"
    return date_series(spark, start, end).select(
        cal.date_key(d).alias("date_key"),
        d,
        F.dayofmonth(d).cast(short).alias("day_of_month"),
        F.month(d).cast(short).alias("month_num"),
        cal.month_name(d).alias("month_name"),
        cal.quarter(d).cast(short).alias("quarter_num"),
        F.year(d).cast(short).alias("year_num"),
        cal.is_weekend(d).alias("is_weekend"),
        cal.week_start(d).alias("week_start_date"),
        cal.iso_year(d).cast(short).alias("iso_year"),
        cal.iso_week(d).cast(short).alias("iso_week"),
    )


def dim_time(spark: SparkSession, step_minutes: int = 5) -> DataFrame:
    """The clock dimension: one row per ``step_minutes`` slot from 00:00."""
    minute_of_day = F.col("id")
    hour = F.floor(minute_of_day / 60).cast("int")
    minute = (minute_of_day % 60).cast("int")
    return spark.range(0, 24 * 60, step_minutes).select(
        cal.time_key(hour, minute).alias("time_key"),
        cal.clock_text(hour, minute).alias("full_time"),
        hour.cast("smallint").alias("hour_num"),
        minute.cast("smallint").alias("minute_num"),
        cal.time_slot(hour).alias("time_slot"),
    )


def dim_promotion(spark: SparkSession, start: str = S.DEFAULT_START, end: str = S.DEFAULT_END) -> DataFrame:
    """The four fixed promotion rows; key 1 means no promotion."""
    first, last = _as_date(start), _as_date(end)
    rows = [
        (key, pid, text, disc, first if dated else None, last if dated else None)
        for key, pid, text, disc, dated in PROMOTIONS
    ]
    df = spark.createDataFrame(
        rows, "promotion_key bigint, promotion_id bigint, description string, discount string, start_date date, end_date date"
    )
    return df.withColumn("discount", F.col("discount").cast("decimal(6,2)"))


def dim_channel(spark: SparkSession) -> DataFrame:
    """Offline rows per payment (keys 1-5), then online rows per payment, system and browser.

    An online row's key is ``6 + 12 * payment + 4 * system + browser`` with
    0-based positions, so keys run 1-65 without gaps.
    """
    offline = [(i + 1, "OFFLINE", None, None, pay) for i, pay in enumerate(PAY_METHODS)]
    online = [
        (6 + 12 * p + 4 * s + b, "ONLINE", SYSTEMS[s], BROWSERS[b], PAY_METHODS[p])
        for p, s, b in product(range(len(PAY_METHODS)), range(len(SYSTEMS)), range(len(BROWSERS)))
    ]
    return spark.createDataFrame(offline + online, S.DIM_CHANNEL).orderBy("channel_key")


# ---------------------------------------------------------------------------
# The fixed dimensions stated independently in DuckDB SQL (default parameters).
# ---------------------------------------------------------------------------

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(day(d) AS SMALLINT) AS day_of_month, CAST(month(d) AS SMALLINT) AS month_num,
       monthname(d) AS month_name, CAST(quarter(d) AS SMALLINT) AS quarter_num, CAST(year(d) AS SMALLINT) AS year_num,
       isodow(d) IN (5, 6) AS is_weekend, CAST(date_trunc('week', d) AS DATE) AS week_start_date,
       CAST(isoyear(d) AS SMALLINT) AS iso_year, CAST(week(d) AS SMALLINT) AS iso_week
FROM generate_series(TIMESTAMP '2014-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS t(d)
"""

DIM_TIME_SQL = """
SELECT CAST((m // 60) * 10000 + (m % 60) * 100 AS INTEGER) AS time_key,
       printf('%02d:%02d:00', m // 60, m % 60) AS full_time,
       CAST(m // 60 AS SMALLINT) AS hour_num, CAST(m % 60 AS SMALLINT) AS minute_num,
       CASE WHEN m // 60 BETWEEN 6 AND 11 THEN 'MORNING' WHEN m // 60 BETWEEN 12 AND 17 THEN 'AFTERNOON' ELSE 'NIGHT' END
         AS time_slot
FROM range(0, 1440, 5) AS t(m)
"""

DIM_PROMOTION_SQL = """
SELECT CAST(k AS BIGINT) AS promotion_key, CAST(i AS BIGINT) AS promotion_id, d AS description,
       CAST(x AS DECIMAL(6,2)) AS discount, CAST(s AS DATE) AS start_date, CAST(e AS DATE) AS end_date
FROM (VALUES (1, NULL, 'No Promotion', '0.00', NULL, NULL),
             (2, 1, 'Discount', '10.00', '2014-01-01', '2026-12-31'),
             (3, 2, 'Student', '15.00', '2014-01-01', '2026-12-31'),
             (4, 3, 'Weekend Deal', '12.50', '2014-01-01', '2026-12-31')) AS v(k, i, d, x, s, e)
"""

DIM_CHANNEL_SQL = """
SELECT CAST(p + 1 AS BIGINT) AS channel_key, 'OFFLINE' AS channel_type, CAST(NULL AS VARCHAR) AS system_name,
       CAST(NULL AS VARCHAR) AS browser_name, ['Cash', 'Card', 'BenefitPay', 'ApplePay', 'GooglePay'][p + 1] AS pay_method
FROM range(5) AS a(p)
UNION ALL
SELECT CAST(6 + 12 * p + 4 * s + b AS BIGINT), 'ONLINE', ['iOS', 'Android', 'Web'][s + 1],
       ['Chrome', 'Safari', 'Firefox', 'Edge'][b + 1], ['Cash', 'Card', 'BenefitPay', 'ApplePay', 'GooglePay'][p + 1]
FROM range(5) AS a(p), range(3) AS c(s), range(4) AS d(b)
"""
