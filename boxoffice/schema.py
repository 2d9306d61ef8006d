"""Typed schemas of the seven warehouse tables and their declared rules.

Spark's Parquet tables do not enforce primary keys, NOT NULL or defaults,
so the rules are kept here as data and enforced by the jobs in
``boxoffice.plans.integrity`` before a load is published.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.ShortType()
_I = T.IntegerType()
_L = T.LongType()
_STR = T.StringType()
_B = T.BooleanType()
_D = T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


DIM_DATE = _struct(
    ("date_key", _I),
    ("full_date", _D),
    ("day_of_month", _S),
    ("month_num", _S),
    ("month_name", _STR),
    ("quarter_num", _S),
    ("year_num", _S),
    ("is_weekend", _B),
    ("week_start_date", _D),
    ("iso_year", _S),
    ("iso_week", _S),
)

DIM_TIME = _struct(
    ("time_key", _I),
    ("full_time", _STR),
    ("hour_num", _S),
    ("minute_num", _S),
    ("time_slot", _STR),
)

DIM_CUSTOMER = _struct(
    ("customer_key", _L),
    ("customer_id", _L),
    ("name", _STR),
    ("dob", _D),
    ("gender", _STR),
    ("address", _STR),
)

DIM_PROMOTION = _struct(
    ("promotion_key", _L),
    ("promotion_id", _L),
    ("description", _STR),
    ("discount", T.DecimalType(6, 2)),
    ("start_date", _D),
    ("end_date", _D),
)

DIM_CHANNEL = _struct(
    ("channel_key", _L),
    ("channel_type", _STR),
    ("system_name", _STR),
    ("browser_name", _STR),
    ("pay_method", _STR),
)

DIM_SHOWING = _struct(
    ("showing_key", _L),
    ("showing_id", _L),
    ("showing_date", _D),
    ("showing_time", _STR),
    ("showing_is_weekend", _B),
    ("showing_time_slot", _STR),
    ("hall_id", _L),
    ("hall_size", _I),
    ("hall_size_category", _STR),
    ("cinema_id", _L),
    ("cinema_name", _STR),
    ("cinema_address", _STR),
    ("cinema_city", _STR),
    ("cinema_state", _STR),
    ("movie_id", _L),
    ("movie_title", _STR),
    ("movie_language", _STR),
    ("movie_release_date", _D),
    ("movie_cost", T.DecimalType(12, 2)),
    ("movie_country", _STR),
    ("director_id", _L),
    ("director_name", _STR),
    ("director_dob", _D),
    ("director_gender", _STR),
    ("genre_name", _STR),
    ("cast_list", _STR),
    ("has_featured_star", _B),
)

# The ten columns of the fact load, in load order (the TSV layout).
FACT_LOAD = _struct(
    ("ticket_id", _L),
    ("transaction_id", _L),
    ("date_key", _I),
    ("time_key", _I),
    ("customer_key", _L),
    ("promotion_key", _L),
    ("channel_key", _L),
    ("showing_key", _L),
    ("ticket_price", T.DecimalType(8, 2)),
    ("ticket_count", _S),
)

# The stored fact: a dense surrogate key in front of the load columns.
FACT_TICKET_SALES = T.StructType([T.StructField("fact_id", _L, True)] + FACT_LOAD.fields)

# The fact as it arrives from the feed: load columns plus the arrival stamp.
FACT_RECEIVED = T.StructType(FACT_LOAD.fields + [T.StructField("received_at", T.TimestampType(), True)])

TICKET_FEED = _struct(
    ("feed_line_id", _L),
    ("file_name", _STR),
    ("line_no", _I),
    ("line", _STR),
)

TABLES: dict[str, T.StructType] = {
    "dim_date": DIM_DATE,
    "dim_time": DIM_TIME,
    "dim_customer": DIM_CUSTOMER,
    "dim_promotion": DIM_PROMOTION,
    "dim_channel": DIM_CHANNEL,
    "dim_showing": DIM_SHOWING,
    "fact_ticket_sales": FACT_TICKET_SALES,
}

# Columns declared NOT NULL, per table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "fact_ticket_sales": tuple(FACT_LOAD.fieldNames()),
    "dim_customer": ("customer_key", "customer_id", "name"),
    "dim_showing": (
        "showing_key",
        "showing_id",
        "showing_date",
        "showing_time",
        "showing_is_weekend",
        "showing_time_slot",
        "hall_size_category",
        "has_featured_star",
    ),
    "dim_channel": ("channel_key", "channel_type", "pay_method"),
    "dim_promotion": ("promotion_key", "description"),
}

# Primary and unique key columns, per table.  ticket_id carries no unique rule.
UNIQUE: dict[str, tuple[str, ...]] = {
    "dim_customer": ("customer_key", "customer_id"),
    "dim_showing": ("showing_key", "showing_id"),
    "dim_channel": ("channel_key",),
    "dim_promotion": ("promotion_key", "promotion_id"),
    "ticket_feed": ("feed_line_id",),
}

# Fact foreign keys and the dimension key each one points to.
FOREIGN_KEYS: dict[str, tuple[str, str]] = {
    "date_key": ("dim_date", "date_key"),
    "time_key": ("dim_time", "time_key"),
    "customer_key": ("dim_customer", "customer_key"),
    "promotion_key": ("dim_promotion", "promotion_key"),
    "channel_key": ("dim_channel", "channel_key"),
    "showing_key": ("dim_showing", "showing_key"),
}

# Declared column defaults, applied only when a load omits the column.
DEFAULTS: dict[str, dict[str, tuple[object, T.DataType]]] = {
    "fact_ticket_sales": {"ticket_count": (1, _S)},
    "dim_showing": {"has_featured_star": (False, _B)},
}

# Storage-only partition column of a written fact: the sale year (date_key div 10000).
FACT_PARTITION = "sale_year"

# Default calendar range of the warehouse.
DEFAULT_START = "2014-01-01"
DEFAULT_END = "2026-12-31"
