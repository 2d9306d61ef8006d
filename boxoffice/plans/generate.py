"""Seeded generators of the warehouse: customers, cinemas, movies, showings, transactions, tickets.

Every generated value is a seeded draw keyed by the row's id (see
``boxoffice.functions.seeded``), so a table depends only on its parameters
and is the same at any partitioning.  Rows come from ``spark.range`` and
are built by column expressions on the executors.

The fact is drawn in four steps, each a distributed job:

1. ``build_transactions``: transaction ids 1..n_rows (always enough, since a
   transaction holds at least one ticket) get a size of 1-6 and an exclusive
   prefix sum of sizes (the id of their first ticket minus one); those that
   start before ``n_rows`` are kept and draw six independent, uniform
   dimension keys.  A key is drawn as a dense position in the dimension's
   key list and looked up by an equi-join.
2. ``expand_tickets``: each kept transaction explodes into its tickets, the
   last one shortened so that exactly ``n_rows`` tickets have ids 1..n_rows.
3. ``price_tickets``: a base price per transaction with online and promotion
   adjustments, per-ticket noise, a 10.00 minimum, rounded to cents.
4. ``build_warehouse``: all seven tables, checked, then published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import schema as S
from boxoffice.functions import calendar as cal
from boxoffice.functions import seeded as R
from boxoffice.functions.text import cast_contains, money_round_floor
from boxoffice.operators.dense_ids import dense_ids, exclusive_prefix_sum
from boxoffice.operators.joins import bounded_broadcast
from boxoffice.plans import dimensions, integrity
from boxoffice.sources import catalog
from boxoffice.warehouse import Warehouse
from boxoffice.workspace import new_folder

# Name parts: 14 first names and 12 last names, joined by a space.
FIRST_NAMES = ["Ali", "Omar", "Sara", "Mona", "Yousef", "Khalid", "Noor", "Huda", "Adam", "Lina", "Zain", "Mariam", "Hassan", "Rami"]
LAST_NAMES = ["Khan", "Haddad", "Saleh", "Nasser", "Fahad", "Farouk", "Gamal", "Said", "Aziz", "Rahman", "Hussein", "Mahmoud"]

# Customer genders and home towns (the address is the town followed by ", Qatar").
GENDERS = ["M", "F", "Other"]
TOWNS = ["Doha", "Al Wakrah", "Al Rayyan", "Al Khor", "Lusail", "Umm Salal"]

# Cinema locations: (city, country); the country is stored as the cinema's state.
CITIES = [
    ("Doha", "Qatar"), ("Al Rayyan", "Qatar"), ("Al Wakrah", "Qatar"),
    ("Dubai", "UAE"), ("Abu Dhabi", "UAE"), ("Riyadh", "KSA"), ("Jeddah", "KSA"),
    ("Manama", "Bahrain"), ("Kuwait City", "Kuwait"),
]

# Movie attributes.
GENRES = ["Action", "Drama", "Comedy", "Sci-Fi", "Romance", "Thriller", "Animation", "Horror"]
DIRECTORS = [
    ("Mohamed Khan", "1942-10-26", "M"),
    ("Nadine Labaki", "1974-02-18", "F"),
    ("Christopher Nolan", "1970-07-30", "M"),
    ("Hayao Miyazaki", "1941-01-05", "M"),
    ("Greta Gerwig", "1983-08-04", "F"),
]
LANGUAGES = ["English", "Arabic", "Hindi", "French", "Japanese"]
COUNTRIES = ["USA", "UK", "Egypt", "Qatar", "India", "France", "Japan"]

# The performer who opens the cast list of about 3% of generated movies.
GENERATED_FEATURED_PERFORMER = "Omar Sharif"
FEATURED_SHARE = 0.03

DEFAULT_SEED = 42

# Lowest ticket price after noise.
MIN_PRICE = 10.0


def _ids(spark: SparkSession, n: int, name: str) -> DataFrame:
    return spark.range(1, n + 1).withColumnRenamed("id", name)


def _person_name(seed: int, label: str, row: str):
    first = R.pick(seed, f"{label}:first", FIRST_NAMES, row)
    last = R.pick(seed, f"{label}:last", LAST_NAMES, row)
    return F.concat_ws(" ", first, last)


def build_dim_customer(spark: SparkSession, source=None, n: int = 80_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Customers 1..n with name, birth date (1940-2012, day 1-28), gender and town address."""
    row = "customer_key"
    dob = F.make_date(
        R.integer_between(seed, "customer:dob_year", 1940, 2012, row).cast("int"),
        R.integer_between(seed, "customer:dob_month", 1, 12, row).cast("int"),
        R.integer_between(seed, "customer:dob_day", 1, 28, row).cast("int"),
    )
    return _ids(spark, n, row).select(
        row,
        F.col(row).alias("customer_id"),
        _person_name(seed, "customer:name", row).alias("name"),
        dob.alias("dob"),
        R.pick(seed, "customer:gender", GENDERS, row).alias("gender"),
        F.concat(R.pick(seed, "customer:town", TOWNS, row), F.lit(", Qatar")).alias("address"),
    )


def build_cinemas(spark: SparkSession, source=None, n: int = 60, seed: int = DEFAULT_SEED) -> DataFrame:
    """The cinema lookup: ids 1..n named 'Cinema 01' onward, each in one of the cities."""
    row = "cinema_id"
    where = R.pick_index(seed, "cinema:city", len(CITIES), row)
    city = R.pick_at([c for c, _ in CITIES], where)
    return _ids(spark, n, row).select(
        row,
        F.format_string("Cinema %02d", F.col(row)).alias("cinema_name"),
        city.alias("city"),
        R.pick_at([s for _, s in CITIES], where).alias("state"),
        F.format_string("%d Main St, %s", R.integer_between(seed, "cinema:street_no", 1, 199, row), city).alias("address"),
    )


def build_movies(spark: SparkSession, source=None, n: int = 800, seed: int = DEFAULT_SEED,
                 featured: str = GENERATED_FEATURED_PERFORMER) -> DataFrame:
    """The movie lookup: ids 1..n titled 'Movie 0001' onward with director, cost, genre and a two-name cast."""
    row = "movie_id"
    director = R.pick_index(seed, "movie:director", len(DIRECTORS), row)
    release = F.make_date(
        R.integer_between(seed, "movie:release_year", 2000, 2026, row).cast("int"),
        R.integer_between(seed, "movie:release_month", 1, 12, row).cast("int"),
        R.integer_between(seed, "movie:release_day", 1, 28, row).cast("int"),
    )
    cost = F.round(R.uniform_between(seed, "movie:cost", 1_000_000.0, 250_000_000.0, row), 2).cast("decimal(12,2)")
    second = _person_name(seed, "movie:cast2", row)
    cast = F.when(R.chance(seed, "movie:featured", FEATURED_SHARE, row), F.concat_ws(", ", F.lit(featured), second)).otherwise(
        F.concat_ws(", ", _person_name(seed, "movie:cast1", row), second)
    )
    return _ids(spark, n, row).select(
        row,
        F.format_string("Movie %04d", F.col(row)).alias("movie_title"),
        R.pick(seed, "movie:language", LANGUAGES, row).alias("movie_language"),
        release.alias("movie_release_date"),
        cost.alias("movie_cost"),
        R.pick(seed, "movie:country", COUNTRIES, row).alias("movie_country"),
        R.pick_at([d[0] for d in DIRECTORS], director).alias("director_name"),
        F.to_date(R.pick_at([d[1] for d in DIRECTORS], director)).alias("director_dob"),
        R.pick_at([d[2] for d in DIRECTORS], director).alias("director_gender"),
        R.pick(seed, "movie:genre", GENRES, row).alias("genre_name"),
        cast.alias("cast_list"),
    )


def showing_table(
    spark: SparkSession,
    n: int = 40_000,
    seed: int = DEFAULT_SEED,
    start: str = S.DEFAULT_START,
    end: str = S.DEFAULT_END,
    cinemas: int = 60,
    movies: int = 800,
    featured: str = GENERATED_FEATURED_PERFORMER,
) -> DataFrame:
    """The full 27-column showing dimension."""
    row = "showing_key"
    span = (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days
    day = F.date_add(F.lit(dt.date.fromisoformat(start)), R.integer_between(seed, "showing:day", 0, span, row).cast("int"))
    hour = R.integer_between(seed, "showing:hour", 10, 23, row).cast("int")
    minute = (R.integer_between(seed, "showing:minute", 0, 11, row) * 5).cast("int")
    size = R.integer_between(seed, "showing:hall_size", 40, 260, row).cast("int")
    base = _ids(spark, n, row).select(
        row,
        F.col(row).alias("showing_id"),
        day.alias("showing_date"),
        cal.clock_text(hour, minute).alias("showing_time"),
        cal.is_weekend(day).alias("showing_is_weekend"),
        cal.time_slot(hour).alias("showing_time_slot"),
        R.integer_between(seed, "showing:hall_id", 1, 500, row).alias("hall_id"),
        size.alias("hall_size"),
        cal.hall_size_category(size).alias("hall_size_category"),
        R.integer_between(seed, "showing:cinema", 1, cinemas, row).alias("cinema_id"),
        R.integer_between(seed, "showing:movie", 1, movies, row).alias("movie_id"),
    )
    cinema_cols = build_cinemas(spark, n=cinemas, seed=seed).select(
        "cinema_id",
        "cinema_name",
        F.col("address").alias("cinema_address"),
        F.col("city").alias("cinema_city"),
        F.col("state").alias("cinema_state"),
    )
    movie_cols = build_movies(spark, n=movies, seed=seed, featured=featured)
    joined = base.join(bounded_broadcast(cinema_cols, cinemas), "cinema_id").join(bounded_broadcast(movie_cols, movies), "movie_id")
    return joined.select(
        *[
            F.lit(None).cast("bigint").alias(f.name) if f.name == "director_id"
            else cast_contains("cast_list", featured).alias(f.name) if f.name == "has_featured_star"
            else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in S.DIM_SHOWING.fields
        ]
    )


# Columns of the showing dimension that the generator job reports.
SHOWING_OUTPUT = [
    "showing_key", "showing_id", "showing_date", "showing_time", "showing_is_weekend", "showing_time_slot",
    "hall_id", "hall_size", "hall_size_category", "cinema_id", "cinema_name", "cinema_city", "movie_id",
    "movie_title", "director_id", "cast_list", "has_featured_star",
]


def build_dim_showing(spark: SparkSession, source=None, n: int = 40_000, seed: int = DEFAULT_SEED,
                      start: str = S.DEFAULT_START, end: str = S.DEFAULT_END) -> DataFrame:
    """Screenings 1..n with date, time, hall, and one cinema's and one movie's attributes copied in."""
    return showing_table(spark, n, seed, start, end).select(*SHOWING_OUTPUT)


def build_dim_date(spark: SparkSession, source=None, start: str = S.DEFAULT_START, end: str = S.DEFAULT_END) -> DataFrame:
    """The calendar dimension of an inclusive range."""
    return dimensions.dim_date(spark, start, end)


def build_dim_time(spark: SparkSession, source=None, step_minutes: int = 5) -> DataFrame:
    """The clock dimension, one row per ``step_minutes`` slot."""
    return dimensions.dim_time(spark, step_minutes)


def build_dim_promotion(spark: SparkSession, source=None) -> DataFrame:
    """The four fixed promotion rows."""
    return dimensions.dim_promotion(spark)


def build_dim_channel(spark: SparkSession, source=None) -> DataFrame:
    """The 65 channel rows."""
    return dimensions.dim_channel(spark)


# ---------------------------------------------------------------------------
# The fact.
# ---------------------------------------------------------------------------

def _keyed_positions(dim: DataFrame, key: str, position: str) -> tuple[DataFrame, int]:
    """The distinct keys of a dimension with dense 0-based positions, and their number.

    Keys that already run without gaps (as the builders make them) are
    positioned by arithmetic after one small aggregate; others are numbered
    by ``dense_ids``.
    """
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    lo, hi, count = keys.agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
    if count and hi - lo + 1 == count:
        return keys.withColumn(position, F.col(key) - F.lit(lo)), count
    indexed = dense_ids(keys, [F.col(key).asc()], position).withColumn(position, F.col(position) - 1)
    return indexed, count


def draw_transactions(wh: Warehouse, n_rows: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Transactions 1..m with their size, kept size, first-ticket offset and six drawn keys."""
    spark = wh.spark
    tx = "transaction_id"
    candidates = _ids(spark, n_rows, tx).withColumn("size", R.integer_between(seed, "tx:size", 1, 6, tx).cast("int"))
    with_offset = exclusive_prefix_sum(candidates, tx, "size", "offset", max_id=n_rows, below=n_rows)
    kept = with_offset.where(F.col("offset") < n_rows).withColumn(
        "kept_size", F.least(F.col("size"), F.lit(n_rows) - F.col("offset")).cast("int")
    )

    # Calendar and clock positions map to keys arithmetically: no lookup needed.
    first_day = dt.date.fromisoformat(wh.start)
    days = dimensions.calendar_days(wh.start, wh.end)
    day = F.date_add(F.lit(first_day), R.integer_between(seed, "tx:date", 0, days - 1, tx).cast("int"))
    slot = R.integer_between(seed, "tx:time", 0, 287, tx) * 5
    drawn = kept.withColumn("date_key", cal.date_key(day)).withColumn(
        "time_key", cal.time_key(F.floor(slot / 60), slot % 60)
    )
    for dim, key in (("dim_customer", "customer_key"), ("dim_promotion", "promotion_key"),
                     ("dim_channel", "channel_key"), ("dim_showing", "showing_key")):
        position = f"__{key}_pos"
        indexed, count = _keyed_positions(wh.table(dim), key, position)
        drawn = drawn.withColumn(position, R.integer_between(seed, f"tx:{key}", 0, count - 1, tx)).join(
            bounded_broadcast(indexed, count), position
        ).drop(position)
    channels = wh.table("dim_channel").select("channel_key", "channel_type").dropDuplicates(["channel_key"])
    return drawn.join(channels, "channel_key", "left")


def build_transactions(spark: SparkSession, source, n_rows: int = 1_000_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Transactions drawn from the source's dimensions (plus the built calendar and clock)."""
    wh = Warehouse.open(spark, source)
    return draw_transactions(wh, n_rows, seed).select(
        "transaction_id", "size", "date_key", "time_key", "customer_key", "promotion_key", "channel_key",
        "showing_key", "channel_type",
    )


def tickets_of(transactions: DataFrame) -> DataFrame:
    """One row per ticket: ``ticket_id = fact_id = offset + position`` for positions 1..kept size."""
    return transactions.select(
        "*", F.explode(F.sequence(F.lit(1), F.col("kept_size"))).alias("__pos")
    ).withColumn("ticket_id", F.col("offset") + F.col("__pos")).withColumn("fact_id", F.col("ticket_id")).withColumn(
        "ticket_count", F.lit(1).cast("smallint")
    ).drop("__pos")


def expand_tickets(spark: SparkSession, source, n_rows: int = 1_000_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``n_rows`` tickets with ids 1..n_rows from transactions drawn over the source's dimensions."""
    wh = Warehouse.open(spark, source)
    return tickets_of(draw_transactions(wh, n_rows, seed)).select(
        "fact_id", "ticket_id", "transaction_id", "date_key", "customer_key", "showing_key", "ticket_count"
    )


def ticket_prices(tickets: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``ticket_price``: base 20-80 per transaction, online -2..3, promotion x0.80-0.95 at 35%, noise -5..5, min 10."""
    tx, tk = "transaction_id", "ticket_id"
    base = R.uniform_between(seed, "price:base", 20.0, 80.0, tx)
    base = base + F.when(F.col("channel_type") == "ONLINE", R.uniform_between(seed, "price:online", -2.0, 3.0, tx)).otherwise(0.0)
    promoted = (F.col("promotion_key") != 1) & R.chance(seed, "price:promoted", 0.35, tx)
    base = base * F.when(promoted, R.uniform_between(seed, "price:discount", 0.80, 0.95, tx)).otherwise(1.0)
    noisy = base + R.uniform_between(seed, "price:noise", -5.0, 5.0, tk)
    return tickets.withColumn("ticket_price", money_round_floor(noisy, minimum=MIN_PRICE))


def price_tickets(spark: SparkSession, source, n_rows: int = 1_000_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """Prices of the tickets drawn over the source's dimensions."""
    wh = Warehouse.open(spark, source)
    return ticket_prices(tickets_of(draw_transactions(wh, n_rows, seed)), seed).select("ticket_id", "ticket_price")


def fact_table(wh: Warehouse, n_rows: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """The 11-column fact drawn over a warehouse's dimensions."""
    priced = ticket_prices(tickets_of(draw_transactions(wh, n_rows, seed)), seed)
    return priced.select(*[F.col(f.name).cast(f.dataType) for f in S.FACT_TICKET_SALES.fields])


# Target fact rows per written task when laying the fact out by sale date.
ROWS_PER_FILE_TASK = 4_000_000


def write_fact(fact: DataFrame, path: str, rows: int) -> None:
    """Write the fact partitioned by sale year and sorted by ``date_key`` within each file.

    Year filters then skip whole folders, and the per-row-group ``date_key``
    statistics of sorted files let narrower ranges skip row groups too.
    Range partitioning on ``date_key`` keeps every task to a contiguous run of
    dates, so each task writes into one or two year folders.
    """
    tasks = max(1, rows // ROWS_PER_FILE_TASK)
    (
        fact.withColumn(S.FACT_PARTITION, F.floor(F.col("date_key") / 10000).cast("int"))
        .repartitionByRange(tasks, "date_key")
        .sortWithinPartitions("date_key")
        .write.partitionBy(S.FACT_PARTITION)
        .parquet(path)
    )


# ---------------------------------------------------------------------------
# Namespaces.
# ---------------------------------------------------------------------------

TABLE_ORDER = ["dim_date", "dim_time", "dim_promotion", "dim_channel", "dim_customer", "dim_showing", "fact_ticket_sales"]


def warehouse_create(spark: SparkSession, source=None, namespace: str = "dw") -> DataFrame:
    """Drop and recreate ``namespace`` with the seven empty typed tables; fail if the fact is missing."""
    folder = new_folder(spark, f"{namespace}-empty")
    paths = {}
    for name in TABLE_ORDER:
        paths[name] = f"{folder}/{name}.parquet"
        spark.createDataFrame([], S.TABLES[name]).write.parquet(paths[name])
    catalog.replace_namespace(spark, namespace, folder, paths)
    catalog.ensure_fact_table(spark, namespace)
    rows = []
    for name in TABLE_ORDER:
        table = spark.table(f"`{namespace}`.`{name}`")
        rows.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(len(table.columns)).alias("column_count"), "row_count"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def build_warehouse(
    spark: SparkSession,
    source=None,
    namespace: str = "dw",
    rows: int = 1_000_000,
    customers: int = 80_000,
    showings: int = 40_000,
    seed: int = DEFAULT_SEED,
    start: str = S.DEFAULT_START,
    end: str = S.DEFAULT_END,
) -> DataFrame:
    """Full refresh: build the seven tables, check them, then publish them as ``namespace``.

    Tables are written to a new folder and read back; the integrity report
    runs on the written files, and only when it finds nothing does the
    namespace switch to the new folder.  The previous tables are never read.
    """
    folder = new_folder(spark, f"{namespace}-build")
    paths = {name: f"{folder}/{name}.parquet" for name in TABLE_ORDER}
    dims = {
        "dim_date": dimensions.dim_date(spark, start, end),
        "dim_time": dimensions.dim_time(spark),
        "dim_promotion": dimensions.dim_promotion(spark, start, end),
        "dim_channel": dimensions.dim_channel(spark),
        "dim_customer": build_dim_customer(spark, n=customers, seed=seed),
        "dim_showing": showing_table(spark, showings, seed, start, end),
    }
    for name, df in dims.items():
        df.select(*[F.col(f.name).cast(f.dataType) for f in S.TABLES[name].fields]).write.parquet(paths[name])
    written = Warehouse(spark, folder=folder, start=start, end=end)
    write_fact(fact_table(written, rows, seed), paths["fact_ticket_sales"], rows)

    staged = Warehouse(
        spark,
        {**{n: spark.read.parquet(p) for n, p in paths.items()},
         "ticket_feed": spark.createDataFrame([], S.TICKET_FEED)},
        start=start,
        end=end,
    )
    integrity.assert_publishable(integrity.warehouse_integrity_report(spark, staged))
    catalog.replace_namespace(spark, namespace, folder, paths, {"fact_ticket_sales": (S.FACT_PARTITION,)})
    catalog.ensure_fact_table(spark, namespace)
    counts = [
        spark.table(f"`{namespace}`.`{name}`").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        for name in TABLE_ORDER
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# ---------------------------------------------------------------------------
# Outputs fixed by the default parameters, stated in DuckDB SQL.
# ---------------------------------------------------------------------------

WAREHOUSE_CREATE_SQL = """
SELECT t AS table_name, CAST(c AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS row_count
FROM (VALUES ('dim_date', 11), ('dim_time', 5), ('dim_promotion', 6), ('dim_channel', 5),
             ('dim_customer', 6), ('dim_showing', 27), ('fact_ticket_sales', 11)) AS v(t, c)
"""

BUILD_WAREHOUSE_SQL = """
SELECT t AS table_name, CAST(n AS BIGINT) AS row_count
FROM (VALUES ('dim_date', 4748), ('dim_time', 288), ('dim_promotion', 4), ('dim_channel', 65),
             ('dim_customer', 80000), ('dim_showing', 40000), ('fact_ticket_sales', 1000000)) AS v(t, n)
"""
