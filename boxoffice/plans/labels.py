"""One spelling for each label of the dimensions.

Sources spell a city, gender or browser in several ways, and every report then
splits it into several groups. Values that differ only in case and outer
spaces are one label here, and all its rows get its most frequent spelling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.warehouse import Warehouse
from boxoffice.workspace import new_folder

LABELS = {
    "dim_customer": ("gender",),
    "dim_showing": ("cinema_city", "cinema_state", "movie_language", "movie_country", "genre_name"),
    "dim_channel": ("channel_type", "system_name", "browser_name", "pay_method"),
}


def label_spellings(table: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Every distinct value of the columns with its ``clean_value`` and the rows that hold it.

    The table is read once for all columns, and only counts of distinct values
    are shuffled. The most frequent spelling without outer spaces wins; of
    equally frequent ones, the first in code-point order. A value of spaces
    only, or an empty one, has no clean value.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value")) for name in columns]))
    raw = table.select(cells.alias("cell")).select("cell.*").where("raw_value is not null")
    counted = raw.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count")).withColumn("spelling", F.trim("raw_value"))
    of_spelling = Window.partitionBy("column_name", "spelling")
    of_label = Window.partitionBy("column_name", F.lower("spelling"))
    best = F.min(F.struct(-F.col("spelling_rows"), "spelling")).over(of_label)["spelling"]
    clean = counted.withColumn("spelling_rows", F.sum("row_count").over(of_spelling)).withColumn("clean_value", F.when(F.col("spelling") != "", best))
    return clean.select("column_name", "raw_value", "clean_value", "row_count")


def with_clean_labels(table: DataFrame, spellings: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The table with every value of the columns replaced by its clean value; rows and other columns stay."""
    names = table.columns
    for name in columns:
        # Only values that change are joined, so a clean table meets no rows at all.
        changed = spellings.where((F.col("column_name") == name) & ~F.col("raw_value").eqNullSafe(F.col("clean_value")))
        changed = changed.select(F.col("raw_value").alias("__raw"), F.col("clean_value").alias("__clean"))
        table = table.join(changed, F.col(name) == F.col("__raw"), "left").withColumn(name, F.when(F.col("__raw").isNull(), F.col(name)).otherwise(F.col("__clean")))
        table = table.drop("__raw", "__clean")
    return table.select(names)


def conform_labels(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Write the customer, showing and channel dimensions with one spelling for each label to ``target``.

    Returns every stored spelling with the one that replaces it. Running the
    job on its own result changes nothing.
    """
    wh = Warehouse.open(spark, source)
    target = target or new_folder(spark, "conformed")
    found = []
    for name, columns in LABELS.items():
        path = f"{target}/spellings/{name}.parquet"
        label_spellings(wh.table(name), columns).write.parquet(path)
        spellings = spark.read.parquet(path)
        with_clean_labels(wh.table(name), spellings, columns).write.parquet(f"{target}/{name}.parquet")
        found.append(spellings.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, found)


_RAW_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value, COUNT(*) AS row_count FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"
    for table, columns in LABELS.items()
    for column in columns
)

CONFORM_LABELS_SQL = f"""
WITH stored AS ({_RAW_LABELS_SQL}),
spellings AS (SELECT table_name, column_name, trim(raw_value, ' ') AS spelling, SUM(row_count) AS n FROM stored GROUP BY ALL),
best AS (SELECT table_name, column_name, lower(spelling) AS label, spelling FROM spellings
         QUALIFY ROW_NUMBER() OVER (PARTITION BY table_name, column_name, lower(spelling) ORDER BY n DESC, spelling) = 1)
SELECT s.table_name, s.column_name, s.raw_value, nullif(b.spelling, '') AS clean_value, s.row_count
FROM stored s JOIN best b ON b.table_name = s.table_name AND b.column_name = s.column_name AND b.label = lower(trim(s.raw_value, ' '))
"""
