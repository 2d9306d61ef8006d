"""Delimited text: the fact's headerless TSV load layout and CSV report files.

TSV (the bulk-load layout): ten fields in load order, tab separated, no
header, ``\\N`` for NULL, integers as plain digits and prices with exactly two
decimals.  Lines are built with column expressions and written as a folder of
text part files, one per task.

CSV (report export): a header line, comma separated, RFC 4180 quoting with
doubled inner quotes, leading and trailing spaces kept and NULL as an empty
field.  A sorted DataFrame is written as range-partitioned part files whose
name order is the sort order, so no single task writes the whole report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxoffice import schema as S
from boxoffice.sources.feed import NULL_TOKEN

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}


def tsv_lines(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One ``line`` per row: the load columns as text joined by tabs, NULL as ``\\N``."""
    cols = columns or S.FACT_LOAD.fieldNames()
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def write_tsv(df: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Write rows as a folder of headerless UTF-8 tab-separated part files."""
    tsv_lines(df, columns).write.mode("errorifexists").option("lineSep", "\n").text(path)
    return path


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written text back as one ``line`` per line."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_tsv(spark: SparkSession, path: str, schema: T.StructType = S.FACT_LOAD) -> DataFrame:
    """Typed read of a load-layout TSV folder; a malformed line fails the read.

    Every column is read back (a bare ``count()`` would let the CSV reader
    skip parsing), so validation happens when the result is consumed.
    """
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("nullValue", NULL_TOKEN)
        .option("mode", "FAILFAST")
        .option("quote", "\u0000")
        .csv(path)
    )


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a sorted report as CSV part files with a header and no index column."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written report read back with its types."""
    options = dict(CSV_OPTIONS, mode="FAILFAST", multiLine="true")
    return spark.read.schema(schema).options(**options).csv(path)
