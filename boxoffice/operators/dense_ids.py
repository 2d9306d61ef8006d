"""Dense sequential ids and prefix sums without a global window.

A global ``row_number()`` or running sum sends every row through one task.
Instead the rows are split into ordered ranges (range partitioning or fixed
blocks of an id), each range is numbered locally, and the ranges' offsets are
a prefix sum over one row per range, which is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxoffice.operators.joins import bounded_broadcast
from boxoffice.workspace import ensure_checkpoint_dir

# Bits Spark's monotonically_increasing_id keeps for the row position in a partition.
_POSITION_BITS = 33

# Ids per block when numbering by an existing integer id.
BLOCK_SIZE = 4096


# Target rows per range when numbering rows; one range is one task.
ROWS_PER_RANGE = 4_000_000


def dense_ids(df: DataFrame, order: Sequence[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order``; rows equal in every order key take consecutive ids.

    The rows are range-partitioned on the order (plus a per-row tiebreaker, so
    that even a run of identical rows splits across tasks) into ranges of at
    most ``ROWS_PER_RANGE`` rows, sorted within each range and checkpointed
    to the shared checkpoint folder, which fixes the ranges and their order.  The id is the range's offset (a prefix sum
    over one count per range) plus the row's position in its range.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    # Size the ranges from the row count (a metadata-only count on Parquet): at
    # least the shuffle partition count, and no more than ROWS_PER_RANGE rows each.
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_RANGE))
    keys = [*order, F.col("__tie")]
    ranged = (
        df.withColumn("__tie", F.monotonically_increasing_id())
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .checkpoint(eager=True)
    )
    located = ranged.withColumn("__part", F.spark_partition_id()).withColumn("__pos", F.monotonically_increasing_id())
    counts = located.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    position = F.col("__pos") - F.shiftleft(F.col("__part").cast("long"), _POSITION_BITS)
    return (
        located.join(bounded_broadcast(offsets, n), "__part")
        .withColumn(name, F.col("__offset") + position + 1)
        .drop("__tie", "__part", "__pos", "__offset")
    )


def exclusive_prefix_sum(
    df: DataFrame, id_col: str, value: str, name: str, max_id: int, block: int = BLOCK_SIZE, below: int | None = None
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows with a smaller ``id_col`` (ids are positive integers).

    Ids are grouped into fixed blocks; block totals get their own prefix sum
    (recursively, when there are many blocks), and each block finishes the
    sum with a window over its own rows only.  With ``below``, blocks whose
    sum starts at or above it are dropped before that window and its shuffle;
    ``value`` must not be negative then.
    """
    blk = F.floor((F.col(id_col) - 1) / block).cast("long")
    with_block = df.withColumn("__block", blk)
    totals = with_block.groupBy("__block").agg(F.sum(value).alias("__total"))
    n_blocks = max_id // block + 1
    if n_blocks <= block:
        before = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select("__block", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    else:
        shifted = totals.withColumn("__block_id", F.col("__block") + 1)
        offsets = exclusive_prefix_sum(shifted, "__block_id", "__total", "__offset", n_blocks, block).select(
            "__block", "__offset"
        )
    if below is not None:
        offsets = offsets.where(F.col("__offset") < below)
    within = Window.partitionBy("__block").orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_block.join(bounded_broadcast(offsets, n_blocks), "__block")
        .withColumn(name, F.col("__offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("__block", "__offset")
    )


def number_rows(df: DataFrame, order: Sequence[Column], name: str, folder: str, rows: int, first: int = 1) -> DataFrame:
    """Add ``name`` = ``first``, ``first`` + 1, ... following ``order``, through a sorted copy in ``folder``.

    Like :func:`dense_ids`, for jobs that write the numbered rows somewhere
    else and then discard ``folder``. Each stored row keeps its place, so the
    numbers are the same however often the result is read. ``rows`` is an
    upper bound of the row count and sizes the ranges.
    """
    spark = df.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_RANGE))
    keys = [*order, F.col("__tie")]
    ranged = df.withColumn("__tie", F.monotonically_increasing_id()).repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    ranged.drop("__tie").withColumn("__place", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder).withColumn("__range", F.shiftright("__place", _POSITION_BITS))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy("__range").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = counts.select("__range", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__offset"))
    position = F.col("__place") - F.shiftleft("__range", _POSITION_BITS)
    numbered = stored.join(bounded_broadcast(offsets, ranges), "__range").withColumn(name, F.col("__offset") + position + first)
    return numbered.select(name, *df.columns)
