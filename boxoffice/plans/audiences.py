"""Which movies share their audiences, and what to recommend on that ground.

Spark deals the visits out by customer. A task goes through its customers in
order and keeps a title's audience as a bitmap, one bit for each customer of a
block of 131,072. Of a full block it counts the shared customers of every two
titles as matrix products, a square of titles at a time, and gives them out
before it starts the next. So its memory depends on the number of titles, not
on how many customers or visits there are, and a busy customer sets more bits
but creates no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.operators.joins import bounded_broadcast
from boxoffice.plans.common import dimension
from boxoffice.plans.segments import WALK_IN_GUEST
from boxoffice.warehouse import Warehouse
from boxoffice.workspace import new_folder

#: Titles on each side of the pairs a task counts at a time, and customers it unpacks for that.
TITLES_AT_ONCE = 512
CUSTOMERS_AT_ONCE = 8192
#: Customers in a block.
CUSTOMERS_IN_A_BLOCK = 131_072

#: Tickets whose customers one task takes, on average, to count pairs of titles and to score suggestions.
TICKETS_TO_COUNT = 8_000_000
TICKETS_TO_SCORE = 250_000


def visits(wh: Warehouse) -> DataFrame:
    """``customer_key`` and ``movie_title`` of the fact rows with a known title, each once, without the walk-in guest."""
    titles = dimension(wh, "dim_showing", "showing_key", "movie_title").where(F.col("movie_title").isNotNull())
    rows = wh.fact.where(F.col("customer_key") != WALK_IN_GUEST).select("customer_key", "showing_key")
    return rows.join(titles, "showing_key").select("customer_key", "movie_title").distinct()


def shared_in_bitmaps(bitmaps: np.ndarray, others: np.ndarray | None = None) -> np.ndarray:
    """For rows of packed bits, how many bits each shares with each row of ``others``, by default of the same rows."""
    others = bitmaps if others is None else others
    shared = np.zeros((len(bitmaps), len(others)), np.int64)
    step = CUSTOMERS_AT_ONCE // 8
    for at in range(0, bitmaps.shape[1], step):
        # Sums stay below 2**24, where these are exact.
        bits, other_bits = (np.unpackbits(x[:, at : at + step], axis=1).astype(np.float32) for x in (bitmaps, others))
        shared += (bits @ other_bits.T).astype(np.int64)
    return shared


class AudienceBlock:
    """The audiences of all titles among one block of customers."""

    def __init__(self):
        self.places: dict[str, int] = {}
        self.bitmaps = np.zeros((64, -(-CUSTOMERS_IN_A_BLOCK // 8)), np.uint8)
        self.used = 0

    def add(self, titles: pa.Array, customers: np.ndarray) -> None:
        """Mark visits; ``customers`` are numbered within the block."""
        coded = titles.dictionary_encode()
        places = np.array([self.places.setdefault(x, len(self.places)) for x in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]
        while len(self.places) > len(self.bitmaps):
            self.bitmaps = np.concatenate([self.bitmaps, np.zeros_like(self.bitmaps)])
        np.bitwise_or.at(self.bitmaps.reshape(-1), places * self.bitmaps.shape[1] + (customers >> 3), (128 >> (customers & 7)).astype(np.uint8))
        self.used = max(self.used, int(customers.max(initial=0)) // 8 + 1)

    def pairs(self) -> Iterator[pa.RecordBatch]:
        """Shared customers of every two titles in both directions; a title with itself gives its audience."""
        titles, bitmaps = pa.array(list(self.places), pa.string()), self.bitmaps[: len(self.places), : self.used]
        for low in range(0, len(titles), TITLES_AT_ONCE):
            for high in range(low, len(titles), TITLES_AT_ONCE):
                shared = shared_in_bitmaps(bitmaps[low : low + TITLES_AT_ONCE], bitmaps[high : high + TITLES_AT_ONCE])
                one, other = np.nonzero(shared)
                columns = [titles.take(pa.array(one + low)), titles.take(pa.array(other + high)), pa.array(shared[one, other])]
                yield pa.record_batch(columns, ["movie_title", "other_title", "shared"])
                if low < high:
                    yield pa.record_batch([columns[1], columns[0], columns[2]], ["movie_title", "other_title", "shared"])


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared customers of every two titles, for each block of the customers, whose visits come one after another."""
    block, last, number = AudienceBlock(), None, -1
    for batch in batches:
        keys = batch["customer_key"].to_numpy()
        if not len(keys):
            continue
        numbers = number + np.cumsum(np.concatenate([[keys[0] != last], keys[1:] != keys[:-1]]))
        start = 0
        while numbers[-1] >= CUSTOMERS_IN_A_BLOCK:
            stop = int(np.searchsorted(numbers, CUSTOMERS_IN_A_BLOCK))
            block.add(batch["movie_title"][start:stop], numbers[start:stop])
            yield from block.pairs()
            block, start, numbers = AudienceBlock(), stop, numbers - CUSTOMERS_IN_A_BLOCK
        block.add(batch["movie_title"][start:], numbers[start:])
        last, number = keys[-1], int(numbers[-1])
    yield from block.pairs()


def audience_overlaps(seen: DataFrame, parts: int) -> DataFrame:
    """``shared_customers`` and ``overlap`` of every two different titles with a common customer, in both directions.

    ``seen`` holds ``customer_key`` and ``movie_title``; its customers are
    counted in so many ``parts``. ``overlap`` is the share of customers who saw
    both among those who saw either.
    """
    dealt = seen.repartition(parts, "customer_key").sortWithinPartitions("customer_key")
    counted = dealt.mapInArrow(_count_shared, "movie_title string, other_title string, shared long")
    # Dealt out by title first: a task that counts would otherwise also hold a table of all its pairs.
    shared = counted.repartition("movie_title").groupBy("movie_title", "other_title").agg(F.sum("shared").alias("shared_customers"))
    # One total for each title: of a title's rows, the one with itself holds its audience.
    own = F.max(F.when(F.col("movie_title") == F.col("other_title"), F.col("shared_customers")))
    with_own = shared.withColumn("audience", own.over(Window.partitionBy("movie_title")))
    with_both = with_own.withColumn("other_audience", own.over(Window.partitionBy("other_title")))
    either = F.col("audience") + F.col("other_audience") - F.col("shared_customers")
    return with_both.where("movie_title <> other_title").select("movie_title", "other_title", "shared_customers", (F.col("shared_customers") / either).alias("overlap"))


def closest_audiences(wh: Warehouse, size: int) -> DataFrame:
    """Each title's others with ``overlap_rank`` up to ``size``; ties share a rank."""
    best = Window.partitionBy("movie_title").orderBy(F.col("overlap").desc())
    overlaps = audience_overlaps(visits(wh), 1 + wh.fact.count() // TICKETS_TO_COUNT)
    return overlaps.withColumn("overlap_rank", F.rank().over(best)).where(F.col("overlap_rank") <= size)


def movie_audience_overlap(spark: SparkSession, source, size: int = 10) -> DataFrame:
    """For each movie, the movies whose audiences overlap most with its own, ties at the last rank kept."""
    return closest_audiences(Warehouse.open(spark, source), size)


def movie_recommendations(spark: SparkSession, source, size: int = 10, neighbours: int = 10) -> DataFrame:
    """For each known customer, up to ``size`` unseen movies that are neighbours of most movies they have seen.

    A movie's neighbours are the titles with ``overlap_rank`` up to
    ``neighbours``. ``score`` counts the seen movies that have the title as
    neighbour; equal scores go by the customers shared with those movies, then
    by title.

    The neighbours are stored first. If they are few enough to be broadcast,
    all further work on a customer stays in the part that holds their visits.
    """
    wh = Warehouse.open(spark, source)
    folder = new_folder(spark, "neighbours")
    closest_audiences(wh, neighbours).select("movie_title", "other_title", "shared_customers").write.parquet(folder)
    near = spark.read.parquet(folder).withColumn("score", F.lit(1))
    # Each title also leads to itself, without a score, so that seen titles need no join to be left out.
    own = near.select("movie_title", F.col("movie_title").alias("other_title"), F.lit(None).cast("long"), F.lit(None).cast("int")).distinct()
    leads = bounded_broadcast(near.union(own), 2 * near.count())
    parts = 1 + wh.fact.count() // TICKETS_TO_SCORE
    # Both sides are dealt out alike, since a sort-merge join may take either side's number of parts.
    known = wh.table("dim_customer").select("customer_key").repartition(parts, "customer_key").distinct()
    watched = visits(wh).repartition(parts, "customer_key").join(known, "customer_key")
    both = watched.join(leads, "movie_title").select("customer_key", F.col("other_title").alias("movie_title"), "score", "shared_customers")
    scored = both.groupBy("customer_key", "movie_title").agg(
        F.sum("score").cast("int").alias("score"), F.sum("shared_customers").alias("shared"), F.count_if(F.col("score").isNull()).alias("seen")
    )
    order = Window.partitionBy("customer_key").orderBy(F.col("score").desc(), F.col("shared").desc(), "movie_title")
    ranked = scored.where("seen = 0").withColumn("recommendation_rank", F.row_number().over(order))
    return ranked.where(F.col("recommendation_rank") <= size).select("customer_key", "movie_title", "score", "recommendation_rank")


# ---------------------------------------------------------------------------
# The same in DuckDB SQL, by plain set arithmetic on pairs of visits.
# ---------------------------------------------------------------------------

_LIKENESS_CTE_SQL = """
seen AS (
  SELECT DISTINCT f.customer_key, s.movie_title
  FROM fact_ticket_sales f JOIN dim_showing s USING (showing_key)
  WHERE f.customer_key <> 1 AND s.movie_title IS NOT NULL
),
sizes AS (SELECT movie_title, COUNT(*) AS audience FROM seen GROUP BY movie_title),
pairs AS (
  SELECT a.movie_title, b.movie_title AS other_title, COUNT(*) AS shared_customers
  FROM seen a JOIN seen b ON a.customer_key = b.customer_key AND a.movie_title <> b.movie_title
  GROUP BY ALL
),
likeness AS (
  SELECT p.*, p.shared_customers / (a.audience + b.audience - p.shared_customers) AS overlap
  FROM pairs p JOIN sizes a ON a.movie_title = p.movie_title JOIN sizes b ON b.movie_title = p.other_title
),
ranked AS (SELECT *, RANK() OVER (PARTITION BY movie_title ORDER BY overlap DESC) AS overlap_rank FROM likeness)"""

MOVIE_AUDIENCE_OVERLAP_SQL = f"WITH {_LIKENESS_CTE_SQL}\nSELECT * FROM ranked WHERE overlap_rank <= 10"

MOVIE_RECOMMENDATIONS_SQL = f"""
WITH {_LIKENESS_CTE_SQL},
scored AS (
  SELECT s.customer_key, r.other_title AS movie_title, COUNT(*) AS score, SUM(r.shared_customers) AS shared
  FROM seen s JOIN ranked r ON r.movie_title = s.movie_title AND r.overlap_rank <= 10
  WHERE s.customer_key IN (SELECT customer_key FROM dim_customer)
    AND NOT EXISTS (SELECT 1 FROM seen o WHERE o.customer_key = s.customer_key AND o.movie_title = r.other_title)
  GROUP BY ALL
)
SELECT customer_key, movie_title, score,
       ROW_NUMBER() OVER (PARTITION BY customer_key ORDER BY score DESC, shared DESC, movie_title) AS recommendation_rank
FROM scored QUALIFY recommendation_rank <= 10
"""
