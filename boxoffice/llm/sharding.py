"""Shards of equal document counts that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Every document starts in a shard by the
hash of its id. In each round Spark brings together where the documents of a
group stand, and the group asks for the shard with most of them that still has
room for all. Groups that ask for the same shard are let in until its quota is
used up; the others ask again in the next round. The largest groups move
first, so only a group that no shard can hold is split, and it fills as few
shards as it can. What has no links then fills the shards up, so that their
counts differ by one at most.

Rounds work on one row for each group of one order of magnitude, not on
documents. The driver only keeps the room that is left in each shard.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice.workspace import new_folder

SHARDS = 16
PARTS = 1024


_log = logging.getLogger(__name__)


def running_total(frame: DataFrame, group: str, by: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its group, in parts by the hash of ``by``, so that a large group is never in one task."""
    parts = frame.withColumn("_part", F.pmod(F.xxhash64(by), F.lit(PARTS)))
    ahead = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = parts.groupBy(group, "_part").agg(F.sum(value).alias("_sum"))
    before = sums.select(group, "_part", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_part").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    summed = parts.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0))).join(before, [group, "_part"])
    return summed.withColumn(name, F.col(name) + F.col("_before")).drop("_part", "_before")


def numbered(frame: DataFrame, group: str, by: str, name: str) -> DataFrame:
    """Number the rows of each group without gaps from 0."""
    return running_total(frame.withColumn("_one", F.lit(1)), group, by, "_one", name).drop("_one")


def _quotas(total: int, shards: int) -> list[int]:
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def _moved(waiting: DataFrame, free: list[int]) -> DataFrame:
    """Let each waiting group ask for a shard, and admit as many as the quotas allow.

    Adds ``wish`` and ``taken``, the number of the group's documents that the
    shard takes: all or none, unless no shard has room for the whole group.
    """
    options = []
    for shard, room in enumerate(free):
        fits = F.col("left") <= room
        nearest = F.when(fits, F.col("votes")[shard]).otherwise(F.lit(room))
        options.append(F.struct(fits.alias("fits"), nearest.alias("nearest"), F.pmod(F.col("link") + shard, F.lit(len(free))).alias("turn"), F.lit(shard).alias("shard")))
    asking = waiting.withColumn("best", F.array_max(F.array(*options))).select("*", F.col("best.shard").alias("wish"), F.col("best.fits").alias("fits")).drop("best")
    room = F.array(*map(F.lit, free))[F.col("wish")]
    taken = F.when(F.col("ahead") + F.col("left") <= room, F.col("left")).when(~F.col("fits") & (F.col("ahead") == 0), room).otherwise(0)
    return running_total(asking, "wish", "link", "left", "ahead").withColumn("taken", taken.cast("long")).drop("ahead", "fits")


def settle(groups: DataFrame, quotas: list[int], folder: str) -> tuple[DataFrame, list[int]]:
    """Move groups round by round until each has its place.

    ``groups`` has ``link``, ``size``, the number ``n`` of documents and how
    many of them start in each shard, as ``votes``. Returns for each part of a
    group its ``first`` and ``last`` document by number and its shard as
    ``settled``; and for each round the links it found cut, counted as
    documents outside their group's best shard.
    """
    spark, free, cuts, rounds = groups.sparkSession, list(quotas), [], []
    groups.withColumn("scale", F.floor(F.log2("n")).cast("int")).write.partitionBy("scale").parquet(f"{folder}/groups")
    stored = spark.read.parquet(f"{folder}/groups") if groups.take(1) else None
    scales = sorted((row[0] for row in stored.select("scale").distinct().collect()), reverse=True) if stored else []
    for scale in scales:
        waiting = stored.where(F.col("scale") == scale).drop("scale").select("*", F.col("n").alias("left"), F.lit(0).cast("long").alias("first"))
        while waiting:
            rounds.append(f"{folder}/round-{len(rounds)}")
            _moved(waiting, free).write.parquet(rounds[-1])
            moved = spark.read.parquet(rounds[-1])
            still = F.count_if(F.col("taken") < F.col("left")).alias("still")
            shards = moved.groupBy("wish").agg(F.sum("taken").alias("taken"), still, F.sum(F.col("n") - F.array_max("votes")).alias("cut")).collect()
            for row in shards:
                free[row["wish"]] -= row["taken"]
            cuts.append(sum(row["cut"] for row in shards))
            _log.info("round %d: %d links cut before it, %d groups still without a place", len(rounds), cuts[-1], sum(row["still"] for row in shards))
            rest = moved.where("taken < left").withColumn("first", F.col("first") + F.col("taken")).withColumn("left", F.col("left") - F.col("taken"))
            waiting = rest.drop("wish", "taken") if any(row["still"] for row in shards) else None
    places = spark.read.parquet(*rounds).where("taken > 0") if rounds else spark.createDataFrame([], "link long, size long, n long, first long, taken long, wish int")
    return places.select("link", "size", "n", "first", (F.col("first") + F.col("taken") - 1).alias("last"), F.col("wish").alias("settled")), cuts


def _with_settled(facts: DataFrame, total: int, quotas: list[int], folder: str) -> DataFrame:
    """Add ``settled``, the shard of each document that has links."""
    spark, start = facts.sparkSession, F.pmod(F.xxhash64("doc_id"), F.lit(len(quotas)))
    votes = F.array(*[F.count_if(start == shard) for shard in range(len(quotas))]).alias("votes")
    groups = facts.groupBy("link", "size").agg(F.count("*").alias("n"), votes).where("n > 1")
    groups, _ = settle(groups, quotas, folder)
    split = F.col("last") - F.col("first") + 1 < F.col("n")
    groups.select("link", "size", "first", "last", "settled", ((F.col("n") * PARTS >= total) | split).alias("large")).write.parquet(f"{folder}/settled")
    groups = spark.read.parquet(f"{folder}/settled")

    # Large groups, of which there are few, are never brought together in one task.
    large = groups.where("large").drop("large")
    keys = F.broadcast(large.select("link", "size").distinct())
    in_large = numbered(facts.join(keys, ["link", "size"]), "link", "doc_id", "number").join(F.broadcast(large), ["link", "size"]).where("number between first and last")
    others = facts.join(keys, ["link", "size"], "left_anti").join(groups.where("not large").select("link", "size", "settled"), ["link", "size"], "left")
    return others.unionByName(in_large.select(others.columns))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every document a ``shard`` and a ``slot`` in it, gapless from 0.

    Also returns ``doc_id``, ``size`` (UTF-8 bytes and one more) and
    ``text_crc32``. A null text counts as empty. Rows without ``doc_id`` and
    repeated rows get slots of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    facts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("link"),
    )
    facts.write.parquet(f"{folder}/facts")
    facts = spark.read.schema(facts.schema).parquet(f"{folder}/facts")
    total = facts.count()
    quotas = _quotas(total, shards)

    # Linked documents come first in a shard; single ones beyond its quota go where there is room.
    placed = _with_settled(facts, total, quotas, folder)
    placed = placed.withColumn("shard", F.coalesce("settled", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(shards)).cast("int")))
    placed = placed.withColumn("queue", F.col("shard") * 2 + F.col("settled").isNull().cast("int")).drop("link", "settled")
    lines = numbered(placed, "queue", "doc_id", "turn")
    lines.write.parquet(f"{folder}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
    sizes = {row["queue"]: row["count"] for row in lines.groupBy("queue").count().collect()}  # two rows a shard
    spare, moves, taken = [], [], 0
    for shard, quota in enumerate(quotas):
        held = sizes.get(2 * shard, 0) + sizes.get(2 * shard + 1, 0)
        moves.append((shard, sizes.get(2 * shard, 0), quota, taken))
        taken += max(held - quota, 0)
        if held < quota:
            spare.append((shard, held, quota - held))
    first, gaps = 0, []
    for shard, held, free in spare:
        gaps.append((first, first + free - 1, shard, held))
        first += free
    shards_now = spark.createDataFrame(moves, "shard int, linked long, quota long, surplus_before long")
    openings = spark.createDataFrame(gaps, "first long, last long, new_shard int, held long")
    at = lines.join(F.broadcast(shards_now), "shard").withColumn("slot", F.col("turn") + F.when(F.col("queue") % 2 == 1, F.col("linked")).otherwise(0))
    at = at.withColumn("surplus", F.when(F.col("slot") >= F.col("quota"), F.col("slot") - F.col("quota") + F.col("surplus_before")))
    final = at.join(F.broadcast(openings), F.col("surplus").between(F.col("first"), F.col("last")), "left")
    moved = F.col("surplus").isNotNull()
    return final.select(
        "doc_id",
        "size",
        "text_crc32",
        F.when(moved, F.col("new_shard")).otherwise(F.col("shard")).alias("shard"),
        F.when(moved, F.col("held") + F.col("surplus") - F.col("first")).otherwise(F.col("slot")).cast("long").alias("slot"),
    )


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """All documents in 16 shards whose counts differ by one at most, equal texts together."""
    placed = shard_documents(spark.read.parquet(f"{source}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
