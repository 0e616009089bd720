"""Weighted rendezvous hashing: every record chooses its shard by its own key.

Each (key, shard) pair has a pseudo-random score and the record goes to the shard with the
highest one. A further shard only wins records for itself, so growing from n to n + 1
shards moves about one record in n + 1 and none between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.common import documents, stored

SHARDS = 8


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 ..) of a key; a shard of weight 2 receives twice the records of one of 1.

    The score is ``weight / -ln(u)`` with u in (0, 1) drawn from the hash of key and shard.
    Null keys are one key of their own.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    scores = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        scores.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("score"), F.lit(-shard).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return (-best["shard"]).cast("int")


def number_within_shards(spark: SparkSession, placed: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add a gapless number from 0 within each shard, without gathering a shard in one task.

    The rows are stored first. Each stored split then numbers its own rows of a shard and
    starts where the splits before it end, so the largest group is one split, however the
    keys are spread.
    """
    rows = placed.select(
        F.struct("*").alias("row"),
        F.col(shard).alias("s"),
        F.spark_partition_id().alias("split"),
        F.monotonically_increasing_id().alias("at"),
    )
    rows = stored(spark, rows, "shards")
    sizes = rows.groupBy("s", "split").agg(F.count("*").alias("n"))
    before = Window.partitionBy("s").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("s", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    local = F.row_number().over(Window.partitionBy("s", "split").orderBy("at")) - 1
    numbered = rows.withColumn("local", local).join(starts, ["s", "split"])
    return numbered.select("row.*", (F.col("start") + F.col("local")).alias(slot))


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, added_weight: float = 1.0) -> DataFrame:
    """Shard of every document by its id: ``doc_id, size, text_crc32, shard, grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 1 (a null text has size 1 and the checksum of the
    empty text), ``grown_shard`` the shard once another one of ``added_weight`` joins. Rows
    with equal ids, nulls too, share a shard; repeated rows stay.
    """
    text, key = F.coalesce("text", F.lit("")), F.col("doc_id")
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, added_weight]).alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight equal shards, by the law that its key alone decides."""
    placed = number_within_shards(spark, assign_shards(documents(spark, tables_dir)))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
