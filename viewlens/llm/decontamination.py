"""Benchmark decontamination: short test items found inside documents of any length.

An ordinary MinHash comparison fails when one set is a thousand times larger, so only the
items are sketched: of each item's five-word shingles the lowest hashes are kept, and a
document is a candidate when its full shingle set holds one of them. Items are partitioned
by size, and each partition's sketch is long enough that an item contained to the asked
degree cannot escape: with at most a share of 1 - c of the shingles missing, one kept hash
more than that must be present. Candidates are then verified on the exact shingle sets.
An item shorter than a shingle, a brief question say, is one shingle as a whole, and documents
are probed at the lengths of such items too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.common import documents, normal_words, sized, stored

SHINGLE = 5


def shingles(texts: DataFrame, *keys: str, short: tuple[int, ...] = ()) -> DataFrame:
    """One row per five-word window of column ``text``: the key columns and its 64-bit hash.

    Windows of the lengths in ``short`` come as well.
    """
    words = texts.select(*keys, normal_words(F.col("text")).alias("w"))
    least = min((SHINGLE, *short))
    starts = F.when(F.size("w") >= least, F.sequence(F.lit(0), F.size("w") - least))
    # An inner explode would make the planner test, and so split, every text a second time.
    at = words.select(*keys, "w", F.explode_outer(starts).alias("i")).filter("i is not null")

    def window(length: int) -> Column:
        return F.xxhash64(*[F.get("w", F.col("i") + k) for k in range(length)])

    if not short:
        return at.select(*keys, window(SHINGLE).alias("shingle"))
    fitting = [F.when(F.col("i") + length <= F.size("w"), window(length)) for length in (*short, SHINGLE)]
    return at.select(*keys, F.explode(F.array(*fitting)).alias("shingle")).filter("shingle is not null")


def short_items(items: DataFrame, min_words: int) -> DataFrame:
    """Items too short for a shingle, ``item_id, n, shingle``: all their ``n`` words make one."""
    words = items.select("item_id", normal_words(F.col("text")).alias("w"))
    words = words.select("item_id", F.size("w").alias("n"), F.xxhash64(*[F.get("w", F.lit(k)) for k in range(SHINGLE - 1)]).alias("shingle"))
    return words.filter(F.col("n").between(min_words, SHINGLE - 1))


def sketch_items(item_shingles: DataFrame, containment: float) -> DataFrame:
    """The lowest shingle hashes of each item, as many as its size partition needs.

    Partitions are powers of two of the shingle count; the sketch length follows from the
    partition's largest size, so every item of it is found.
    """
    whole = item_shingles.groupBy("item_id").agg(F.sort_array(F.collect_set("shingle")).alias("all"))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("all"))) + 1) - 1
    length = (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")
    return whole.select("item_id", F.explode(F.slice("all", F.lit(1), length)).alias("shingle"))


def find_contaminated(
    spark: SparkSession, docs: DataFrame, items: DataFrame, containment: float = 0.8, min_words: int = 3
) -> DataFrame:
    """Pairs of a document and an item it contains: ``doc_id, text_hash, item_id, containment``.

    A pair is returned when at least ``containment`` of the item's distinct five-word shingles
    occur in the document, letter case and punctuation aside. An item of fewer than five words
    is found where all its words stand in a row. Items of fewer than ``min_words``, null texts
    among them, match nothing, as one or two words say nothing of where they come from. Rows that
    repeat the same id and text give one pair; ``text_hash`` tells rows of one id and different
    texts apart.
    """
    items = items.select("item_id", "text").distinct()
    brief = stored(spark, short_items(items, min_words), "short-items")
    short = tuple(sorted(r.n for r in brief.select("n").distinct().collect()))
    item_shingles = shingles(items, "item_id").union(brief.select("item_id", "shingle"))
    item_shingles = stored(spark, item_shingles.distinct(), "item-shingles")
    sketches = stored(spark, sketch_items(item_shingles, containment), "item-sketches")

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    hits = shingles(texts, "doc_id", "text_hash", short=short).join(sketches, "shingle")
    candidates = stored(spark, hits.select("doc_id", "text_hash", "item_id").distinct(), "candidates")

    suspects = candidates.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"))
    suspect_texts = texts.join(sized(suspects), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "semi")
    held = shingles(suspect_texts, "doc_id", "text_hash", short=short).join(item_shingles, "shingle").distinct()
    found = held.groupBy("doc_id", "text_hash", "item_id").agg(F.count("*").alias("n"))
    pair = candidates.select(F.struct("doc_id", "text_hash", "item_id").alias("pair"))
    found = found.join(pair, F.struct("doc_id", "text_hash", "item_id").eqNullSafe(F.col("pair")), "semi")
    sizes = item_shingles.groupBy(F.col("item_id").alias("item")).agg(F.count("*").alias("size"))
    share = F.col("n") / F.col("size")
    return (
        found.join(sizes, F.col("item_id").eqNullSafe(F.col("item")))
        .select("doc_id", "text_hash", "item_id", share.alias("containment"))
        .filter(F.col("containment") >= containment)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The documents that contain no item, with all their columns."""
    found = stored(spark, find_contaminated(spark, docs, items, containment).select("doc_id", "text_hash").distinct(), "contaminated")
    row = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    return row.join(sized(found), same, "anti").select("row.*")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the share found."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return find_contaminated(spark, documents(spark, tables_dir), items).select("doc_id", "item_id", "containment")
