"""How many different titles a site served in any span of days, from one small summary per day.

The summaries are theta sketches: they can be united and intersected, so every question about a
span is answered from them and never from the dumps. New dumps add sketches of their own, and
those of one day are united when read.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.operators import facts as fx
from viewlens.sources.storage import kept, new_work_dir
from viewlens.sources.tables import read_table
from viewlens.streaming.ingest import complete_dumps, known_dumps, new_dumps, of_dumps
from viewlens.streaming.manifest import publish, published

#: Titles that a sketch tells apart exactly, as a power of two. Beyond them it errs by about 0.8%.
SKETCH_SIZE = 14
SKETCHES = "project string, date date, titles binary"


def add_dumps(lines: DataFrame, table: str) -> None:
    """Summarise the landed dumps that ``table`` has not seen: one sketch per site and day.

    ``lines`` is the whole landing table; dumps that were summarised before are not read again.
    """
    spark = lines.sparkSession
    lines = complete_dumps(lines)
    before = published(spark, table)
    fresh = new_dumps(lines, known_dumps(spark, table))
    if fresh.isEmpty():
        return
    facts = fx.to_facts(of_dumps(lines, fresh)).where("date IS NOT NULL")
    load = uuid.uuid4().hex
    titles = F.theta_sketch_agg("page", SKETCH_SIZE).alias("titles")
    facts.groupBy("project", "date").agg(titles).write.parquet(f"{table}/sketches/{load}")
    fresh.write.parquet(f"{table}/dumps/{load}")
    publish(spark, table, {"loads": [*before.get("loads", []), load]}, before)


def daily_sketches(spark: SparkSession, table: str) -> DataFrame:
    """``(project, date, titles)``: one sketch per site and day."""
    loads = published(spark, table).get("loads", [])
    if not loads:
        return spark.createDataFrame([], SKETCHES)
    parts = spark.read.schema(SKETCHES).parquet(*[f"{table}/sketches/{load}" for load in loads])
    return parts.groupBy("project", "date").agg(F.theta_union_agg("titles", SKETCH_SIZE).alias("titles"))


def titles_in_ranges(sketches: DataFrame) -> DataFrame:
    """``(project, first_date, last_date, pages_est, common_est)`` for all pairs of a site's dates.

    ``pages_est`` counts the different titles from the first to the last date, ``common_est`` those that
    both dates have. Unions of 1, 2, 4, 8 ... days are made once; any range is covered by two of
    them, which may overlap.
    """
    place = Window.partitionBy("project").orderBy("date")
    days = kept(sketches.withColumn("i", F.row_number().over(place)), "daily_sketches")
    longest = days.agg(F.max("i")).head()[0] or 0

    def union(a, b):
        return F.theta_union(a, b, SKETCH_SIZE)

    block = days.select("project", F.lit(0).alias("k"), "i", "titles")
    blocks, k = block, 0
    while 2 ** (k + 1) <= longest:
        ahead = block.select("project", (F.col("i") - 2**k).alias("i"), F.col("titles").alias("more"))
        block = block.join(ahead, ["project", "i"]).select("project", F.lit(k + 1).alias("k"), "i", union("titles", "more").alias("titles"))
        block = kept(block, "range_sketches")
        blocks, k = blocks.union(block), k + 1

    first = days.select("project", F.col("i").alias("a"), F.col("date").alias("first_date"), F.col("titles").alias("on_first"))
    last = days.select("project", F.col("i").alias("b"), F.col("date").alias("last_date"), F.col("titles").alias("on_last"))
    pairs = first.join(last, "project").where("a <= b").withColumn("k", F.floor(F.log2(F.col("b") - F.col("a") + 1)).cast("int"))
    both = F.when(F.col("a") == F.col("b"), F.col("on_first")).otherwise(F.theta_intersection("on_first", "on_last"))
    pairs = pairs.select(
        "project", "first_date", "last_date", "k", "a", F.expr("b + 1 - shiftleft(1, k)").alias("b"),
        F.theta_sketch_estimate(both).alias("common_est"),
    )
    start = blocks.select("project", "k", F.col("i").alias("a"), F.col("titles").alias("start"))
    end = blocks.select("project", "k", F.col("i").alias("b"), F.col("titles").alias("end"))
    found = pairs.join(start, ["project", "k", "a"]).join(end, ["project", "k", "b"])
    return found.select(
        "project", "first_date", "last_date", F.theta_sketch_estimate(union("start", "end")).alias("pages_est"), "common_est"
    )


def distinct_titles_any_range(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Summarise what has landed in ``tables_dir`` and count the titles of every range of days."""
    table = table or new_work_dir(spark, "title_sketches")
    add_dumps(read_table(spark, tables_dir, "dump_lines"), table)
    return titles_in_ranges(daily_sketches(spark, table))
