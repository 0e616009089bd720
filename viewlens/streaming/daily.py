"""The daily per-page, per-project aggregate table, kept current dump by dump.

Applying new dumps rewrites only the dates they touch, into new folders. One manifest entry
then replaces those dates and names the dumps they have absorbed, so after a stop a dump is
either wholly counted or not at all, and applying one again changes nothing.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import facts as fx
from viewlens.sources.storage import kept, new_work_dir
from viewlens.sources.tables import read_table
from viewlens.streaming.ingest import complete_dumps, known_dumps, new_dumps, of_dumps
from viewlens.streaming.manifest import publish, published

DAILY = "project string, page string, views bigint, facts bigint, date date"
COLUMNS = ("project", "page", "date", "views", "facts")
NO_DATE = "__HIVE_DEFAULT_PARTITION__"


def _days(spark: SparkSession, table: str, days: dict[str, str]) -> DataFrame:
    """The stored rows of some dates, given the version folder that holds each."""
    if not days:
        return spark.createDataFrame([], DAILY).select(*COLUMNS)
    paths = [f"{table}/versions/version={version}/date={day}" for day, version in days.items()]
    return spark.read.schema(DAILY).option("basePath", f"{table}/versions").parquet(*paths).select(*COLUMNS)


def applied_files(spark: SparkSession, table: str) -> DataFrame:
    """``(month_dir, file_name)`` of every dump the table has absorbed."""
    return known_dumps(spark, table)


def apply_files(lines: DataFrame, table: str) -> None:
    """Fold all landed dumps that the table has not absorbed yet into it.

    ``lines`` is the whole landing table, so that a dump is taken with all its lines however
    they are spread over files. The driver handles the list of dates, not their rows.
    """
    spark = lines.sparkSession
    lines = complete_dumps(lines)
    state = published(spark, table)
    fresh = new_dumps(lines, applied_files(spark, table))
    if fresh.isEmpty():
        return
    facts = fx.to_facts(of_dumps(lines, fresh))
    sums = facts.groupBy("project", "page", "date").agg(F.sum("views").alias("views"), F.count("*").alias("facts"))
    sums = kept(sums.select(*COLUMNS), "daily_increments")
    touched = [NO_DATE if r.date is None else r.date.isoformat() for r in sums.select("date").distinct().collect()]
    before = _days(spark, table, {day: v for day, v in state.get("days", {}).items() if day in touched})
    merged = before.union(sums).groupBy("project", "page", "date").agg(F.sum("views").alias("views"), F.sum("facts").alias("facts"))
    version = uuid.uuid4().hex
    merged.write.partitionBy("date").parquet(f"{table}/versions/version={version}")
    fresh.write.parquet(f"{table}/dumps/{version}")
    days = state.get("days", {}) | dict.fromkeys(touched, version)
    publish(spark, table, {"days": days, "loads": [*state.get("loads", []), version]}, state)


def daily_page_views(spark: SparkSession, table: str) -> DataFrame:
    """``(project, page, date, views, facts)`` as last published."""
    return _days(spark, table, published(spark, table).get("days", {}))


def upsert_daily_page_views(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Fold every landed dump of ``tables_dir`` into the daily table and return it."""
    work = work or new_work_dir(spark, "daily_page_views")
    apply_files(read_table(spark, tables_dir, "dump_lines"), f"{work}/daily")
    return daily_page_views(spark, f"{work}/daily")
