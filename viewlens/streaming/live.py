"""Live aggregates kept current as files land.

Each micro-batch adds its own partial result: view sums per hour and page, view sums per
page, or the newest sample per worker target and grid instant. Sums and maxima combine in
any order, so files may land late and samples may arrive in any order without loss.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.rules import WORKER_JOB
from viewlens.functions.timegrid import grid_instants, micros_to_ts
from viewlens.operators import facts as fx, traffic
from viewlens.operators.timeseries import SPAN_S, STEP_S, select_series
from viewlens.sources.storage import new_work_dir
from viewlens.sources.tables import stream_table
from viewlens.streaming.ingest import complete_dumps, dump_lines_stream
from viewlens.streaming.tables import append_batch, read_batches, run_to_end

HOUR_PAGES = "date date, hour int, page string, views bigint"
PAGE_TOTALS = "page string, views bigint"
TARGET_POINTS = "cluster string, series string, t_us bigint, newest struct<ts: timestamp, value: double>"


def _sum_views(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("views").alias("views"))


def maintain_hour_pages(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Add each batch's French views per ``(date, hour, page)`` to ``table``."""
    facts = traffic.keep_projects(fx.to_facts(complete_dumps(lines)))
    writer = facts.writeStream.foreachBatch(
        lambda batch, number: append_batch(_sum_views(batch, "date", "hour", "page"), table, number)
    )
    return run_to_end(writer, checkpoint, available_now)


def hourly_totals_from(spark: SparkSession, table: str) -> DataFrame:
    """``(date, hour, views, pages)`` from the maintained per-page table."""
    rows = _sum_views(read_batches(spark, table, HOUR_PAGES), "date", "hour", "page")
    return rows.groupBy("date", "hour").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("pages"))


def stream_hourly_totals(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Hourly French totals over everything landed, late files included."""
    work = work or new_work_dir(spark, "hourly_totals")
    maintain_hour_pages(dump_lines_stream(spark, tables_dir), f"{work}/hour_pages", f"{work}/_checkpoint")
    return hourly_totals_from(spark, f"{work}/hour_pages")


def maintain_page_totals(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Add each batch's views per ranked article to ``table``."""
    ranked = traffic.articles(fx.to_facts(complete_dumps(lines)))
    writer = ranked.writeStream.foreachBatch(
        lambda batch, number: append_batch(_sum_views(batch, "page"), table, number)
    )
    return run_to_end(writer, checkpoint, available_now)


def top_pages_from(spark: SparkSession, table: str, k: int = 100) -> DataFrame:
    """Top-k articles ``(page, views)`` from the maintained totals."""
    return traffic.top_k(_sum_views(read_batches(spark, table, PAGE_TOTALS), "page"), k)


def stream_top_pages(
    spark: SparkSession, tables_dir: str, k: int = 100, work: str | None = None
) -> DataFrame:
    """Top-k French articles over everything landed so far."""
    work = work or new_work_dir(spark, "top_pages")
    maintain_page_totals(dump_lines_stream(spark, tables_dir), f"{work}/page_totals", f"{work}/_checkpoint")
    return top_pages_from(spark, f"{work}/page_totals", k)


def _newest(points: DataFrame) -> DataFrame:
    return points.groupBy("cluster", "series", "t_us").agg(F.max("newest").alias("newest"))


def target_points(samples: DataFrame, lookback_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """Worker ``up`` samples spread onto the grid instants whose lookback holds them."""
    ups = select_series(samples, "up", equals={"job": WORKER_JOB}).where(F.col("value").isNotNull())
    return ups.select(
        "cluster",
        "series",
        F.explode(grid_instants(F.col("ts"), lookback_s, step_s)).alias("t_us"),
        F.struct("ts", "value").alias("newest"),
    )


def maintain_live_targets(samples: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Add each batch's newest ``up`` sample per series and instant to ``table``."""
    writer = target_points(samples).writeStream.foreachBatch(
        lambda batch, number: append_batch(_newest(batch), table, number)
    )
    return run_to_end(writer, checkpoint, available_now)


def live_targets_from(spark: SparkSession, table: str) -> DataFrame:
    """``(cluster, t, live)`` from the maintained per-series table."""
    rows = _newest(read_batches(spark, table, TARGET_POINTS))
    return rows.groupBy("cluster", micros_to_ts(F.col("t_us")).alias("t")).agg(F.sum("newest.value").alias("live"))


def stream_live_targets(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Worker targets up per cluster and instant, maintained as samples land."""
    work = work or new_work_dir(spark, "live_targets")
    maintain_live_targets(stream_table(spark, tables_dir, "metric_samples"), f"{work}/points", f"{work}/_checkpoint")
    return live_targets_from(spark, f"{work}/points")
