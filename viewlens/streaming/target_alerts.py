"""Streaming alarm for scrape targets that show no life for a minute.

Each micro-batch stores the signs of life it holds. Judging reads the stored signs and adds the alerts
that were not reported before to a table of their own, so an alert is given once, also after a
restart, and a silence is reported before the target is back.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators.incidents import TARGET, newest_by_cluster, signs_of_life, silences, target_alerts
from viewlens.sources.storage import new_work_dir
from viewlens.sources.tables import stream_table
from viewlens.streaming.tables import append_batch, complete_batches, read_batches, run_to_end

SIGNS = "cluster string, job string, instance string, ts timestamp"
NEWEST = "cluster string, newest timestamp"
ALERTS = "cluster string, job string, instance string, event string, since timestamp, at timestamp"


def store_signs(samples: DataFrame, work: str, checkpoint: str, available_now: bool = True):
    """Keep the signs of life and each cluster's newest instant of every batch of ``samples``."""

    def store(batch: DataFrame, number: int) -> None:
        append_batch(signs_of_life(batch), f"{work}/signs", number)
        append_batch(newest_by_cluster(batch), f"{work}/newest", number)

    return run_to_end(samples.writeStream.foreachBatch(store), checkpoint, available_now)


def emit_target_alerts(spark: SparkSession, work: str, wait_s: int = 0) -> None:
    """Append all alerts that are due and were not given yet.

    An alert is due ``wait_s`` seconds after its time, by the newest sample of its cluster; samples may arrive
    late by that much. With 0, all samples so far must have arrived.
    """
    newest = read_batches(spark, f"{work}/newest", NEWEST).groupBy("cluster").agg(F.max("newest").alias("newest"))
    signs = read_batches(spark, f"{work}/signs", SIGNS).distinct()
    due = newest.select("cluster", (F.col("newest") - F.make_dt_interval(secs=F.lit(wait_s))).alias("until"))
    found = target_alerts(silences(signs, newest)).join(due.withColumnRenamed("cluster", "of"), F.col("cluster").eqNullSafe(F.col("of")))
    found = found.where("at <= until").select(*TARGET, "event", "since", "at")
    given = read_batches(spark, f"{work}/alerts", ALERTS)

    def named(alerts: DataFrame) -> DataFrame:
        return alerts.withColumn("alert", F.to_json(F.struct(*TARGET, "event"))).withColumn("us", F.unix_micros("since"))

    fresh = named(found).join(named(given).select("alert", "us"), ["alert", "us"], "left_anti").drop("alert", "us")
    append_batch(fresh, f"{work}/alerts", len(complete_batches(spark, f"{work}/alerts")))


def stream_target_alerts(spark: SparkSession, tables_dir: str, work: str | None = None, wait_s: int = 0) -> DataFrame:
    """Take in all samples that have landed in ``tables_dir``, then emit; return all alerts so far."""
    work = work or new_work_dir(spark, "target_alerts")
    store_signs(stream_table(spark, tables_dir, "metric_samples"), work, f"{work}/_checkpoint")
    emit_target_alerts(spark, work, wait_s)
    return read_batches(spark, f"{work}/alerts", ALERTS)
