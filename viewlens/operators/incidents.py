"""Silent scrape targets, and incidents made of all signs of trouble on a cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.series import label
from viewlens.functions.timegrid import seconds_between
from viewlens.operators.timeseries import is_counter, resets, running_max, select_series, with_previous

TARGET = ("cluster", "job", "instance")
#: Job that is only up while an application runs.
PASSING_JOB = "spark-driver"


def signs_of_life(samples: DataFrame, passing_job: str = PASSING_JOB) -> DataFrame:
    """``(cluster, job, instance, ts)``: the instants at which each scrape target was up."""
    target = [label(F.col("labels"), name).alias(name) for name in TARGET]
    up = samples.where((F.col("metric") == "up") & (F.col("value") == 1)).select(*target, "ts")
    return up.where(~F.col("job").eqNullSafe(F.lit(passing_job))).distinct()


def newest_by_cluster(samples: DataFrame) -> DataFrame:
    """``(cluster, newest)``: the greatest instant of each cluster over all its samples."""
    return samples.groupBy(label(F.col("labels"), "cluster").alias("cluster")).agg(F.max("ts").alias("newest"))


def silences(signs: DataFrame, newest: DataFrame, after_s: int = 60) -> DataFrame:
    """``(cluster, job, instance, since, back, newest)``: stretches of more than ``after_s`` seconds without a sign of life.

    ``since`` is the last sign before the silence and ``back`` the first one after it, null while the target is
    still silent at its cluster's ``newest`` sample. Missing labels are values of their own.
    """
    named = signs.withColumn("target", F.to_json(F.struct(*TARGET)))
    paired = with_previous(named, "target", "ts", [])
    ended = paired.where(seconds_between(F.col("prev_ts"), F.col("ts")) > after_s)
    ended = ended.select(*TARGET, F.col("prev_ts").alias("since"), F.col("ts").alias("back"))
    last = signs.groupBy(*TARGET).agg(F.max("ts").alias("since")).withColumn("back", F.lit(None).cast("timestamp"))
    of = newest.select(F.col("cluster").alias("of"), "newest")
    every = ended.union(last).join(of, F.col("cluster").eqNullSafe(F.col("of"))).drop("of")
    return every.where(F.col("back").isNotNull() | (seconds_between(F.col("since"), F.col("newest")) > after_s))


def target_alerts(found: DataFrame, after_s: int = 60) -> DataFrame:
    """``(cluster, job, instance, event, since, at)``: an alert ``silent`` per silence, and ``back`` once it has ended."""
    silent = F.struct(F.lit("silent").alias("event"), (F.col("since") + F.make_dt_interval(secs=F.lit(after_s))).alias("at"))
    back = F.when(F.col("back").isNotNull(), F.struct(F.lit("back").alias("event"), F.col("back").alias("at")))
    alerts = found.select(*TARGET, "since", F.explode(F.array_compact(F.array(silent, back))).alias("alert"))
    return alerts.select(*TARGET, "alert.event", "since", "alert.at")


def group_signs(signs: DataFrame, apart_s: int = 300) -> DataFrame:
    """Join signs ``(cluster, kind, start, end, ongoing)`` of one cluster that overlap or lie at most ``apart_s`` apart.

    Returns ``(cluster, start_at, end_at, kinds, signs, ongoing)``. Signs join directly or through others. No
    cluster's history is ordered in one task.
    """
    of = F.to_json(F.struct("cluster")).alias("of")
    starts = signs.groupBy("cluster", of, "start").agg(
        F.max("end").alias("end"), F.collect_set("kind").alias("kinds"), F.count(F.lit(1)).alias("signs"), F.max("ongoing").alias("ongoing")
    )
    reached = running_max(starts, "of", "start", "end", "reach")
    paired = with_previous(reached, "of", "start", ["reach"])
    first = F.col("prev_reach").isNull() | (seconds_between(F.col("prev_reach"), F.col("start")) > apart_s)
    joined = running_max(paired.withColumn("began", F.when(first, F.col("start"))), "of", "start", "began", "start_at")
    return joined.groupBy("cluster", "start_at").agg(
        F.max("end").alias("end_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("kinds")))).alias("kinds"),
        F.sum("signs").alias("signs"),
        F.max("ongoing").alias("ongoing"),
    )


def incident_timeline(samples: DataFrame, checks: DataFrame) -> DataFrame:
    """Incidents per cluster from silent targets, container restarts and failed health ``checks``.

    See :func:`group_signs`. A silence that has not ended lasts until its cluster's newest sample.
    """
    silent = silences(signs_of_life(samples), newest_by_cluster(samples)).select(
        "cluster", F.lit("target_silent").alias("kind"), F.col("since").alias("start"),
        F.coalesce("back", "newest").alias("end"), F.col("back").isNull().alias("ongoing"),
    )
    restarts = resets(select_series(samples, None, metric_filter=is_counter(F.col("metric"))))
    restarts = restarts.select("cluster", F.lit("restart"), "ts", "ts", F.lit(False))
    failed = checks.where(~F.col("healthy")).select("cluster", F.lit("check_failed"), "taken_at", "taken_at", F.lit(False))
    return group_signs(silent.union(restarts).union(failed))
