"""The monitoring dashboard's panels as DataFrame operators over a samples table.

Panels: live workers (stat), applications (stat), CPU per container, memory per container
and worker network traffic (time series), plus their legends (max, mean, last value).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.rules import MASTER_JOB, WORKER_JOB
from viewlens.functions.series import full_match, label
from viewlens.operators.timeseries import (
    SPAN_S,
    STEP_S,
    counter_rate,
    gauge_series,
    running_max,
    select_series,
    with_previous,
)
from viewlens.sources.storage import kept

SPARK_CONTAINERS = "spark-.*"
SPARK_WORKERS = "spark-worker.*"


def live_targets(samples: DataFrame, lookback_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """``(cluster, t, live)``: sum of the 0/1 ``up`` gauge of worker targets at each instant."""
    ups = select_series(samples, "up", equals={"job": WORKER_JOB})
    return (
        gauge_series(ups, lookback_s, step_s)
        .groupBy("cluster", "t")
        .agg(F.sum("value").alias("live"))
    )


def _rate_by_name(samples: DataFrame, metric: str, pattern: str, span_s: int, step_s: int) -> DataFrame:
    picked = select_series(samples, metric, matches={"name": pattern})
    return counter_rate(picked, span_s, step_s).groupBy("cluster", "name", "t").agg(F.sum("rate").alias("rate"))


def cpu_by_container(samples: DataFrame, span_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """``(cluster, name, t, cores)``: CPU-seconds rate per series, then summed by name."""
    return _rate_by_name(samples, "container_cpu_usage_seconds_total", SPARK_CONTAINERS, span_s, step_s).withColumnRenamed(
        "rate", "cores"
    )


NETWORK_METRICS = {
    "container_network_receive_bytes_total": "received",
    "container_network_transmit_bytes_total": "sent",
}


def _network_rates(samples: DataFrame, span_s: int, step_s: int, directions) -> DataFrame:
    """Per-worker rates of the selected network counters in one pass, by direction."""
    metrics = [m for m, d in NETWORK_METRICS.items() if d in directions]
    picked = select_series(samples, None, matches={"name": SPARK_WORKERS}, metric_filter=F.col("metric").isin(*metrics))
    direction = F.coalesce(*[F.when(F.col("series").startswith(m + "{"), F.lit(d)) for m, d in NETWORK_METRICS.items()])
    rates = counter_rate(picked, span_s, step_s).withColumn("direction", direction)
    summed = rates.groupBy("cluster", "name", "direction", "t").agg(F.sum("rate").alias("rate"))
    signed = F.when(F.col("direction") == "received", F.col("rate")).when(F.col("rate") == 0, F.lit(0.0)).otherwise(-F.col("rate"))
    return summed.select("cluster", "name", "direction", "t", signed.alias("bytes_per_s"))


def network_received(samples: DataFrame, span_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """``(cluster, name, t, bytes_per_s)`` received by each worker container."""
    return _network_rates(samples, span_s, step_s, ("received",)).drop("direction")


def network_sent(samples: DataFrame, span_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """Bytes sent per second, negated so it plots below the axis (0.0, never -0.0)."""
    return _network_rates(samples, span_s, step_s, ("sent",)).drop("direction")


def combine_series(named_frames: dict[str, DataFrame], label_col: str = "direction") -> DataFrame:
    """Stack several results with the same columns, each tagged with its label."""
    frames = [df.withColumn(label_col, F.lit(name)) for name, df in named_frames.items()]
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame)
    return stacked


def network_traffic(samples: DataFrame, span_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """Received and negated sent rates in one labelled result, computed in one pass over
    both counters (their series keys differ by metric, so rates never mix)."""
    return _network_rates(samples, span_s, step_s, ("received", "sent"))


def memory_by_container(samples: DataFrame, lookback_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """``(series, cluster, name, t, bytes)``: working-set gauge of each spark-* container."""
    picked = select_series(samples, "container_memory_working_set_bytes", matches={"name": SPARK_CONTAINERS})
    return gauge_series(picked, lookback_s, step_s).withColumnRenamed("value", "bytes")


APP_STATES = {"metrics_master_apps_Value": "running", "metrics_master_waitingApps_Value": "waiting"}


def application_counts(samples: DataFrame, lookback_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """``(cluster, state, t, apps)``: running and waiting applications of each master."""
    picked = select_series(
        samples, None, equals={"job": MASTER_JOB}, metric_filter=F.col("metric").isin(*APP_STATES)
    )
    state = F.coalesce(*[F.when(F.col("series").startswith(m + "{"), F.lit(s)) for m, s in APP_STATES.items()])
    gauges = gauge_series(picked, lookback_s, step_s)
    return gauges.groupBy("cluster", state.alias("state"), "t").agg(F.sum("value").alias("apps"))


def panel_counters(samples: DataFrame, span_s: int, step_s: int) -> DataFrame:
    """CPU and worker network rates in one selection and one rate pass, labelled by panel
    line: ``(panel, cluster, name, direction, t, v)`` with sent traffic negated."""
    cpu_metric = "container_cpu_usage_seconds_total"
    name = label(F.col("labels"), "name")
    wanted = ((F.col("metric") == cpu_metric) & full_match(name, SPARK_CONTAINERS)) | (
        F.col("metric").isin(*NETWORK_METRICS) & full_match(name, SPARK_WORKERS)
    )
    picked = select_series(samples, None, metric_filter=wanted)
    line = F.coalesce(
        F.when(F.col("series").startswith(cpu_metric + "{"), F.lit("")),
        *[F.when(F.col("series").startswith(m + "{"), F.lit(d)) for m, d in NETWORK_METRICS.items()],
    )
    rates = counter_rate(picked, span_s, step_s).withColumn("direction", line)
    summed = rates.groupBy("cluster", "name", "direction", "t").agg(F.sum("rate").alias("rate"))
    value = (
        F.when(F.col("direction") != "sent", F.col("rate")).when(F.col("rate") == 0, F.lit(0.0)).otherwise(-F.col("rate"))
    )
    panel = F.when(F.col("direction") == "", F.lit("cpu")).otherwise(F.lit("network"))
    return summed.select(panel.alias("panel"), "cluster", "name", "direction", "t", value.alias("v"))


def series_summary(samples: DataFrame, span_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """Legend statistics per panel line: maximum, mean and number of points.

    CPU and network lines come from one counter pass; memory is summed per cluster, name
    and instant over its series first.
    """
    counters = panel_counters(samples, span_s, step_s)
    mem = (
        memory_by_container(samples, span_s, step_s)
        .groupBy("cluster", "name", "t")
        .agg(F.sum("bytes").alias("v"))
        .select(F.lit("memory").alias("panel"), "cluster", "name", F.lit("").alias("direction"), "t", "v")
    )
    lines = counters.unionByName(mem)
    return lines.groupBy("panel", "cluster", "name", "direction").agg(
        F.max("v").alias("max_value"), F.avg("v").alias("mean_value"), F.count(F.lit(1)).alias("points")
    )


MEMORY_METRIC = "container_memory_working_set_bytes"


def dashboard_lines(samples: DataFrame, span_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """Every line of the five panels: ``(cluster, panel, series, t, value)``.

    Panels 1 to 5 are live workers, applications, CPU, memory and network. All counters take
    one pass over the samples and all gauges another.
    """
    job, name = label(F.col("labels"), "job"), label(F.col("labels"), "name")
    wanted = (
        ((F.col("metric") == "up") & (job == WORKER_JOB))
        | (F.col("metric").isin(*APP_STATES) & (job == MASTER_JOB))
        | ((F.col("metric") == MEMORY_METRIC) & full_match(name, SPARK_CONTAINERS))
    )
    metric = F.substring_index("series", "{", 1)
    state = F.coalesce(*[F.when(metric == m, F.lit(s)) for m, s in APP_STATES.items()])
    gauges = gauge_series(select_series(samples, None, metric_filter=wanted), span_s, step_s).select(
        "cluster",
        F.when(metric == "up", 1).when(state.isNotNull(), 2).otherwise(4).alias("panel"),
        F.when(metric == "up", "workers").when(state == "running", "apps").when(state == "waiting", "en attente")
        .otherwise(F.col("name")).alias("series"),
        "t",
        "value",
    )
    summed = gauges.groupBy("cluster", "panel", "series", "t").agg(F.sum("value").alias("value"))
    suffix = F.when(F.col("direction") == "received", " rx").when(F.col("direction") == "sent", " tx").otherwise("")
    counters = panel_counters(samples, span_s, step_s).select(
        "cluster",
        F.when(F.col("panel") == "cpu", 3).otherwise(5).alias("panel"),
        F.concat("name", suffix).alias("series"),
        "t",
        F.col("v").alias("value"),
    )
    return summed.unionByName(counters)


def readouts(lines: DataFrame) -> DataFrame:
    """The figures printed beside the panels: ``(cluster, panel, series, calc, value, color)``.

    Panels 1 and 2 show last values with their colour, the others a legend of maxima, that of
    CPU also means. Sent traffic is negative, so its maximum is the value nearest zero.
    """
    found = lines.groupBy("cluster", "panel", "series").agg(
        F.max_by("value", "t").alias("last"), F.max("value").alias("max"), F.avg("value").alias("mean")
    )

    def figure(calc: str, value: str, color=None):
        color = F.lit(None).cast("string") if color is None else color
        return F.struct(F.lit(calc).alias("calc"), F.col(value).alias("value"), color.alias("color"))

    live = threshold_status(F.col("last"), [(1.0, "green")], "red")
    shown = (
        F.when(F.col("panel") == 1, F.array(figure("lastNotNull", "last", live)))
        .when(F.col("panel") == 2, F.array(figure("lastNotNull", "last", F.lit("blue"))))
        .when(F.col("panel") == 3, F.array(figure("max", "max"), figure("mean", "mean")))
        .otherwise(F.array(figure("max", "max")))
    )
    return found.select("cluster", "panel", "series", F.explode(shown).alias("f")).select(
        "cluster", "panel", "series", "f.*"
    )


def dashboard_readouts(samples: DataFrame, minutes: int = 30) -> DataFrame:
    """The readouts of each cluster over the ``minutes`` before its own newest sample.

    Samples older than the first instant's window cannot change a figure and are skipped.
    """
    located = samples.withColumn("cluster", label(F.col("labels"), "cluster"))
    ends = located.groupBy("cluster").agg(F.max("ts").alias("as_of")).withColumnRenamed("cluster", "of_cluster")
    ends = kept(ends, "newest_samples")
    range_start = F.col("as_of") - F.expr(f"INTERVAL {minutes} MINUTES")
    same = F.col("cluster").eqNullSafe(F.col("of_cluster"))
    recent = located.join(ends, same & (F.col("ts") >= range_start - F.expr(f"INTERVAL {SPAN_S} SECONDS")), "left_semi")
    lines = dashboard_lines(recent.drop("cluster")).join(ends, same)
    return readouts(lines.where(F.col("t").between(range_start, F.col("as_of"))))


def live_worker_status(live: DataFrame) -> DataFrame:
    """Latest live-worker count per cluster, ``red`` below one and ``green`` from one.

    ``live`` has one row per cluster and instant, so ``max_by`` picks the latest count
    exactly and the aggregate stays hash-based.
    """
    latest = live.groupBy("cluster").agg(F.max("t").alias("t"), F.max_by("live", "t").alias("live"))
    return latest.select(
        "cluster",
        "t",
        "live",
        threshold_status(F.col("live"), [(1.0, "green")], "red").alias("status"),
    )


def threshold_status(value, steps: list[tuple[float, str]], base: str):
    """Label of the highest step reached (steps ascending), ``base`` below the first."""
    out = F.lit(base)
    for limit, name in steps:
        out = F.when(value >= F.lit(limit), F.lit(name)).otherwise(out)
    return out


def target_availability(samples: DataFrame) -> DataFrame:
    """Share of scrapes in which each target was up, per cluster, job and instance.

    One sample per series and ts (repeats count once), null values ignored.
    """
    ups = select_series(samples, "up").where(F.col("value").isNotNull())
    per_scrape = ups.groupBy("series", "ts").agg(
        F.first("labels").alias("labels"), F.max("value").alias("value")
    )
    return (
        per_scrape.select(
            label(F.col("labels"), "cluster").alias("cluster"),
            label(F.col("labels"), "job").alias("job"),
            label(F.col("labels"), "instance").alias("instance"),
            "ts",
            "value",
        )
        .groupBy("cluster", "job", "instance")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(F.col("value") == 1.0).alias("up_samples"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .select(
            "cluster",
            "job",
            "instance",
            "samples",
            "up_samples",
            (F.col("up_samples") / F.col("samples")).alias("availability"),
            "first_ts",
            "last_ts",
        )
    )


def waiting_app_episodes(counts: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Maximal runs of grid instants, ``step_s`` apart, with waiting applications.

    Gaps and islands without ordering a cluster in one task: an instant starts an episode
    when the previous waiting instant is not exactly one step earlier (bucketed previous
    row), and each instant belongs to the latest start so far (bucketed running maximum).
    """
    waiting = counts.where((F.col("state") == "waiting") & (F.col("apps") > 0)).select("cluster", "t", "apps")
    paired = with_previous(waiting, "cluster", "t", [])
    gap = F.unix_micros("t") - F.unix_micros("prev_t")
    starts = paired.withColumn(
        "_start_t", F.when(F.col("prev_t").isNull() | (gap != F.lit(step_s * 1_000_000)), F.col("t"))
    )
    numbered = running_max(starts, "cluster", "t", "_start_t", "start_t")
    return numbered.groupBy("cluster", "start_t").agg(
        F.max("t").alias("end_t"),
        F.count(F.lit(1)).alias("points"),
        F.max("apps").alias("max_waiting"),
    )


def target_down_episodes(samples: DataFrame) -> DataFrame:
    """Stretches in which a scrape target reported ``up`` = 0.

    One sample per series and ts (greatest value), nulls ignored. An episode is a maximal
    run of consecutive samples of a series with value 0; it ends at its last 0 sample and
    ``recovered_at`` is the next sample (null while still down). Built from the bucketed
    previous-sample and running-maximum operators, so a long series is never ordered in
    one task.
    """
    ups = select_series(samples, "up").where(F.col("value").isNotNull())
    per_scrape = ups.groupBy("series", "ts").agg(F.first("labels").alias("labels"), F.max("value").alias("value"))
    paired = with_previous(per_scrape, "series", "ts", ["value"])
    down = F.col("value") == 0
    was_down = F.coalesce(F.col("prev_value") == 0, F.lit(False))
    marked = paired.withColumn("_start_ts", F.when(down & ~was_down, F.col("ts")))
    numbered = running_max(marked, "series", "ts", "_start_ts", "start_ts")
    episodes = numbered.where(down).groupBy("series", "start_ts").agg(
        F.first("labels").alias("labels"),
        F.max("ts").alias("end_ts"),
        F.count(F.lit(1)).alias("samples"),
    )
    recoveries = paired.where(~down & was_down).select(
        "series", F.col("prev_ts").alias("end_ts"), F.col("ts").alias("recovered_at")
    )
    return episodes.join(recoveries, ["series", "end_ts"], "left").select(
        "series",
        label(F.col("labels"), "cluster").alias("cluster"),
        label(F.col("labels"), "job").alias("job"),
        label(F.col("labels"), "instance").alias("instance"),
        "start_ts",
        "end_ts",
        "samples",
        "recovered_at",
    )
