"""Dashboard queries over the ``metric_samples`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import panels, sketches, timeseries as ts
from viewlens.sources.storage import kept
from viewlens.sources.tables import read_table

#: Names of the dashboard's panels, in their order.
PANELS = ("live_workers", "applications", "cpu", "memory", "network")


def samples_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def select_series(
    spark: SparkSession,
    tables_dir: str,
    metric: str | None = "container_cpu_usage_seconds_total",
    equals: dict | None = None,
    matches: dict | None = None,
) -> DataFrame:
    """Samples picked by dashboard selectors: ``(series, cluster, name, ts, value)``."""
    matches = {"name": "spark-.*"} if matches is None else matches
    picked = ts.select_series(samples_of(spark, tables_dir), metric, equals, matches)
    return picked.select("series", "cluster", "name", "ts", "value")


def recent_samples(spark: SparkSession, tables_dir: str, as_of=None, span: str = "30 minutes") -> DataFrame:
    """Samples of the trailing range the dashboard shows."""
    return ts.recent_samples(samples_of(spark, tables_dir), as_of, span)


def counter_rate(spark: SparkSession, tables_dir: str, span_s: int = 60, step_s: int = 10) -> DataFrame:
    """Per-second rate of every counter series on the grid."""
    counters = ts.select_series(samples_of(spark, tables_dir), None, metric_filter=ts.is_counter(F.col("metric")))
    return ts.counter_rate(counters, span_s, step_s).select("series", "t", "rate")


def gauge_series(spark: SparkSession, tables_dir: str, lookback_s: int = 60, step_s: int = 10) -> DataFrame:
    """Value of every gauge series at each grid instant."""
    gauges = ts.select_series(samples_of(spark, tables_dir), None, metric_filter=~ts.is_counter(F.col("metric")))
    return ts.gauge_series(gauges, lookback_s, step_s).select("series", "t", "value")


def live_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worker targets up per cluster and instant."""
    return panels.live_targets(samples_of(spark, tables_dir))


def cpu_by_container(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU cores in use per spark-* container."""
    return panels.cpu_by_container(samples_of(spark, tables_dir))


def network_received(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes received per second per worker container."""
    return panels.network_received(samples_of(spark, tables_dir))


def network_sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes sent per second per worker container, negated."""
    return panels.network_sent(samples_of(spark, tables_dir))


def network_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received and sent worker traffic in one labelled result."""
    return panels.network_traffic(samples_of(spark, tables_dir))


def memory_by_container(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working-set memory per spark-* container series."""
    return panels.memory_by_container(samples_of(spark, tables_dir))


def application_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running and waiting applications per cluster master."""
    return panels.application_counts(samples_of(spark, tables_dir))


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legend maxima and means of the CPU, memory and network panels."""
    return panels.series_summary(samples_of(spark, tables_dir))


def latest_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last non-null value of every series."""
    return ts.latest_value(ts.select_series(samples_of(spark, tables_dir), None))


def live_worker_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest live-worker count per cluster with its colour."""
    return panels.live_worker_status(panels.live_targets(samples_of(spark, tables_dir)))


def target_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of scrapes each target was up."""
    return panels.target_availability(samples_of(spark, tables_dir))


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resets of every counter series."""
    counters = ts.select_series(samples_of(spark, tables_dir), None, metric_filter=ts.is_counter(F.col("metric")))
    return ts.counter_resets(counters)


def scrape_gaps(spark: SparkSession, tables_dir: str, max_gap_s: float = 20.0) -> DataFrame:
    """Stretches where a series missed scrapes."""
    return ts.scrape_gaps(ts.select_series(samples_of(spark, tables_dir), None), max_gap_s)


def waiting_app_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Episodes with applications waiting on a master."""
    return panels.waiting_app_episodes(panels.application_counts(samples_of(spark, tables_dir)))


def approx_cpu_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and tail CPU use per container with bounded rank error."""
    cores = panels.cpu_by_container(samples_of(spark, tables_dir))
    return sketches.approx_quantiles(cores, ["cluster", "name"], "cores", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, accuracy)


def monitoring_dashboard(spark: SparkSession, tables_dir: str, as_of=None, span: str = "30 minutes") -> DataFrame:
    """The whole dashboard for one time range, in one long result.

    ``(panel, cluster, series, calc, t, value, color)``: the points of the five panels within
    ``[as_of - span, as_of]`` (``calc`` is ``point``), and the last values, colours and
    legends printed beside them (``t`` is null). ``as_of`` defaults to the newest sample.
    Samples are restricted to the range widened by one minute first, so the first windows are
    whole; the bounds are literals and reach the Parquet reader.
    """
    samples = samples_of(spark, tables_dir)
    end = ts.newest_instant(samples) if as_of is None else as_of
    lines = panels.dashboard_lines(ts.in_range(samples, end, span, widen="60 seconds"))
    end_col = F.lit(end).cast("timestamp")
    lines = kept(lines.where(F.col("t").between(end_col - F.expr(f"INTERVAL {span}"), end_col)), "dashboard")
    points = lines.withColumns({"calc": F.lit("point"), "color": F.lit(None).cast("string")})
    figures = panels.readouts(lines).withColumn("t", F.lit(None).cast("timestamp"))
    panel = F.element_at(F.array(*map(F.lit, PANELS)), F.col("panel"))
    return points.unionByName(figures).select(panel.alias("panel"), "cluster", "series", "calc", "t", "value", "color")


def dashboard_readouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last values with their colour, and the legends' maxima and means, per cluster."""
    return panels.dashboard_readouts(samples_of(spark, tables_dir))


def metric_history_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitoring history with one row per series and hour."""
    return ts.hourly_history(ts.select_series(samples_of(spark, tables_dir), None))


def target_down_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which each scrape target reported down."""
    return panels.target_down_episodes(samples_of(spark, tables_dir))
