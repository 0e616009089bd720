"""Monitoring time series over a samples table ``(metric, labels, ts, value)``.

A series is a metric with its label set, identified by :func:`series_key`. Grid instants
``t`` are multiples of ``step`` since the epoch, and windows are ``(t - span, t]``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.series import full_match, label, series_key
from viewlens.functions.timegrid import MICROS_PER_SECOND, grid_instants, micros_to_ts
from viewlens.sources.tables import spread

SPAN_S = 60
STEP_S = 10


def select_series(
    samples: DataFrame,
    metric: str | None = "container_cpu_usage_seconds_total",
    equals: dict[str, str] | None = None,
    matches: dict[str, str] | None = None,
    metric_filter: Column | None = None,
) -> DataFrame:
    """Samples picked by metric name, label equality and full-match label regex.

    A missing label never matches. Returns ``(series, metric, labels, cluster, name, ts,
    value)``; repeats and null values are kept.
    """
    cond = F.lit(True)
    if metric is not None:
        cond = cond & (F.col("metric") == F.lit(metric))
    if metric_filter is not None:
        cond = cond & metric_filter
    for k, v in (equals or {}).items():
        cond = cond & F.coalesce(label(F.col("labels"), k) == F.lit(v), F.lit(False))
    for k, pattern in (matches or {}).items():
        cond = cond & full_match(label(F.col("labels"), k), pattern)
    return samples.where(cond).select(
        series_key(F.col("metric"), F.col("labels")).alias("series"),
        "metric",
        "labels",
        label(F.col("labels"), "cluster").alias("cluster"),
        label(F.col("labels"), "name").alias("name"),
        "ts",
        "value",
    )


def newest_instant(samples: DataFrame):
    """The greatest ``ts`` of the samples, read once as a plain value (one column is scanned)."""
    return samples.select(F.max("ts")).first()[0]


def in_range(samples: DataFrame, as_of=None, span: str = "30 minutes", widen: str | None = None) -> DataFrame:
    """Samples with ``as_of - span (- widen) <= ts <= as_of``.

    ``as_of`` defaults to the newest sample. The bounds are literals, so the range reaches
    the Parquet reader and row groups outside it are skipped.
    """
    end = newest_instant(samples) if as_of is None else as_of
    if end is None:
        return samples.limit(0)
    end_col = F.lit(end).cast("timestamp")
    low = end_col - F.expr(f"INTERVAL {span}")
    if widen:
        low = low - F.expr(f"INTERVAL {widen}")
    return samples.where((F.col("ts") >= low) & (F.col("ts") <= end_col))


def recent_samples(samples: DataFrame, as_of=None, span: str = "30 minutes") -> DataFrame:
    """Samples with ``as_of - span <= ts <= as_of``, with their series keys; ``as_of``
    defaults to the newest sample, and a fixed ``as_of`` makes the result repeat."""
    return in_range(samples, as_of, span).select(
        "metric", series_key(F.col("metric"), F.col("labels")).alias("series"), "ts", "value"
    )


def one_per_instant(series: DataFrame, drop_nulls: bool = True) -> DataFrame:
    """One sample per series and ts (the greatest value when repeats differ)."""
    src = series.where(F.col("value").isNotNull()) if drop_nulls else series
    dealt = spread(src, src.count(), "series", "ts")
    return dealt.groupBy("series", "cluster", "name", "ts").agg(F.max("value").alias("value"))


def with_previous(df: DataFrame, key: str, order: str, carry: list[str], bucket_s: int = 3600) -> DataFrame:
    """Add ``prev_<c>`` for each carried column: the values of the previous row of the same
    key in ``order`` (an instant column).

    The order column must be unique per key. A long series is not sorted in one task: rows
    are split into time buckets, ``lag``
    runs inside each ``(key, bucket)``, and the first row of a bucket takes the last row of
    the nearest earlier non-empty bucket, found by a window over the small per-bucket table.
    Rows with a null key or instant are dropped.
    """
    bucket = F.floor(F.unix_micros(F.col(order)) / F.lit(bucket_s * MICROS_PER_SECOND))
    cols = [order, *carry]
    b = df.where(F.col(key).isNotNull() & F.col(order).isNotNull()).withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(order)
    lagged = b.select("*", *[F.lag(c).over(inner).alias(f"prev_{c}") for c in cols])
    # Last row of each bucket: the greatest instant and the carried values at it (the
    # instant is unique per key, so max_by is exact and stays a hash aggregation).
    last = lagged.groupBy(key, "_bucket").agg(
        F.max(order).alias(f"_last_{order}"), *[F.max_by(c, order).alias(f"_last_{c}") for c in carry]
    )
    outer = Window.partitionBy(key).orderBy("_bucket")
    carried = last.select(key, "_bucket", *[F.lag(f"_last_{c}").over(outer).alias(f"_before_{c}") for c in cols])
    joined = lagged.join(carried, [key, "_bucket"])
    first_in_bucket = F.col(f"prev_{order}").isNull()
    return joined.select(
        *[c for c in df.columns],
        *[
            F.when(first_in_bucket, F.col(f"_before_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
            for c in cols
        ],
    )


def running_max(df: DataFrame, key: str, order: str, value: str, out: str, bucket_s: int = 3600) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the rows of the same key up to and
    including the current one in ``order`` (an instant column); nulls are skipped.

    Like :func:`with_previous`, the running maximum is taken inside time buckets and the
    maximum of all earlier buckets comes from a window over the small per-bucket table, so
    no key is ordered in a single task. Rows with a null key or instant are dropped.
    """
    bucket = F.floor(F.unix_micros(F.col(order)) / F.lit(bucket_s * MICROS_PER_SECOND))
    b = df.where(F.col(key).isNotNull() & F.col(order).isNotNull()).withColumn("_bucket", bucket)
    inner = Window.partitionBy(key, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    within = b.withColumn("_within", F.max(value).over(inner))
    per_bucket = within.groupBy(key, "_bucket").agg(F.max(value).alias("_bucket_max"))
    outer = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = per_bucket.select(key, "_bucket", F.max("_bucket_max").over(outer).alias("_before"))
    joined = within.join(before, [key, "_bucket"])
    return joined.select(*df.columns, F.greatest(F.col("_within"), F.col("_before")).alias(out))


def counter_rate(series: DataFrame, span_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """Per-second increase of each counter series over ``(t - span, t]`` at every grid ``t``.

    Increase sums consecutive differences inside the window, a decrease being a reset that
    contributes the new value; it is divided by the seconds between the window's first and
    last sample. Fewer than two samples give no row. Input: selected series; output
    ``(series, cluster, name, t, rate)``.
    """
    clean = one_per_instant(series)
    paired = with_previous(clean, "series", "ts", ["value"])
    delta = F.when(F.col("value") >= F.col("prev_value"), F.col("value") - F.col("prev_value")).otherwise(
        F.col("value")
    )
    span_us = span_s * MICROS_PER_SECOND
    exploded = paired.select(
        "series",
        "cluster",
        "name",
        F.unix_micros("ts").alias("ts_us"),
        F.unix_micros("prev_ts").alias("prev_us"),
        delta.alias("delta"),
        F.explode(grid_instants(F.col("ts"), span_s, step_s)).alias("t_us"),
    )
    inside = F.col("prev_us") > F.col("t_us") - F.lit(span_us)
    agg = exploded.groupBy("series", "cluster", "name", "t_us").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts_us").alias("first_us"),
        F.max("ts_us").alias("last_us"),
        F.sum(F.when(inside, F.col("delta")).otherwise(F.lit(0.0))).alias("increase"),
    )
    seconds = (F.col("last_us") - F.col("first_us")) / F.lit(float(MICROS_PER_SECOND))
    return agg.where(F.col("n") >= 2).select(
        "series", "cluster", "name", micros_to_ts(F.col("t_us")).alias("t"), (F.col("increase") / seconds).alias("rate")
    )


def gauge_series(series: DataFrame, lookback_s: int = SPAN_S, step_s: int = STEP_S, bucket_s: int = 3600) -> DataFrame:
    """Value of each gauge series at each grid ``t``: its newest sample in ``(t - lookback, t]``.

    Output ``(series, cluster, name, t, value)``; no sample in range gives no row. A task takes time
    buckets of series. A sample also goes to the later buckets in which it may still be the newest, so
    each bucket has all samples of its grid instants.
    """
    samples = series.where(F.col("value").isNotNull())

    def bucket(us: Column) -> Column:
        return F.floor(us / F.lit(bucket_s * MICROS_PER_SECOND))

    us = F.unix_micros("ts")
    buckets = F.sequence(bucket(us), bucket(us + F.lit(lookback_s * MICROS_PER_SECOND)))
    by_bucket = spread(
        samples.select("series", "cluster", "name", "ts", "value", F.explode(buckets).alias("bucket")),
        samples.count() * (lookback_s // step_s),
        "series",
        "bucket",
    )
    clean = by_bucket.groupBy("series", "cluster", "name", "bucket", "ts").agg(F.max("value").alias("value"))
    exploded = clean.select(
        "series", "cluster", "name", "bucket", "ts", "value",
        F.explode(grid_instants(F.col("ts"), lookback_s, step_s)).alias("t_us"),
    ).where(bucket(F.col("t_us")) == F.col("bucket"))
    return exploded.groupBy("series", "cluster", "name", "bucket", "t_us").agg(
        F.max_by("value", "ts").alias("value")
    ).select("series", "cluster", "name", micros_to_ts(F.col("t_us")).alias("t"), "value")


def is_counter(metric: Column) -> Column:
    return metric.endswith("_total")


def resets(series: DataFrame) -> DataFrame:
    """Samples of a counter series that lie below the one before, with the series' columns and ``prev_value``."""
    paired = with_previous(one_per_instant(series), "series", "ts", ["value"])
    return paired.where(F.col("value") < F.col("prev_value"))


def counter_resets(series: DataFrame) -> DataFrame:
    """Consecutive samples of a counter series where the value went down."""
    return resets(series).select("series", "ts", F.col("prev_value").alias("previous"), "value")


def scrape_gaps(series: DataFrame, max_gap_s: float = 20.0) -> DataFrame:
    """Consecutive scrapes of a series more than ``max_gap_s`` apart (null values count)."""
    scrapes = series.select("series", "ts").distinct()
    paired = with_previous(scrapes, "series", "ts", [])
    gap = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(float(MICROS_PER_SECOND))
    return paired.where(gap > max_gap_s).select(
        "series", F.col("prev_ts").alias("gap_start"), F.col("ts").alias("gap_end"), gap.alias("gap_s")
    )


def hourly_history(series: DataFrame) -> DataFrame:
    """One row per series and UTC hour, for trends that outlive the raw samples.

    Gauges keep their minimum, maximum and mean. Counters keep their growth since the previous
    sample, even if that lies in an earlier hour, so the hours add up to the whole; a
    decrease is a reset that adds the new value.
    """
    paired = with_previous(one_per_instant(series), "series", "ts", ["value"])
    counter = is_counter(F.substring_index("series", "{", 1))
    value, before = F.col("value"), F.col("prev_value")
    growth = F.when(before.isNull(), 0.0).when(value >= before, value - before).otherwise(value)
    hour_us = 3600 * MICROS_PER_SECOND
    hour = F.floor(F.unix_micros("ts") / F.lit(hour_us)) * F.lit(hour_us)
    gauge = F.when(~counter, value)
    hours = paired.groupBy("series", hour.alias("hour_us")).agg(
        F.count(F.lit(1)).alias("samples"),
        F.max_by("value", "ts").alias("last_value"),
        F.min(gauge).alias("min_value"),
        F.max(gauge).alias("max_value"),
        F.avg(gauge).alias("mean_value"),
        F.sum(F.when(counter, growth)).alias("increase"),
    )
    return hours.select("series", micros_to_ts(F.col("hour_us")).alias("hour"), *hours.columns[2:])


def latest_value(series: DataFrame) -> DataFrame:
    """Last non-null value of each series (greatest value if repeats at that ts differ)."""
    per_instant = series.where(F.col("value").isNotNull()).groupBy("series", "ts").agg(F.max("value").alias("value"))
    return per_instant.groupBy("series").agg(F.max("ts").alias("ts"), F.max_by("value", "ts").alias("value"))
