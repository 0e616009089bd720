"""Declared schemas of every table; reads never infer types."""

from pyspark.sql import types as T

DUMP_LINES = T.StructType(
    [
        T.StructField("month_dir", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

DUMP_FILES = T.StructType(
    [
        T.StructField("month_dir", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)

WATCH_TITLES = T.StructType([T.StructField("titre", T.StringType())])

RUN_LEDGER = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("ts_utc", T.TimestampType()),
        T.StructField("job", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("parallelism", T.IntegerType()),
        T.StructField("duration_s", T.DoubleType()),
        T.StructField("rows_in", T.LongType()),
        T.StructField("rows_out", T.LongType()),
    ]
)

METRIC_SAMPLES = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
    ]
)

HEALTH_SNAPSHOTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("cluster", T.StringType()),
        T.StructField("taken_at", T.TimestampType()),
        T.StructField("containers_ok", T.BooleanType()),
        T.StructField("targets_ok", T.BooleanType()),
        T.StructField("master_ok", T.BooleanType()),
        T.StructField("active_apps", T.IntegerType()),
    ]
)

SNAPSHOT_CONTAINERS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

SNAPSHOT_TARGETS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("job", T.StringType()),
        T.StructField("scrape_url", T.StringType()),
        T.StructField("health", T.StringType()),
    ]
)

SNAPSHOT_WORKERS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("cores", T.IntegerType()),
    ]
)

# Typed page-view fact: one row per dump line with a valid count.
FACTS = T.StructType(
    [
        T.StructField("month_dir", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("page", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

TABLES = {
    "dump_lines": DUMP_LINES,
    "dump_files": DUMP_FILES,
    "watch_titles": WATCH_TITLES,
    "run_ledger": RUN_LEDGER,
    "metric_samples": METRIC_SAMPLES,
    "health_snapshots": HEALTH_SNAPSHOTS,
    "snapshot_containers": SNAPSHOT_CONTAINERS,
    "snapshot_targets": SNAPSHOT_TARGETS,
    "snapshot_workers": SNAPSHOT_WORKERS,
}
