"""Analyses of the run ledger: silent failures, timings, speed-ups and throughput."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flag_empty_runs(ledger: DataFrame) -> DataFrame:
    """Every record, repeats kept, with ``empty_result`` when the run wrote no row (a warning)."""
    return ledger.select(
        "run_id",
        "ts_utc",
        "job",
        "month",
        "parallelism",
        "rows_out",
        (F.col("rows_out") == 0).alias("empty_result"),
    )


def distinct_runs(ledger: DataFrame) -> DataFrame:
    """One record per ``(run_id, parallelism)``; a record appended twice counts once."""
    return ledger.dropDuplicates(["run_id", "parallelism"])


def job_kind(job):
    """``monument`` for any per-title job, otherwise the job name."""
    return F.when(job.startswith("monument_"), F.lit("monument")).otherwise(job)


def run_timing_summary(ledger: DataFrame) -> DataFrame:
    """Wall-time statistics per job kind and parallelism; the median is exact
    (interpolated between the two middle values for an even count)."""
    runs = distinct_runs(ledger).withColumn("kind", job_kind(F.col("job")))
    return runs.groupBy("kind", "parallelism").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("duration_s").alias("min_s"),
        F.median("duration_s").alias("median_s"),
        F.avg("duration_s").alias("mean_s"),
        F.max("duration_s").alias("max_s"),
    )


def speedup_by_parallelism(ledger: DataFrame) -> DataFrame:
    """Mean duration per kind and parallelism, and the speed-up against the kind's lowest
    parallelism. The window runs over the small per-kind summary, not over runs."""
    means = (
        distinct_runs(ledger)
        .withColumn("kind", job_kind(F.col("job")))
        .groupBy("kind", "parallelism")
        .agg(F.avg("duration_s").alias("mean_s"))
    )
    base = F.min_by("mean_s", "parallelism").over(Window.partitionBy("kind"))
    return means.select("kind", "parallelism", "mean_s", F.try_divide(base, F.col("mean_s")).alias("speedup"))


def latest_run_per_job(ledger: DataFrame) -> DataFrame:
    """The newest record of each exact job name (ties to the greater parallelism)."""
    cols = ["run_id", "ts_utc", "month", "parallelism", "duration_s", "rows_in", "rows_out"]
    latest = F.max(F.struct(F.col("ts_utc"), F.col("parallelism"), *[F.col(c).alias(f"_{c}") for c in cols]))
    return ledger.groupBy("job").agg(latest.alias("r")).select(
        "job", *[F.col(f"r._{c}").alias(c) for c in cols]
    )


def run_throughput(ledger: DataFrame) -> DataFrame:
    """Input rows per second for runs that counted their input."""
    runs = (
        distinct_runs(ledger)
        .where((F.col("rows_in") >= 0) & (F.col("duration_s") > 0))
        .withColumn("kind", job_kind(F.col("job")))
    )
    return runs.groupBy("kind", "parallelism").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("rows_in").alias("rows_in"),
        F.sum("duration_s").alias("seconds"),
    ).withColumn("rows_per_s", F.col("rows_in") / F.col("seconds"))


def run_outliers(ledger: DataFrame, factor: float = 5.0) -> DataFrame:
    """Distinct runs slower than ``factor`` times the median of their kind and parallelism.

    The median comes from a small per-(kind, parallelism) aggregate joined back on its key.
    """
    runs = distinct_runs(ledger).withColumn("kind", job_kind(F.col("job")))
    medians = runs.groupBy("kind", "parallelism").agg(F.median("duration_s").alias("median_s"))
    return (
        runs.join(medians, ["kind", "parallelism"])
        .where(F.col("duration_s") > F.lit(factor) * F.col("median_s"))
        .select(
            "run_id",
            "job",
            "kind",
            "parallelism",
            "duration_s",
            "median_s",
            F.try_divide(F.col("duration_s"), F.col("median_s")).alias("ratio"),
        )
    )
