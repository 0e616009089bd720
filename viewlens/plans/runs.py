"""Reports over the ``run_ledger`` table."""

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import ledger
from viewlens.sources.tables import read_table


def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_ledger")


def flag_empty_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger record with a flag for runs that wrote no row."""
    return ledger.flag_empty_runs(_ledger(spark, tables_dir))


def run_timing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-time statistics per job kind and parallelism."""
    return ledger.run_timing_summary(_ledger(spark, tables_dir))


def speedup_by_parallelism(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Speed-up per job kind against its lowest parallelism."""
    return ledger.speedup_by_parallelism(_ledger(spark, tables_dir))


def latest_run_per_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest record of each job."""
    return ledger.latest_run_per_job(_ledger(spark, tables_dir))


def run_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows per second of runs that counted their input."""
    return ledger.run_throughput(_ledger(spark, tables_dir))


def run_outliers(spark: SparkSession, tables_dir: str, factor: float = 5.0) -> DataFrame:
    """Runs more than ``factor`` times slower than their kind's median."""
    return ledger.run_outliers(_ledger(spark, tables_dir), factor)
