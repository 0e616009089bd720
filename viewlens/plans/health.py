"""Stack health reports over the four snapshot tables."""

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import health
from viewlens.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str):
    return (
        read_table(spark, tables_dir, "health_snapshots"),
        read_table(spark, tables_dir, "snapshot_containers"),
        read_table(spark, tables_dir, "snapshot_targets"),
        read_table(spark, tables_dir, "snapshot_workers"),
    )


def cluster_health_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict per health snapshot."""
    return health.health_check(*_tables(spark, tables_dir))


def missing_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required services absent from each answered check."""
    snaps, containers, _, _ = _tables(spark, tables_dir)
    return health.missing_services(snaps, containers)


def cluster_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checks and healthy checks per cluster and UTC day."""
    return health.health_daily(health.health_check(*_tables(spark, tables_dir)))
