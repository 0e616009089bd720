"""Streaming health alerts: one per degraded snapshot, whatever order its rows arrive in.

The four snapshot streams are mapped to one shape and stored batch by batch. Judging folds
the stored facts per snapshot and appends the alerts that were not emitted before to a
table of their own. As a snapshot's child rows may come after it, it is judged only once
a waiting time has passed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.rules import REQUIRED_SERVICES, WORKER_JOB
from viewlens.operators.health import missing_array
from viewlens.sources.tables import stream_table
from viewlens.sources.storage import new_work_dir
from viewlens.streaming.tables import append_batch, complete_batches, read_batches, run_to_end

FACTS = (
    "snapshot_id bigint, cluster string, taken_at timestamp, containers_ok boolean, targets_ok boolean, "
    "master_ok boolean, active_apps int, required_seen string, worker_container string, up_target string, "
    "alive_worker struct<worker_id: string, cores: int>"
)
ALERTS = "snapshot_id bigint, cluster string, taken_at timestamp, reasons array<string>"


def _null(type_: str):
    return F.lit(None).cast(type_)


def _shape(df: DataFrame, **cols) -> DataFrame:
    base = {
        "snapshot_id": F.col("snapshot_id"),
        "cluster": _null("string"),
        "taken_at": _null("timestamp"),
        "containers_ok": _null("boolean"),
        "targets_ok": _null("boolean"),
        "master_ok": _null("boolean"),
        "active_apps": _null("int"),
        "required_seen": _null("string"),
        "worker_container": _null("string"),
        "up_target": _null("string"),
        "alive_worker": _null("struct<worker_id:string,cores:int>"),
    }
    base.update(cols)
    return df.select(*[c.alias(n) for n, c in base.items()])


def snapshot_events(snapshots: DataFrame, containers: DataFrame, targets: DataFrame, workers: DataFrame, required=REQUIRED_SERVICES) -> DataFrame:
    """The four sources as one stream of per-snapshot facts."""
    return (
        _shape(
            snapshots,
            cluster=F.col("cluster"),
            taken_at=F.col("taken_at"),
            containers_ok=F.col("containers_ok"),
            targets_ok=F.col("targets_ok"),
            master_ok=F.col("master_ok"),
            active_apps=F.col("active_apps"),
        )
        .unionByName(
            _shape(
                containers,
                required_seen=F.when(F.col("name").isin(*required), F.col("name")),
                worker_container=F.when(F.col("name").startswith("spark-worker"), F.col("name")),
            )
        )
        .unionByName(
            _shape(targets, up_target=F.when((F.col("job") == WORKER_JOB) & (F.col("health") == "up"), F.col("scrape_url")))
        )
        .unionByName(
            _shape(workers, alive_worker=F.when(F.col("state") == "ALIVE", F.struct("worker_id", "cores")))
        )
    )


def fold_snapshots(events: DataFrame) -> DataFrame:
    """Per snapshot: its own fields and the sets of child facts seen so far."""
    return events.groupBy("snapshot_id").agg(
        F.max("cluster").alias("cluster"),
        F.max("taken_at").alias("taken_at"),
        F.max("containers_ok").alias("containers_ok"),
        F.max("targets_ok").alias("targets_ok"),
        F.max("master_ok").alias("master_ok"),
        F.max("active_apps").alias("active_apps"),
        F.collect_set("required_seen").alias("required_seen"),
        F.collect_set("worker_container").alias("worker_containers"),
        F.collect_set("up_target").alias("up_targets"),
        F.collect_set("alive_worker").alias("alive_workers"),
    )


def alerts_from(folded: DataFrame, required=REQUIRED_SERVICES) -> DataFrame:
    """Degraded snapshots with their ascending reason codes."""
    snaps = folded.where(F.col("cluster").isNotNull())
    missing = F.when(F.col("containers_ok"), missing_array(F.col("required_seen"), required))
    alive = F.when(F.col("master_ok"), F.size("alive_workers"))
    reasons = [
        ("containers_unreachable", ~F.col("containers_ok")),
        ("targets_unreachable", ~F.col("targets_ok")),
        ("master_unreachable", ~F.col("master_ok")),
        ("missing_service", F.coalesce(F.size(missing) > 0, F.lit(False))),
        ("no_alive_worker", F.col("master_ok") & (alive < 1)),
    ]
    codes = F.array_sort(F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in reasons]), lambda x: x.isNotNull()))
    return snaps.select("snapshot_id", "cluster", "taken_at", codes.alias("reasons")).where(F.size("reasons") > 0)


def emit_alerts(spark: SparkSession, facts: str, alerts: str, wait_s: int = 0) -> None:
    """Append the alerts of table ``facts`` that are not in table ``alerts`` yet.

    Snapshots younger than ``wait_s`` seconds before the newest one are left for a later call,
    as their child rows may still be on their way. With 0, all rows must have arrived.
    """
    stored = read_batches(spark, facts, FACTS)
    newest = stored.agg(F.max(F.unix_micros("taken_at"))).head()[0] or 0
    settled = F.coalesce(F.unix_micros("taken_at") <= newest - wait_s * 1_000_000, F.lit(True))
    found = alerts_from(fold_snapshots(stored).where(settled))
    known = read_batches(spark, alerts, ALERTS).select("snapshot_id")
    append_batch(found.join(known, "snapshot_id", "left_anti"), alerts, len(complete_batches(spark, alerts)))


def stream_health_alerts(spark: SparkSession, tables_dir: str, work: str | None = None, wait_s: int = 0) -> DataFrame:
    """Take in all that has landed in ``tables_dir``, then emit; return all alerts so far."""
    work = work or new_work_dir(spark, "health_alerts")
    names = ("health_snapshots", "snapshot_containers", "snapshot_targets", "snapshot_workers")
    events = snapshot_events(*[stream_table(spark, tables_dir, name) for name in names])
    writer = events.writeStream.foreachBatch(lambda batch, number: append_batch(batch, f"{work}/facts", number))
    run_to_end(writer, f"{work}/_checkpoint")
    emit_alerts(spark, f"{work}/facts", f"{work}/alerts", wait_s)
    return read_batches(spark, f"{work}/alerts", ALERTS)
