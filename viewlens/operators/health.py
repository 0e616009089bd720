"""The stack health check over snapshot tables.

Each child table is reduced to one row per snapshot in a single shuffle keyed by
``snapshot_id`` (copies of a child row count once), then joined to the snapshots on the
same key, so no table is broadcast and no snapshot's rows are paired with another's.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.rules import REQUIRED_SERVICES, WORKER_JOB
from viewlens.functions.timegrid import utc_date


def _one_per(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop copies of child rows (rows equal in ``snapshot_id`` and their own key are
    copies, so whole-row ``distinct`` over the used columns suffices). Hash-partitioning by
    ``snapshot_id`` first lets the distinct and the per-snapshot aggregate share one shuffle."""
    return df.select("snapshot_id", *columns).repartition("snapshot_id").distinct()


def container_facts(containers: DataFrame, required: Iterable[str] = REQUIRED_SERVICES) -> DataFrame:
    """Per snapshot: required services seen (at most ``len(required)`` names) and the
    number of containers named ``spark-worker...``."""
    req = list(required)
    return _one_per(containers, ["name"]).groupBy("snapshot_id").agg(
        F.collect_set(F.when(F.col("name").isin(*req), F.col("name"))).alias("_seen"),
        F.count_if(F.col("name").startswith("spark-worker")).alias("_worker_containers"),
    )


def target_facts(targets: DataFrame, worker_job: str = WORKER_JOB) -> DataFrame:
    """Per snapshot: worker scrape targets reporting ``up``."""
    return _one_per(targets, ["scrape_url", "job", "health"]).groupBy("snapshot_id").agg(
        F.count_if((F.col("job") == worker_job) & (F.col("health") == "up")).alias("_up_targets")
    )


def worker_facts(workers: DataFrame) -> DataFrame:
    """Per snapshot: ``ALIVE`` workers and their cores (a missing core count adds 0)."""
    alive = F.col("state") == "ALIVE"
    return _one_per(workers, ["worker_id", "state", "cores"]).groupBy("snapshot_id").agg(
        F.count_if(alive).alias("_alive"),
        F.sum(F.when(alive, F.coalesce(F.col("cores"), F.lit(0)))).alias("_cores"),
    )


def missing_array(seen, required: Iterable[str] = REQUIRED_SERVICES):
    req = F.array(*[F.lit(r) for r in required])
    return F.array_sort(F.array_except(req, F.coalesce(seen, F.array().cast("array<string>"))))


def reconcile_workers(snapshots: DataFrame, containers: DataFrame, targets: DataFrame) -> DataFrame:
    """Per snapshot: worker containers, worker targets up, and whether the two differ
    (null when either list did not answer)."""
    joined = snapshots.join(container_facts(containers), "snapshot_id", "left").join(
        target_facts(targets), "snapshot_id", "left"
    )
    wc = F.when(F.col("containers_ok"), F.coalesce(F.col("_worker_containers"), F.lit(0)).cast("long"))
    up = F.when(F.col("targets_ok"), F.coalesce(F.col("_up_targets"), F.lit(0)).cast("long"))
    return joined.select(
        "snapshot_id", wc.alias("worker_containers"), up.alias("up_worker_targets"), (wc != up).alias("worker_mismatch")
    )


def cluster_capacity(snapshots: DataFrame, workers: DataFrame) -> DataFrame:
    """Per snapshot: alive workers, their cores (missing counts as 0) and active applications;
    null capacity when the master did not answer."""
    joined = snapshots.join(worker_facts(workers), "snapshot_id", "left")
    m_ok = F.col("master_ok")
    return joined.select(
        "snapshot_id",
        F.when(m_ok, F.coalesce(F.col("_alive"), F.lit(0)).cast("long")).alias("alive_workers"),
        F.when(m_ok, F.coalesce(F.col("_cores"), F.lit(0)).cast("long")).alias("alive_cores"),
        "active_apps",
    )


def health_check(
    snapshots: DataFrame,
    containers: DataFrame,
    targets: DataFrame,
    workers: DataFrame,
    required: Iterable[str] = REQUIRED_SERVICES,
) -> DataFrame:
    """One verdict row per snapshot: missing services, worker reconciliation, capacity.

    ``healthy`` needs all three sources to answer, no missing service and one alive worker;
    a container/target mismatch is reported but does not change it.
    """
    req = list(required)
    joined = (
        snapshots.join(container_facts(containers, req), "snapshot_id", "left")
        .join(target_facts(targets), "snapshot_id", "left")
        .join(worker_facts(workers), "snapshot_id", "left")
    )
    c_ok, t_ok, m_ok = F.col("containers_ok"), F.col("targets_ok"), F.col("master_ok")
    missing = F.when(c_ok, missing_array(F.col("_seen"), req))
    worker_containers = F.when(c_ok, F.coalesce(F.col("_worker_containers"), F.lit(0)).cast("long"))
    up_targets = F.when(t_ok, F.coalesce(F.col("_up_targets"), F.lit(0)).cast("long"))
    alive = F.when(m_ok, F.coalesce(F.col("_alive"), F.lit(0)).cast("long"))
    cores = F.when(m_ok, F.coalesce(F.col("_cores"), F.lit(0)).cast("long"))
    out = joined.select(
        "snapshot_id",
        "cluster",
        "taken_at",
        missing.alias("missing_services"),
        worker_containers.alias("worker_containers"),
        up_targets.alias("up_worker_targets"),
        alive.alias("alive_workers"),
        cores.alias("alive_cores"),
        "active_apps",
        c_ok.alias("_c"),
        t_ok.alias("_t"),
        m_ok.alias("_m"),
    )
    healthy = F.coalesce(
        F.col("_c") & F.col("_t") & F.col("_m") & (F.size("missing_services") == 0) & (F.col("alive_workers") >= 1),
        F.lit(False),
    )
    return out.select(
        "snapshot_id",
        "cluster",
        "taken_at",
        "missing_services",
        "worker_containers",
        "up_worker_targets",
        (F.col("worker_containers") != F.col("up_worker_targets")).alias("worker_mismatch"),
        "alive_workers",
        "alive_cores",
        "active_apps",
        healthy.alias("healthy"),
    )


def missing_services(
    snapshots: DataFrame, containers: DataFrame, required: Iterable[str] = REQUIRED_SERVICES
) -> DataFrame:
    """``(snapshot_id, service)`` for each required service absent from an answered check."""
    req = list(required)
    answered = snapshots.where(F.col("containers_ok")).select("snapshot_id")
    seen = answered.join(container_facts(containers, req), "snapshot_id", "left")
    return seen.select("snapshot_id", F.explode(missing_array(F.col("_seen"), req)).alias("service"))


def health_daily(checks: DataFrame) -> DataFrame:
    """Per cluster and UTC day: checks run, healthy checks, their share, mismatches."""
    return (
        checks.groupBy("cluster", utc_date(F.col("taken_at")).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("checks"),
            F.count_if(F.col("healthy")).alias("healthy_checks"),
            F.count_if(F.col("worker_mismatch")).alias("mismatches"),
        )
        .select(
            "cluster",
            "date",
            "checks",
            "healthy_checks",
            (F.col("healthy_checks") / F.col("checks")).alias("healthy_share"),
            "mismatches",
        )
    )


def alert_reasons(checks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Degraded checks with the ascending array of reason codes that apply:
    ``containers_unreachable``, ``targets_unreachable``, ``master_unreachable``,
    ``missing_service`` and ``no_alive_worker`` (master answered, nothing ``ALIVE``)."""
    flags = snapshots.select("snapshot_id", "containers_ok", "targets_ok", "master_ok")
    rows = checks.where(~F.col("healthy")).join(flags, "snapshot_id")
    reasons = {
        "containers_unreachable": ~F.col("containers_ok"),
        "targets_unreachable": ~F.col("targets_ok"),
        "master_unreachable": ~F.col("master_ok"),
        "missing_service": F.coalesce(F.size("missing_services") > 0, F.lit(False)),
        "no_alive_worker": F.col("master_ok") & (F.col("alive_workers") < 1),
    }
    codes = F.array_sort(
        F.filter(
            F.array(*[F.when(cond, F.lit(code)) for code, cond in reasons.items()]),
            lambda x: x.isNotNull(),
        )
    )
    return rows.select("snapshot_id", "cluster", "taken_at", codes.alias("reasons"))
