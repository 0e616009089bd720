"""The stack health check: one case per snapshot."""

import datetime as dt

from viewlens.operators import health
from viewlens.sources import schemas

REQUIRED = ["spark-master", "spark-history", "prometheus", "grafana", "cadvisor"]
T0 = dt.datetime(2025, 3, 8, 23, 59, 0)


def _tables(spark):
    snaps = [
        (1, "c", T0, True, True, True, 1),   # all good
        (2, "c", T0, True, True, True, 0),   # one target up for two worker containers
        (3, "c", T0, True, True, True, 0),   # alive worker without core count
        (4, "c", T0, True, True, True, 0),   # grafana missing
        (5, "c", T0, True, True, True, 0),   # no alive worker
        (6, "c", T0 + dt.timedelta(minutes=2), False, True, True, 0),  # containers did not answer
        (7, "c", T0, True, False, False, None),  # targets and master did not answer
    ]
    containers = []
    for sid in [1, 2, 3, 4, 5, 7]:
        for name in REQUIRED + ["spark-worker-1", "spark-worker-2"]:
            if not (sid == 4 and name == "grafana"):
                containers.append((sid, name, "Up 3 minutes"))
    containers.append((1, "spark-worker-1", "Up 3 minutes"))  # a copied row
    containers.append((1, "my-spark-x", "Up"))
    targets = []
    for sid in [1, 2, 3, 4, 5, 6]:
        targets.append((sid, "spark-workers", "http://spark-worker-1:8081/metrics", "up"))
        targets.append((sid, "spark-workers", "http://spark-worker-2:8081/metrics", "down" if sid == 2 else "up"))
        targets.append((sid, "spark-master", "http://spark-master:8080/metrics", "up"))
    workers = []
    for sid in [1, 2, 3, 4, 6]:
        workers.append((sid, "w1", "ALIVE", 2))
        workers.append((sid, "w2", "ALIVE", None if sid == 3 else 2))
        workers.append((sid, "w0", "DEAD", 8))
    workers.append((5, "w1", "DEAD", 2))
    return (
        spark.createDataFrame(snaps, schemas.HEALTH_SNAPSHOTS),
        spark.createDataFrame(containers, schemas.SNAPSHOT_CONTAINERS),
        spark.createDataFrame(targets, schemas.SNAPSHOT_TARGETS),
        spark.createDataFrame(workers, schemas.SNAPSHOT_WORKERS),
    )


def test_truth_table(spark):
    got = {r.snapshot_id: r for r in health.health_check(*_tables(spark)).collect()}
    assert got[1].healthy and got[1].missing_services == [] and not got[1].worker_mismatch
    assert (got[1].worker_containers, got[1].up_worker_targets, got[1].alive_workers, got[1].alive_cores) == (2, 2, 2, 4)
    assert got[2].healthy and got[2].worker_mismatch
    assert got[3].healthy and got[3].alive_cores == 2
    assert not got[4].healthy and got[4].missing_services == ["grafana"]
    assert not got[5].healthy and got[5].alive_workers == 0
    assert not got[6].healthy and got[6].missing_services is None and got[6].worker_mismatch is None
    assert not got[7].healthy and got[7].alive_workers is None and got[7].up_worker_targets is None


def test_missing_services_and_alerts(spark):
    snaps, containers, targets, workers = _tables(spark)
    missing = sorted(tuple(r) for r in health.missing_services(snaps, containers).collect())
    assert missing == [(4, "grafana")]
    checks = health.health_check(snaps, containers, targets, workers)
    alerts = {r.snapshot_id: r.reasons for r in health.alert_reasons(checks, snaps).collect()}
    assert alerts == {
        4: ["missing_service"],
        5: ["no_alive_worker"],
        6: ["containers_unreachable"],
        7: ["master_unreachable", "targets_unreachable"],
    }


def test_daily_uses_utc_dates(spark):
    daily = {(r.date, r.checks, r.healthy_checks) for r in health.health_daily(health.health_check(*_tables(spark))).collect()}
    assert daily == {(dt.date(2025, 3, 8), 6, 3), (dt.date(2025, 3, 9), 1, 0)}


def test_stream_alerts_match_batch(spark, scratch):
    import os

    from viewlens.streaming import alerts

    snaps, containers, targets, workers = _tables(spark)
    names = ["health_snapshots", "snapshot_containers", "snapshot_targets", "snapshot_workers"]
    for name, df in zip(names, [snaps, containers, targets, workers]):
        df.coalesce(1).write.parquet(os.path.join(scratch, "src", f"{name}.parquet"))
    got = {r.snapshot_id: r.reasons for r in alerts.stream_health_alerts(spark, os.path.join(scratch, "src"), os.path.join(scratch, "work")).collect()}
    assert got == {
        4: ["missing_service"],
        5: ["no_alive_worker"],
        6: ["containers_unreachable"],
        7: ["master_unreachable", "targets_unreachable"],
    }


def test_reconcile_and_capacity_parts(spark):
    snaps, containers, targets, workers = _tables(spark)
    rec = {r.snapshot_id: (r.worker_containers, r.up_worker_targets, r.worker_mismatch) for r in health.reconcile_workers(snaps, containers, targets).collect()}
    assert rec[1] == (2, 2, False) and rec[2] == (2, 1, True) and rec[6] == (None, 2, None)
    cap = {r.snapshot_id: (r.alive_workers, r.alive_cores) for r in health.cluster_capacity(snaps, workers).collect()}
    assert cap[1] == (2, 4) and cap[3] == (2, 2) and cap[5] == (0, 0) and cap[7] == (None, None)


def test_stream_alerts_when_children_arrive_first(spark, scratch):
    import os

    from viewlens.streaming import alerts

    snaps, containers, targets, workers = _tables(spark)
    src = os.path.join(scratch, "src")
    for name, df in zip(["snapshot_containers", "snapshot_targets", "snapshot_workers"], [containers, targets, workers]):
        df.coalesce(1).write.parquet(os.path.join(src, f"{name}.parquet"))
    os.makedirs(os.path.join(src, "health_snapshots.parquet"))
    work = os.path.join(scratch, "work")
    assert alerts.stream_health_alerts(spark, src, work).count() == 0
    snaps.coalesce(1).write.mode("append").parquet(os.path.join(src, "health_snapshots.parquet"))
    got = {r.snapshot_id: r.reasons for r in alerts.stream_health_alerts(spark, src, work).collect()}
    assert got == {
        4: ["missing_service"],
        5: ["no_alive_worker"],
        6: ["containers_unreachable"],
        7: ["master_unreachable", "targets_unreachable"],
    }


def test_late_children_within_the_waiting_time_never_alert(spark, scratch):
    import os

    from viewlens.functions.rules import REQUIRED_SERVICES
    from viewlens.sources.schemas import TABLES
    from viewlens.streaming import alerts

    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")

    def land(name, rows):
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.mode("append").parquet(os.path.join(src, f"{name}.parquet"))

    def emitted():
        return [(r.snapshot_id, r.reasons) for r in alerts.stream_health_alerts(spark, src, work, wait_s=300).collect()]

    noon = dt.datetime(2025, 3, 8, 12)
    for name in ("snapshot_containers", "snapshot_targets", "snapshot_workers"):
        land(name, [])
    land("health_snapshots", [(1, "c", noon, True, True, True, 0)])
    assert emitted() == []
    land("snapshot_containers", [(1, service, "Up") for service in REQUIRED_SERVICES])
    land("snapshot_workers", [(1, "w", "ALIVE", 2)])
    land("health_snapshots", [(2, "c", noon + dt.timedelta(minutes=1), False, True, False, None)])
    land("health_snapshots", [(3, "c", noon + dt.timedelta(minutes=10), False, True, True, 0)])
    want = [(2, ["containers_unreachable", "master_unreachable"])]
    assert emitted() == want
    assert emitted() == want
