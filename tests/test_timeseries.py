"""Counter rates, gauges and the previous-sample operator on hand-built samples."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from viewlens.operators import panels
from viewlens.operators import timeseries as ts
from viewlens.sources.schemas import METRIC_SAMPLES

EPOCH = dt.datetime(1970, 1, 1)
# One counter with a reset (30 s) and gaps (50 s, 70-110 s), as (epoch second, value).
POINTS = [(0, 100.0), (10, 110.0), (20, 130.0), (30, 5.0), (40, 25.0), (60, 45.0), (120, 50.0)]


def _samples(spark, metric, points, labels=None, cluster="c1"):
    labels = dict(labels or {"job": "cadvisor", "name": "spark-worker-1"}, cluster=cluster)
    rows = [(metric, labels, EPOCH + dt.timedelta(seconds=s), v) for s, v in points]
    return spark.createDataFrame(rows, METRIC_SAMPLES)


def test_counter_rate_with_reset_and_gaps(spark):
    series = ts.select_series(_samples(spark, "c_total", POINTS), "c_total")
    got = {int((r.t - EPOCH).total_seconds()): r.rate for r in ts.counter_rate(series, 60, 30).collect()}
    assert got.keys() == {30, 60, 90}
    assert got[30] == pytest.approx(35 / 30)
    assert got[60] == pytest.approx(65 / 50)
    assert got[90] == pytest.approx(20 / 20)


def test_gauge_newest_in_lookback(spark):
    series = ts.select_series(_samples(spark, "g", POINTS), "g")
    got = {int((r.t - EPOCH).total_seconds()): r.value for r in ts.gauge_series(series, 60, 30).collect()}
    assert got == {0: 100.0, 30: 5.0, 60: 45.0, 90: 45.0, 120: 50.0, 150: 50.0}


def test_repeats_nulls_and_label_order(spark):
    rows = [
        ("g", {"cluster": "c1", "job": "x"}, EPOCH + dt.timedelta(seconds=10), 1.0),
        ("g", {"job": "x", "cluster": "c1"}, EPOCH + dt.timedelta(seconds=10), 3.0),
        ("g", {"job": "x", "cluster": "c1"}, EPOCH + dt.timedelta(seconds=20), None),
    ]
    series = ts.select_series(spark.createDataFrame(rows, METRIC_SAMPLES), "g")
    assert {r.series for r in series.collect()} == {'g{cluster="c1",job="x"}'}
    got = {int((r.t - EPOCH).total_seconds()): r.value for r in ts.gauge_series(series, 60, 10).collect()}
    assert got[10] == 3.0 and got[20] == 3.0


def test_selectors_match_whole_label(spark):
    rows = [
        ("m", {"cluster": "c", "name": n}, EPOCH, 1.0)
        for n in ["spark-master", "spark-worker-2", "my-spark-x", "spark-", "Spark-x"]
    ] + [("m", {"cluster": "c"}, EPOCH, 1.0)]
    df = spark.createDataFrame(rows, METRIC_SAMPLES)
    names = {r.name for r in ts.select_series(df, "m", matches={"name": "spark-.*"}).collect()}
    assert names == {"spark-master", "spark-worker-2", "spark-"}
    workers = {r.name for r in ts.select_series(df, "m", matches={"name": "spark-worker.*"}).collect()}
    assert workers == {"spark-worker-2"}


def test_previous_sample_matches_plain_lag(spark):
    rnd = random.Random(7)
    rows = []
    for key in ["a", "b", "c"]:
        t = 0
        for _ in range(300):
            t += rnd.choice([1, 2, 5, 40, 90])
            rows.append((key, EPOCH + dt.timedelta(seconds=t), float(rnd.randint(0, 9))))
    df = spark.createDataFrame(rows, "series string, ts timestamp, value double")
    got = ts.with_previous(df, "series", "ts", ["value"], bucket_s=60)
    from pyspark.sql import Window

    w = Window.partitionBy("series").orderBy("ts")
    want = df.select("*", F.lag("ts").over(w).alias("prev_ts"), F.lag("value").over(w).alias("prev_value"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_sent_is_never_negative_zero(spark):
    flat = [(s, 10.0) for s in range(0, 70, 10)]
    samples = _samples(spark, "container_network_transmit_bytes_total", flat)
    values = [r.bytes_per_s for r in panels.network_sent(samples).collect()]
    assert values and all(v == 0.0 and str(v) == "0.0" for v in values)


def test_live_targets_sums_worker_up(spark):
    up1 = _samples(spark, "up", [(0, 1.0), (10, 1.0)], {"job": "spark-workers", "instance": "w1"})
    up2 = _samples(spark, "up", [(0, 0.0), (10, 1.0)], {"job": "spark-workers", "instance": "w2"})
    other = _samples(spark, "up", [(0, 1.0)], {"job": "spark-master", "instance": "m"})
    got = {int((r.t - EPOCH).total_seconds()): r.live for r in panels.live_targets(up1.union(up2).union(other)).collect()}
    assert got[0] == 1.0 and got[10] == 2.0
    status = panels.live_worker_status(panels.live_targets(up1.union(up2))).collect()
    assert [(r.live, r.status) for r in status] == [(2.0, "green")]


def test_running_max_matches_plain_window(spark):
    rnd = random.Random(3)
    rows = []
    for key in ["a", "b"]:
        t = 0
        for _ in range(400):
            t += rnd.choice([1, 7, 30, 200])
            rows.append((key, EPOCH + dt.timedelta(seconds=t), rnd.choice([None, float(rnd.randint(0, 99))])))
    df = spark.createDataFrame(rows, "k string, ts timestamp, v double")
    got = ts.running_max(df, "k", "ts", "v", "m", bucket_s=120)
    from pyspark.sql import Window

    w = Window.partitionBy("k").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("m", F.max("v").over(w))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_down_episodes(spark):
    pts = [(0, 1.0), (10, 0.0), (20, 0.0), (30, 1.0), (40, 0.0), (7300, 0.0)]
    samples = _samples(spark, "up", pts, {"job": "spark-workers", "instance": "w1"})
    got = sorted(
        (int((r.start_ts - EPOCH).total_seconds()), int((r.end_ts - EPOCH).total_seconds()), r.samples,
         None if r.recovered_at is None else int((r.recovered_at - EPOCH).total_seconds()))
        for r in panels.target_down_episodes(samples).collect()
    )
    assert got == [(10, 20, 2, 30), (40, 7300, 2, None)]


def test_combine_series_labels_each_frame(spark):
    a = spark.createDataFrame([(1,)], "x int")
    b = spark.createDataFrame([(2,), (3,)], "x int")
    got = sorted(tuple(r) for r in panels.combine_series({"rx": a, "tx": b}).collect())
    assert got == [(1, "rx"), (2, "tx"), (3, "tx")]
