"""Reports on small inputs made up for the test, with answers worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from viewlens.operators import coverage, panels, traffic
from viewlens.operators import timeseries as ts
from viewlens.operators.facts import to_facts
from viewlens.plans import pageviews
from viewlens.sources.schemas import METRIC_SAMPLES

START = dt.datetime(2025, 3, 1)
LINES = "month_dir string, file_name string, landed_at timestamp, value string"


def lines(spark, *rows):
    """Rows of (hour of the dump, line), or (folder, hour, days until landing, line)."""
    full = [r if len(r) == 4 else ("2025-03", r[0], 0, r[1]) for r in rows]
    return spark.createDataFrame(
        [(m, f"pageviews-20250301-{h:02}0000.gz", START + dt.timedelta(days=d), v) for m, h, d, v in full], LINES
    )


def samples(spark, metric, points, **labels):
    rows = [(metric, {"cluster": "c1"} | labels, START + dt.timedelta(seconds=s), v) for s, v in points]
    return spark.createDataFrame(rows, METRIC_SAMPLES)


def tuples(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_burst_is_measured_against_all_hours(spark):
    facts = to_facts(lines(spark, (0, "fr A 1 0"), (1, "fr A 7 0"), (1, "fr B 4 0"), (2, "fr.m B 4 0"), (3, "fr C -5 0")))
    day = START.date()
    # Four hours have dumps, so A and B both average 2 views an hour; C is below zero.
    assert [tuple(r) for r in traffic.traffic_bursts(facts).collect()] == [
        ("A", day, 1, 7, 2.0, pytest.approx(5 / 2**0.5)),
        ("B", day, 1, 4, 2.0, pytest.approx(2 / 2**0.5)),
    ]


def test_late_dumps_move_pages_in_the_ranking(spark):
    rows = [("A", 9, 9), ("B", 8, 8), ("C", 7, 7), ("D", 1, 20), ("E", None, 8)]
    totals = spark.createDataFrame(rows, "page string, published_views bigint, current_views bigint")
    assert tuples(traffic.ranking_revision(totals, 2)) == [
        ("A", 1, 9, 2, 9),
        ("B", 2, 8, 3, 8),
        ("D", 4, 1, 1, 20),
    ]
    assert traffic.ranking_revision(totals.limit(0), 2).count() == 0


def test_repeated_lines_with_odd_rows(spark, tmp_path):
    rows = [(0, "fr A 1 0"), (0, "fr A 1 0"), (0, "fr A 2 0"), (0, "fr A x 0"), (1, "fr A 1 0"), (1, "fr  3 0"), (1, "fr  3 0"),
            (1, "fr B"), (1, "fr B"), (1, ""), (1, ""), (1, None), (1, None)]
    lines(spark, *rows).write.parquet(f"{tmp_path}/dump_lines.parquet")
    assert tuples(pageviews.repeated_lines(spark, str(tmp_path))) == [
        ("2025-03", "pageviews-20250301-000000.gz", "fr", "A", 3, 2, 4),
        ("2025-03", "pageviews-20250301-010000.gz", "fr", "", 2, 1, 6),
    ]


def test_first_landed_copy_of_a_dump_counts(spark):
    landed = lines(
        spark, ("2025-04", 0, 1, "fr A 1 0"), ("2025-03", 0, 2, "fr A 5 0"), ("2025-03", 0, 2, "fr B 5 0"),
        ("2025-04", 1, 3, "fr C 2 0"), ("2025-03", 1, 3, "fr C 3 0"), ("2025-03", 1, 3, "fr C 3 0"),
    )
    assert [v for _, _, _, v in tuples(coverage.first_copies(landed).select(*landed.columns))] == [
        "fr C 3 0", "fr C 3 0", "fr A 1 0",
    ]


def test_hourly_history_keeps_growth_between_hours(spark):
    counter = samples(spark, "c_total", [(3590, 10.0), (3600, 14.0), (3610, 3.0), (3620, None)])
    gauge = samples(spark, "g", [(0, 1.0), (10, 5.0), (10, 3.0), (7200, 2.0)])
    history = ts.hourly_history(ts.select_series(counter.union(gauge), None))
    hour = [START + dt.timedelta(hours=h) for h in range(3)]
    c, g = 'c_total{cluster="c1"}', 'g{cluster="c1"}'
    assert {(r.series, r.hour): tuple(r)[2:] for r in history.collect()} == {
        (c, hour[0]): (1, 10.0, None, None, None, 0.0),
        (c, hour[1]): (2, 3.0, None, None, None, 7.0),
        (g, hour[0]): (2, 5.0, 1.0, 5.0, 3.0, None),
        (g, hour[2]): (1, 2.0, 2.0, 2.0, 2.0, None),
    }


def test_dashboard_figures(spark):
    name = {"name": "spark-worker-1"}
    both = [
        samples(spark, "up", [(0, 1.0), (3600, 0.0)], job="spark-workers"),
        samples(spark, "metrics_master_waitingApps_Value", [(3590, 2.0), (3600, 3.0)], job="spark-master"),
        samples(spark, "container_cpu_usage_seconds_total", [(3580, 0.0), (3590, 10.0), (3600, 40.0)], **name),
        samples(spark, "container_memory_working_set_bytes", [(100, 99.0), (3590, 7.0), (3600, 5.0)], **name),
        samples(spark, "container_network_transmit_bytes_total", [(3580, 0.0), (3590, 20.0), (3600, 80.0)], **name),
    ]
    found = both[0]
    for other in both[1:]:
        found = found.union(other)
    # The rates are 10 / 10 s and then 40 / 20 s; sent traffic lies below zero.
    assert tuples(panels.dashboard_readouts(found)) == [
        ("c1", 1, "workers", "lastNotNull", 0.0, "red"),
        ("c1", 2, "en attente", "lastNotNull", 3.0, "blue"),
        ("c1", 3, "spark-worker-1", "max", 2.0, None),
        ("c1", 3, "spark-worker-1", "mean", 1.5, None),
        ("c1", 4, "spark-worker-1", "max", 7.0, None),
        ("c1", 5, "spark-worker-1 tx", "max", -2.0, None),
    ]


def test_mobile_share_and_peak_hour(spark):
    facts = to_facts(lines(spark, (0, "fr A 3 0"), (0, "fr.m A 1 0"), (5, "fr B 6 0"), (5, "en B 6 0")))
    shares = traffic.mobile_share_by_page(facts).where(F.col("page") == "A").first().asDict()
    assert 0.25 in shares.values()
    assert {r.page: r.peak_hour for r in traffic.peak_hour_by_page(facts).collect()} == {"A": 0, "B": 5}
