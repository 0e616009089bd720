"""Physical plans: filters and columns reach the scan, rankings use a bounded top-k, and
no query except the heavy-hitter sketch evaluates Python."""

import pytest

from tests.conftest import data_dir
from viewlens.operators import traffic
from viewlens.plans import health, monitoring, pageviews


def plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_ranking_plan(spark, folder):
    df = traffic.top_pages(pageviews.facts_of(spark, folder, "2025-03", ("fr", "fr.m")))
    text = plan(df)
    assert "TakeOrderedAndProject" in text
    assert "EqualTo(month_dir,2025-03)" in text
    assert "StringStartsWith(value,fr )" in text
    assert "ReadSchema: struct<month_dir:string,value:string>" in text
    assert text.count("Exchange") == 1


def test_daily_top_k_limits_before_the_exchange(spark, folder):
    text = plan(pageviews.top_pages_per_day(spark, folder))
    assert "WindowGroupLimit" in text


@pytest.mark.parametrize(
    "query",
    [
        pageviews.file_parse_summary,
        pageviews.hourly_totals,
        pageviews.trending_pages,
        pageviews.duplicate_files,
        monitoring.counter_rate,
        monitoring.series_summary,
        health.cluster_health_check,
    ],
)
def test_no_python_evaluation(spark, folder, query):
    text = plan(query(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in text


def test_health_check_joins_on_snapshot_keys(spark, folder):
    text = plan(health.cluster_health_check(spark, folder))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_dashboard_range_reaches_the_scan(spark, folder):
    text = plan(monitoring.recent_samples(spark, folder))
    assert "GreaterThanOrEqual(ts," in text and "LessThanOrEqual(ts," in text


def test_network_panel_reads_samples_once(spark, folder):
    text = plan(monitoring.network_traffic(spark, folder))
    assert "Union" not in text


@pytest.mark.parametrize("query", [pageviews.repeated_lines, monitoring.gauge_series])
def test_rows_are_dealt_out_before_they_are_grouped(spark, folder, query):
    """A task that reads a file's part holds none of its groups."""
    text = plan(query(spark, folder))
    assert "Aggregate" not in text[text.rindex("REPARTITION_BY_NUM"):]


def test_lines_are_dealt_out_raw_to_find_repeats(spark, folder, monkeypatch):
    """Facts with their line are wider; the one shuffle also serves the groups."""
    monkeypatch.setattr("viewlens.sources.tables.ROWS_A_TASK", 10_000)
    text = plan(pageviews.repeated_lines(spark, folder))
    assert text.count("Exchange") == 1 and "AS page" in text
    assert "AS page" not in text[text.index("REPARTITION_BY_NUM"):]
