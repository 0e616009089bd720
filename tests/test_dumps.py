"""Parsing and the three jobs on hand-written gzip dumps, with ANSI mode on and off."""

import datetime as dt

import pytest

from tests.fixtures import write_dumps
from viewlens.operators import facts as fx, traffic
from viewlens.sources.dumps import scan_dumps


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


@pytest.fixture()
def lines(spark, scratch):
    return scan_dumps(spark, write_dumps(scratch), "2024-01")


def test_counts(lines, ansi):
    assert lines.count() == 22
    facts = fx.to_facts(lines)
    assert facts.count() == 17
    assert traffic.keep_projects(facts).count() == 15


def test_top_pages(lines, ansi):
    got = [tuple(r) for r in traffic.top_pages(fx.to_facts(lines)).collect()]
    assert got == [
        ("Tour_Eiffel", 38),
        ("Colisée", 7),
        ("Discussions", 7),
        ("Talk:Pont", 4),
        ("tour_eiffel", 3),
        ('"Oui",_non', 2),
        ("Négatif", -1),
    ]


def test_daily_series(lines, ansi):
    got = [tuple(r) for r in traffic.daily_series(fx.to_facts(lines), "Tour_Eiffel").collect()]
    assert got == [(None, 20), (dt.date(2024, 1, 1), 17), (dt.date(2024, 1, 3), 1)]


def test_hourly_profile(lines, ansi):
    got = [tuple(r) for r in traffic.hourly_profile(fx.to_facts(lines)).collect()]
    assert got == [(None, 20), (0, 181), (23, 79)]


def test_malformed_reasons(lines, ansi):
    got = sorted((r.value, r.reason) for r in fx.malformed_lines(lines).collect())
    assert got == sorted(
        [
            ("fr Court", "too_few_fields"),
            ("", "too_few_fields"),
            ("fr Mauvais n/a 0", "bad_count"),
            ("fr  Double 6 0", "bad_count"),
            ("fr Trop 9223372036854775808 0", "overflow"),
        ]
    )


def test_file_parse_summary(lines):
    rows = {r.file_name: r for r in fx.file_parse_summary(lines).collect()}
    late = rows["pageviews-20240101-230000.gz"]
    assert (late.lines, late.facts, late.dropped, late.views, late.hour) == (9, 5, 4, 79, 23)
    stray = rows["stray.gz"]
    assert (stray.date, stray.hour, stray.facts) == (None, None, 1)


def test_count_forms(spark):
    from pyspark.sql import functions as F

    from viewlens.functions.parsing import parse_count

    tokens = ["12", "-3", "3.7", "-1.5", "0012", "1e3", ".5", "5.", "+5", "12\n", "", "9223372036854775807", "-9223372036854775808", "9223372036854775808"]
    df = spark.createDataFrame([(t,) for t in tokens], "tok string")
    got = dict(df.select("tok", parse_count(F.col("tok")).alias("v")).collect())
    assert got == {
        "12": 12, "-3": -3, "3.7": 3, "-1.5": -1, "0012": 12, "1e3": None, ".5": None, "5.": None,
        "+5": None, "12\n": None, "": None, "9223372036854775807": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808, "9223372036854775808": None,
    }


def test_file_times(spark):
    from pyspark.sql import functions as F

    from viewlens.functions.parsing import file_date, file_hour

    names = [
        "pageviews-20250301-130000.gz",
        "pageviews-20250230-130000.gz",
        "pageviews-20250301-1300.gz",
        "pageviews-latest.gz",
        "x-pageviews-20250301-250000.gz",
    ]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = {r.f: (r.d, r.h) for r in df.select("f", file_date(F.col("f")).alias("d"), file_hour(F.col("f")).alias("h")).collect()}
    assert got == {
        "pageviews-20250301-130000.gz": (dt.date(2025, 3, 1), 13),
        "pageviews-20250230-130000.gz": (None, None),
        "pageviews-20250301-1300.gz": (dt.date(2025, 3, 1), None),
        "pageviews-latest.gz": (None, None),
        "x-pageviews-20250301-250000.gz": (dt.date(2025, 3, 1), 25),
    }


def test_results_do_not_depend_on_partitioning(lines):
    facts = fx.to_facts(lines)
    base = traffic.top_pages(facts).collect()
    assert traffic.top_pages(facts.repartition(7)).collect() == base
    assert traffic.top_pages(facts.coalesce(1)).collect() == base


def test_load_pageviews_and_file_time(spark, scratch):
    from viewlens.sources.dumps import load_pageviews

    facts = load_pageviews(spark, write_dumps(scratch), "2024-01")
    assert facts.count() == 17
    timed = fx.with_file_time(spark.createDataFrame([("pageviews-20240101-230000.gz",)], "file_name string"))
    assert tuple(timed.first()) == ("pageviews-20240101-230000.gz", dt.date(2024, 1, 1), 23)


def test_peak_hour_ties_and_large_counts(spark):
    from viewlens.sources import schemas

    day = dt.date(2024, 1, 1)
    big = 4_000_000_000_000_000_000
    rows = [
        ("2024-01", "f", "fr", "Tie", 5, day, 9),
        ("2024-01", "f", "fr", "Tie", 5, day, 3),
        ("2024-01", "f", "fr.m", "Tie", 1, day, 20),
        ("2024-01", "f", "fr", "Big", big, day, 23),
        ("2024-01", "f", "fr", "Big", big, day, 0),
        ("2024-01", "f", "fr", "Big", 1, day, 0),
        ("2024-01", "f", "fr", "Neg", -4, day, 7),
        ("2024-01", "f", "fr", "Neg", -2, day, 12),
        ("2024-01", "f", "fr", "Null", 3, day, None),
        ("2024-01", "f", "de", "Tie", 100, day, 1),
    ]
    facts = spark.createDataFrame(rows, schemas.FACTS)
    got = sorted(tuple(r) for r in traffic.peak_hour_by_page(facts).collect())
    assert got == [
        ("Big", 0, big + 1, 2 * big + 1),
        ("Neg", 12, -2, -6),
        ("Tie", 3, 5, 11),
    ]
