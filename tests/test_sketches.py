"""Approximate queries stay within their stated error bounds against exact answers."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from viewlens.operators import panels, traffic
from viewlens.plans import monitoring, pageviews


def test_approx_top_pages_bounds(spark):
    folder = data_dir("sf0.01")
    ranked = traffic.articles(pageviews.facts_of(spark, folder, "2025-03"))
    total_abs = ranked.select(F.sum(F.abs("views"))).first()[0]
    exact = {r.page: r.views for r in traffic.views_by_page(ranked).collect()}
    kth = sorted(exact.values(), reverse=True)[99]
    got = pageviews.approx_top_pages(spark, folder).collect()
    assert len(got) <= 100
    est = [r.views_est for r in got]
    assert est == sorted(est, reverse=True)
    returned = {r.page for r in got}
    for r in got:
        assert abs(r.views_est - exact[r.page]) <= 0.001 * total_abs
        assert exact[r.page] >= kth - 0.002 * total_abs
    for page, views in exact.items():
        if views > kth + 0.002 * total_abs:
            assert page in returned


def test_approx_top_handles_negative_weights(spark):
    from viewlens.operators.sketches import heavy_hitters

    rows = [("a", 100), ("a", -30), ("b", 5), ("c", -4)] * 50
    df = spark.createDataFrame(rows, "page string, views long").repartition(3)
    got = {r.key: r.estimate for r in heavy_hitters(df, "page", "views", capacity=10).collect()}
    assert got == {"a": 3500.0, "b": 250.0, "c": -200.0}


def test_approx_distinct_titles_bounds(spark):
    folder = data_dir("sf0.01")
    facts = pageviews.facts_of(spark, folder).where(F.col("date").isNotNull())
    exact = {(r.project, r.date): r.n for r in facts.groupBy("project", "date").agg(F.count_distinct("page").alias("n")).collect()}
    got = {(r.project, r.date): r.pages_est for r in pageviews.approx_distinct_titles_per_day(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 5)


def test_approx_cpu_quantiles_rank_bounds(spark):
    folder = data_dir("sf0.01")
    cores = panels.cpu_by_container(monitoring.samples_of(spark, folder))
    values = {}
    for r in cores.collect():
        values.setdefault((r.cluster, r.name), []).append(r.cores)
    got = monitoring.approx_cpu_quantiles(spark, folder).collect()
    assert {(r.cluster, r.name) for r in got} == values.keys()
    for r in got:
        vals = sorted(values[(r.cluster, r.name)])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in vals
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks)


def test_hourly_profile_sums_to_the_french_total(spark):
    folder = data_dir("sf0.01")
    french = traffic.keep_projects(pageviews.facts_of(spark, folder, "2025-03"))
    total = french.select(F.sum("views")).first()[0]
    profile = traffic.hourly_profile(french).select(F.sum("views")).first()[0]
    assert profile == total


def test_dashboard_matches_full_panels_inside_its_range(spark):
    from viewlens.operators import timeseries as ts

    folder = data_dir("sf0.01")
    samples = monitoring.samples_of(spark, folder)
    end = ts.newest_instant(samples)
    dash = monitoring.monitoring_dashboard(spark, folder, as_of=end, span="20 minutes").where("calc = 'point'")
    start = F.lit(end).cast("timestamp") - F.expr("INTERVAL 20 minutes")
    inside = (F.col("t") >= start) & (F.col("t") <= F.lit(end).cast("timestamp"))

    def rows(df):
        return sorted((tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.collect()), key=repr)

    cpu = panels.cpu_by_container(samples).where(inside).select("cluster", "name", "t", "cores")
    got_cpu = dash.where(F.col("panel") == "cpu").select("cluster", F.col("series").alias("name"), "t", F.col("value").alias("cores"))
    assert rows(got_cpu) == rows(cpu) and len(rows(cpu)) > 0
    live = panels.live_targets(samples).where(inside)
    got_live = dash.where(F.col("panel") == "live_workers").select("cluster", "t", F.col("value").alias("live"))
    assert rows(got_live) == rows(live) and len(rows(live)) > 0
    suffix = F.when(F.col("direction") == "received", " rx").otherwise(" tx")
    net = panels.network_traffic(samples).where(inside).select("cluster", F.concat("name", suffix), "t", "bytes_per_s")
    got_net = dash.where(F.col("panel") == "network").select("cluster", "series", "t", "value")
    assert rows(got_net) == rows(net)
    assert {r.panel for r in dash.select("panel").distinct().collect()} == {"live_workers", "applications", "cpu", "memory", "network"}
