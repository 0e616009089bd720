"""Reports that explain or predict, on small made-up inputs with known answers and against plain loops."""

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.test_reports import START, lines, samples, tuples
from viewlens.functions.rules import FRENCH_PROJECTS
from viewlens.operators import changes, incidents, page_series, suggestions, usage
from viewlens.operators.facts import to_facts
from viewlens.plans import insights
from viewlens.plans.pageviews import facts_of
from viewlens.sources.schemas import RUN_LEDGER
from viewlens.streaming import target_alerts, title_sketches


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def union(*frames):
    result = frames[0]
    for frame in frames[1:]:
        result = result.union(frame)
    return result


def test_resources_while_applications_ran(spark):
    name = {"name": "spark-worker-1"}
    found = usage.application_resource_use(union(
        samples(spark, "metrics_master_apps_Value", [(0, 1.0), (30, 0.0), (200, 2.0)], job="spark-master"),
        samples(spark, "container_cpu_usage_seconds_total", [(-10, 0.0), (0, 10.0), (10, 30.0)], **name),
        samples(spark, "container_memory_working_set_bytes", [(0, 7.0), (205, 5.0)], **name),
        samples(spark, "container_memory_working_set_bytes", [(0, 2.0)], id="b", **name),
        samples(spark, "container_network_transmit_bytes_total", [(0, 0.0), (20, 60.0)], **name),
    ))
    # Rates are 10 / 10 s at the start, and 30 / 20 s in the next two instants.
    assert tuples(found) == [
        ("c1", at(0), at(20), "spark-worker-1", pytest.approx(4 / 3), 1.5, 9.0, None, 3.0),
        ("c1", at(200), at(250), "spark-worker-1", None, None, 5.0, None, None),
    ]


def up(spark, seconds, **labels):
    return samples(spark, "up", [(s, 1.0) for s in seconds] + [(15, 0.0)], job="spark-workers", **labels)


def test_silences_become_alerts_and_incidents(spark):
    seen = union(
        up(spark, [0, 10, 200], instance="a"), up(spark, range(0, 301, 60), instance="b"), up(spark, [], instance="never"),
        samples(spark, "c_total", [(0, 5.0), (900, 2.0), (910, 1.0)]),
    )
    found = incidents.silences(incidents.signs_of_life(seen), incidents.newest_by_cluster(seen))
    assert sorted(r[1:] for r in tuples(incidents.target_alerts(found)) if r[2] == "a") == [
        ("spark-workers", "a", "back", at(10), at(200)),
        ("spark-workers", "a", "silent", at(10), at(70)),
        ("spark-workers", "a", "silent", at(200), at(260)),
    ]
    checks = spark.createDataFrame(
        [("c1", at(2000), False), ("c2", at(10), False), ("c2", at(310), False), ("c2", at(611), False), ("c2", at(900), True), (None, at(5), False)],
        "cluster string, taken_at timestamp, healthy boolean",
    )
    assert tuples(incidents.incident_timeline(seen, checks)) == sorted([
        ("c1", at(10), at(910), ["restart", "target_silent"], 5, True),
        ("c1", at(2000), at(2000), ["check_failed"], 1, False),
        ("c2", at(10), at(310), ["check_failed"], 2, False),
        ("c2", at(611), at(611), ["check_failed"], 1, False),
        (None, at(5), at(5), ["check_failed"], 1, False),
    ], key=repr)


def test_target_alerts_are_given_once(spark, scratch):
    table = f"{scratch}/metric_samples.parquet"
    up(spark, [0, 10], instance="a").union(up(spark, [100], instance="b")).coalesce(1).write.parquet(table)
    first = tuples(target_alerts.stream_target_alerts(spark, scratch, f"{scratch}/work"))
    assert [r[2:] for r in first] == [("a", "silent", at(10), at(70))]
    assert tuples(target_alerts.stream_target_alerts(spark, scratch, f"{scratch}/work")) == first
    up(spark, [150], instance="a").coalesce(1).write.mode("append").parquet(table)
    later = tuples(target_alerts.stream_target_alerts(spark, scratch, f"{scratch}/work"))
    assert sorted(set(later) - set(first)) == [("c1", "spark-workers", "a", "back", at(10), at(150))] and len(later) == 2


def test_suggestions_for_unknown_titles(spark):
    facts = to_facts(lines(spark, (0, "fr Abbé 1 0"), (1, "fr.m Abbé 2 0"), (0, "fr Abc 5 0"), (0, "en Abba 9 0"), (0, "fr known 1 0"), (0, "fr far_away 1 0")))
    titles = spark.createDataFrame([("Abbe",), ("Abbe",), ("known",), ("none_near",), (None,)], "titre string")
    assert tuples(suggestions.title_suggestions(facts, titles)) == [("Abbe", "Abbé", 1, 3), ("Abbe", "Abc", 2, 5)]
    assert suggestions.title_suggestions(facts, titles.limit(0)).isEmpty()


def test_empty_runs_are_explained(spark):
    facts = to_facts(
        lines(spark, ("2025-03", 0, 1, "fr Abbaye 4 0"), ("2025-03", 0, 1, "en Only_English 4 0"), ("2025-03", 0, 5, "fr Late 4 0")), keep=["landed_at"]
    )
    runs = [
        ("monument_Abaye", "2025-03", 2), ("monument_Abbaye", "2025-02", 2), ("monument_Only_English", "2025-03", 2),
        ("monument_Late", "2025-03", 2), ("top100", "2025-03", 0), ("circadian", "2025-03", 2), ("other", "2025-03", 2),
    ]
    rows = [(f"r{i}", START + dt.timedelta(days=day), job, month, 2, 1.0, -1, 0) for i, (job, month, day) in enumerate(runs)]
    found = suggestions.explain_empty_runs(spark.createDataFrame(rows + rows[:1], RUN_LEDGER), facts)
    assert tuples(found.select("run_id", "reason", "rerun_has_rows", "suggestion")) == [
        ("r0", "unknown_title", False, "Abbaye"),
        ("r1", "wrong_month", False, None),
        ("r2", "filters", False, None),
        ("r3", "unknown_title", True, None),
        ("r4", "wrong_month", True, None),
        ("r5", "unexplained", True, None),
    ]


def test_missing_hours_are_filled_by_day_and_hour_level():
    full = np.outer([1.0, 2.0, 5.0], np.arange(1, 25))
    known = full.copy()
    known[0, 3] = known[1, 4:9] = known[2, 20] = np.nan
    assert changes.fill_table(known) == pytest.approx(full)
    known[1] = np.nan
    assert np.isnan(changes.fill_table(known)[1]).all()
    apart = np.array([[1.0, np.nan], [np.nan, 2.0]])  # nothing ties the rows to each other
    assert np.isnan(changes.fill_table(apart)).tolist() == [[False, True], [True, False]]
    noisy = np.random.default_rng(0).uniform(1, 9, (7, 24))
    noisy[2, 5] = noisy[6, 1] = np.nan
    present = ~np.isnan(noisy)
    filled = changes.fill_table(np.where(present, noisy, np.nan))
    # The estimates continue each row and column: a table made of the known sums has the same ones.
    assert filled[2, 5] == pytest.approx(np.nanmean(noisy[2]) * np.nanmean(noisy[:, 5]) / np.nanmean(noisy), rel=0.1)


def test_complete_totals_have_every_hour(spark):
    found = insights.complete_hourly_totals(spark, data_dir("sf0.01")).toPandas()
    sums = facts_of(spark, data_dir("sf0.01"), "2025-03", FRENCH_PROJECTS).groupBy("date", "hour").agg(F.sum("views").alias("v")).collect()
    sums = {(r.date, r.hour): r.v for r in sums}
    assert len(found) == 168 and found["estimated"].sum() > 0
    assert all(v == sums[d, h] for d, h, v, e in found.itertuples(index=False) if not e)
    assert found["views"].notna().all()


def test_change_drivers_equal_a_plain_sum(spark):
    facts = facts_of(spark, data_dir("sf0.01"), "2025-03", FRENCH_PROJECTS).where("date IS NOT NULL AND hour IS NOT NULL").toPandas()
    hours = set(zip(facts["date"], facts["hour"]))
    day = dt.timedelta(days=1)
    want = defaultdict(lambda: [0, 0])
    for d, h, project, page, v in facts[["date", "hour", "project", "page", "views"]].itertuples(index=False):
        if (d - day, h) in hours:
            want[d, project, page][1] += v
        if (d + day, h) in hours:
            want[d + day, project, page][0] += v
    found = insights.traffic_change_drivers(spark, data_dir("sf0.01"), k=20).toPandas()
    level = {name: rows for name, rows in found.groupby("level")}
    for date in {d for d, _, _ in want}:
        pages = [(-abs(b - a), project, page.encode(), a, b) for (d, project, page), (a, b) in want.items() if d == date]
        first = sorted(pages)[:20]
        titles = level["title"][level["title"]["date"] == date]
        assert sorted(zip(titles["project"], titles["page"], titles["previous"], titles["views"])) == sorted((p, t.decode(), a, b) for _, p, t, a, b in first)
        for figure, i in (("previous", 3), ("views", 4)):
            total = sum(p[i] for p in pages)
            for parts in (("all",), ("site",), ("kind",), ("title", "rest")):
                assert sum(level[n].loc[level[n]["date"] == date, figure].sum() for n in parts) == total
    assert (found["change"] == found["views"] - found["previous"]).all()
    assert {"home", "article"} < set(level["kind"]["kind"])


def test_best_division_into_levels():
    draw = np.random.default_rng(4)
    x = np.concatenate([draw.normal(0, 1, (5, 6)), draw.normal(4, 1, (5, 5))], 1)

    def cost(row, starts):
        noise = (np.diff(row) ** 2).mean() / 2
        return sum(((s - s.mean()) ** 2).sum() + 3 * noise * np.log(len(row)) for s in np.split(row, starts[1:]))

    divisions = [[0, *cut] for n in range(5) for cut in itertools.combinations(range(2, 10), n) if all(b - a >= 2 for a, b in itertools.pairwise([0, *cut, 11]))]
    for row, starts in zip(x, page_series.split_levels(x, shortest=2)):
        assert cost(row, starts) == pytest.approx(min(cost(row, d) for d in divisions))
    flat, step = draw.normal(0, 1, (1, 168)), np.repeat([[0.0, 9.0, 1.0]], 56, axis=1)
    assert page_series.split_levels(flat) == [[0]]
    assert len(page_series.split_levels(step + flat)[0]) == 3


def test_forecasts_carried_on_equal_a_plain_loop(spark, scratch):
    draw = np.random.default_rng(6)
    rows = [("2025-03", h % 24, 0, f"fr {'ABC'[draw.integers(3)]} {draw.integers(1, 50)} 0") for h in range(60)]
    landed = lines(spark, *rows).toPandas()
    landed["file_name"] = [f"pageviews-202503{1 + i // 24:02}-{i % 24:02}0000.gz" for i in range(60)]
    landed = spark.createDataFrame(landed, lines(spark, (0, "")).schema)
    early = F.col("file_name") < "pageviews-20250302-050000.gz"
    insights.carry_forecasts(landed.where(early), f"{scratch}/t")
    insights.carry_forecasts(landed, f"{scratch}/t")
    insights.carry_forecasts(landed, f"{scratch}/t")  # nothing new
    found = {r.page: tuple(r)[1:] for r in page_series.forecast(insights.forecast_state(spark, f"{scratch}/t"), 60).collect()}
    for page in "ABC":
        level, offsets, errors = 0.0, [0.0] * 24, []
        for hour, row in enumerate(rows):
            _, title, views, _ = row[3].split()
            error = (int(views) if title == page else 0) - level - offsets[hour % 24]
            level, offsets[hour % 24] = level + 0.1 * error, offsets[hour % 24] + 0.3 * error
            errors.append(abs(error))
        assert found[page] == (pytest.approx(24 * level + sum(offsets)), pytest.approx(sum(errors[-24:]) / 24))


def test_rhythms_fit_their_groups(spark, scratch):
    found = insights.traffic_rhythms(spark, data_dir("sf0.01"), centres_path=f"{scratch}/centres").toPandas().set_index("page")
    facts = facts_of(spark, data_dir("sf0.01"), "2025-03", FRENCH_PROJECTS)
    profiles = {r.page: np.array(r.profile) for r in page_series.weekly_profiles(page_series.page_hours(facts)).collect()}
    assert set(found["group_id"]) == set(range(1, 9)) and set(found.index) == set(profiles)
    x = np.stack([profiles[p] for p in found.index])
    group = found["group_id"].to_numpy() - 1
    centres = np.stack([x[group == g].sum(0) for g in range(8)])
    centres /= np.linalg.norm(centres, axis=1)[:, None]
    fit = x @ centres.T
    own = fit[np.arange(len(x)), group]
    assert found["similarity"].to_numpy() == pytest.approx(own)
    assert (fit.max(1) - own > 0.001).mean() <= 0.01
    assert spark.read.parquet(f"{scratch}/centres").count() == 8 * 168


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_titles_of_any_range(spark, scale):
    facts = facts_of(spark, data_dir(scale)).where("date IS NOT NULL").select("project", "date", "page").distinct().toPandas()
    days = defaultdict(dict)
    for (project, date), rows in facts.groupby(["project", "date"]):
        days[project][date] = set(rows["page"])
    want = {
        (p, a, b): (len(set().union(*[s for d, s in held.items() if a <= d <= b])), len(held[a] & held[b]))
        for p, held in days.items() for a in held for b in held if a <= b
    }
    found = {tuple(r)[:3]: tuple(r)[3:] for r in title_sketches.distinct_titles_any_range(spark, data_dir(scale)).collect()}
    assert found == want  # such small sets are counted exactly


def test_title_sketches_take_each_dump_once(spark, scratch):
    one, both = lines(spark, (0, "fr A 1 0"), (0, "fr B 1 0")), lines(spark, (0, "fr A 1 0"), (0, "fr B 1 0"), (1, "fr C 1 0"))
    for landed in (one, both, both):
        title_sketches.add_dumps(landed, f"{scratch}/t")
    found = title_sketches.titles_in_ranges(title_sketches.daily_sketches(spark, f"{scratch}/t"))
    assert tuples(found) == [("fr", START.date(), START.date(), 3, 3)]
