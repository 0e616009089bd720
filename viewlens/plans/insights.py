"""Reports that explain or predict: what changed, what is missing, what was meant and what comes next."""

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.rules import FRENCH_PROJECTS
from viewlens.operators import changes, coverage, facts as fx, incidents, page_series, suggestions, usage
from viewlens.plans.health import cluster_health_check
from viewlens.plans.pageviews import DEFAULT_MONTH, facts_of, lines_of
from viewlens.sources.storage import kept, new_work_dir
from viewlens.sources.tables import read_table, spread
from viewlens.streaming.manifest import publish, published


def application_resource_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU, memory and network of each container while applications ran on its cluster."""
    return usage.application_resource_use(read_table(spark, tables_dir, "metric_samples"))


def incident_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per cluster: silent targets, container restarts and failed checks that belong together."""
    samples = read_table(spark, tables_dir, "metric_samples")
    return incidents.incident_timeline(samples, cluster_health_check(spark, tables_dir))


def title_suggestions(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Existing French titles close to each watch-list title that the dumps don't know."""
    titles = read_table(spark, tables_dir, "watch_titles")
    return suggestions.title_suggestions(facts_of(spark, tables_dir, month, FRENCH_PROJECTS), titles)


def explain_empty_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why recorded runs returned nothing, and which title was probably meant."""
    facts = fx.to_facts(lines_of(spark, tables_dir), keep=["landed_at"])
    return suggestions.explain_empty_runs(read_table(spark, tables_dir, "run_ledger"), facts)


def complete_hourly_totals(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, days: int = 7) -> DataFrame:
    """French views of every expected hour, the missing ones estimated."""
    facts = facts_of(spark, tables_dir, month, FRENCH_PROJECTS)
    return changes.complete_hourly_totals(facts, coverage.expected_hours(spark, month, days))


def traffic_change_drivers(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int = 100) -> DataFrame:
    """How much each site, kind of page and title added to a day's change in French traffic."""
    return changes.traffic_change_drivers(facts_of(spark, tables_dir, month, FRENCH_PROJECTS, ["project", "page"]), k)


def title_level_shifts(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """French articles whose share of traffic moved to a lasting new level."""
    return page_series.title_level_shifts(facts_of(spark, tables_dir, month, FRENCH_PROJECTS, ["page"]))


def forecast_state(spark: SparkSession, table: str) -> DataFrame:
    """The stored state of every page; no rows before the first hour."""
    version = published(spark, table).get("version")
    if version is None:
        return spark.createDataFrame([], page_series.STATE)
    return spark.read.schema(page_series.STATE).parquet(f"{table}/states/{version}")


def carry_forecasts(lines: DataFrame, table: str) -> None:
    """Carry the forecasts of ``table`` on through the hours that are newer than its last one.

    Older hours are neither read nor changed, so an hour should have landed completely, and late dumps of
    hours that are already taken don't count. The new states replace the old ones in one step.
    """
    spark = lines.sparkSession
    before = published(spark, table)
    if "last" in before:
        # Names of dated dumps sort by time, so the reader can skip what lies before the last hour.
        last = np.datetime64(before["last"], "h").item()
        name = F.col("file_name")
        lines = lines.where((name > F.lit(f"pageviews-{last:%Y%m%d-%H}9")) | ~name.startswith("pageviews-"))
    facts = spread(fx.to_facts(lines), lines.count(), "page")
    views = kept(page_series.page_hours(facts).where(F.col("at") > before.get("last", -1)), "page_hours")
    hours = [r["at"] for r in views.select("at").distinct().collect()]
    if not hours:
        return
    version = uuid.uuid4().hex
    page_series.smooth(forecast_state(spark, table), views, hours).write.parquet(f"{table}/states/{version}")
    publish(spark, table, {"version": version, "last": max(hours), "hours": before.get("hours", 0) + len(hours)}, before)


def next_day_forecast(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, table: str | None = None) -> DataFrame:
    """Views of each French article in the coming 24 hours, from the states kept in ``table``."""
    table = table or new_work_dir(spark, "forecasts")
    carry_forecasts(lines_of(spark, tables_dir, month).where(fx.line_prefix_filter(FRENCH_PROJECTS)), table)
    return page_series.forecast(forecast_state(spark, table), published(spark, table).get("hours", 1))


def traffic_rhythms(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, groups: int = 8, centres_path: str | None = None
) -> DataFrame:
    """French articles by their typical week: ``(page, group_id, similarity)``; few articles have a group each.

    The groups' centres go to ``centres_path``, a new folder, as ``(group_id, hour_of_week, weight)``.
    """
    facts = facts_of(spark, tables_dir, month, FRENCH_PROJECTS, ["page"])
    profiles = kept(page_series.weekly_profiles(page_series.page_hours(facts)), "weekly_profiles")
    few = profiles.orderBy("page").limit(groups).collect()
    if len(few) < groups:
        found = page_series.Rhythms(*[np.array([r.profile for r in few])] * 2)
    else:
        found = page_series.find_rhythms(profiles, groups)
    centres = [(g + 1, hour, float(w)) for g, row in enumerate(found.resulting) for hour, w in enumerate(row)]
    table = spark.createDataFrame(centres, "group_id int, hour_of_week int, weight double")
    table.coalesce(1).write.parquet(centres_path or new_work_dir(spark, "rhythm_centres"))

    def place(frames):
        for frame in frames:
            x = np.stack(frame["profile"])
            group = (x @ found.deciding.T).argmax(1)
            similarity = np.clip((x * found.resulting[group]).sum(1), 0, 1)
            yield pd.DataFrame({"page": frame["page"], "group_id": group + 1, "similarity": similarity})

    schema = "page string, group_id int, similarity double"
    if len(few) < groups:
        return spark.createDataFrame([(r.page, i, 1.0) for i, r in enumerate(few, 1)], schema)
    return profiles.mapInPandas(place, schema)
