"""Page-view reports over the ``dump_lines`` landing table.

Every query parses lines into facts with built-in expressions, filters the month folder
at the Parquet scan, and aggregates with partial sums before its single shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.parsing import token, tokens
from viewlens.functions.rules import FRENCH_PROJECTS
from viewlens.operators import coverage, facts as fx, sketches, traffic
from viewlens.sources.storage import kept, new_work_dir, shared_dir
from viewlens.sources.tables import read_table, spread
from viewlens.streaming.ingest import quarantine_dumps

DEFAULT_MONTH = "2025-03"


def lines_of(spark: SparkSession, tables_dir: str, month: str | None = None) -> DataFrame:
    """Raw dump lines, optionally of one month folder."""
    return fx.in_month(read_table(spark, tables_dir, "dump_lines"), month)


def facts_of(spark: SparkSession, tables_dir: str, month: str | None = None, projects=None, by=()) -> DataFrame:
    """Typed facts of one month folder (all folders when ``month`` is None).

    With ``projects``, lines of other sites are skipped before parsing. With ``by``, facts that are equal
    in these columns come to one task, for reports that group by them and more.
    """
    lines = lines_of(spark, tables_dir, month)
    total = lines.count() if by else 0
    if projects is not None:
        lines = lines.where(fx.line_prefix_filter(projects))
    facts = fx.to_facts(lines)
    return spread(facts, total, *by) if by else facts


def facts_from_table(spark: SparkSession, facts_path: str, month: str | None = None, projects=None) -> DataFrame:
    """Facts read back from the typed, date-partitioned table the ingest job maintains.

    Reports over a large history should start here rather than re-parse raw lines: the
    month and site filters reach the Parquet reader as ``EqualTo`` and ``In``.
    """
    from viewlens.streaming.ingest import read_facts

    facts = fx.in_month(read_facts(spark, facts_path), month)
    if projects is not None:
        facts = facts.where(F.col("project").isin(*projects))
    return facts


def malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine report: load the dumps and return the lines that yield no fact, with their
    reason, from the quarantine written beside the facts."""
    return quarantine_dumps(spark, tables_dir)


def file_parse_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, facts kept, lines dropped, views."""
    return fx.file_parse_summary(lines_of(spark, tables_dir))


def daily_series_for_titles(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Daily views of every watch-list title in one pass over the month."""
    titles = read_table(spark, tables_dir, "watch_titles")
    return traffic.daily_series_for_titles(facts_of(spark, tables_dir, month, FRENCH_PROJECTS), titles)


def top_pages_per_day(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int = 10) -> DataFrame:
    """Daily top-k article ranking with the ranking's filters."""
    return traffic.top_pages_per_day(facts_of(spark, tables_dir, month, FRENCH_PROJECTS), k)


def views_by_project(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Facts and views per site code and day, all sites."""
    return traffic.views_by_project(facts_of(spark, tables_dir, month))


def mobile_share_by_page(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Desktop and mobile views per French title with the mobile share."""
    return traffic.mobile_share_by_page(facts_of(spark, tables_dir, month, FRENCH_PROJECTS))


def hourly_totals(spark: SparkSession, tables_dir: str, month: str | None = DEFAULT_MONTH) -> DataFrame:
    """French views and distinct pages per date and hour."""
    return traffic.hourly_totals(facts_of(spark, tables_dir, month, FRENCH_PROJECTS))


def hour_coverage(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Hours with lines per day of the month folder."""
    return coverage.hour_coverage(lines_of(spark, tables_dir, month))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project and title pairs on several lines of one file, all folders."""
    lines = lines_of(spark, tables_dir)
    # A fact repeats the text of its line, so lines are dealt out raw and parsed where they arrive.
    parts = tokens(F.col("value"))
    dealt = spread(lines, lines.count(), "month_dir", "file_name", token(parts, 0), token(parts, 1))
    return traffic.repeated_lines(fx.to_facts(dealt, keep=["value"]))


def title_variants(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """French titles differing only by case or underscore/space."""
    shared_dir(spark)
    return traffic.title_variants(facts_of(spark, tables_dir, month, FRENCH_PROJECTS))


def trending_pages(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Day-over-day change of each ranked article (daily totals checkpointed once)."""
    shared_dir(spark)
    return traffic.trending_pages(facts_of(spark, tables_dir, month, FRENCH_PROJECTS))


def peak_hour_by_page(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Busiest hour of day of each French title."""
    return traffic.peak_hour_by_page(facts_of(spark, tables_dir, month, FRENCH_PROJECTS))


def excluded_views_by_rule(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Traffic removed by each home-page and namespace rule."""
    return traffic.excluded_views_by_rule(facts_of(spark, tables_dir, month, FRENCH_PROJECTS))


def approx_distinct_titles_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct titles per site and day (HyperLogLog++), all folders."""
    dated = facts_of(spark, tables_dir).where(F.col("date").isNotNull())
    return sketches.approx_distinct(dated, ["project", "date"], "page", "pages_est", rsd)


def approx_top_pages(
    spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int = 100, relative_error: float = 0.0005
) -> DataFrame:
    """Approximate top-k ranking from bounded per-partition heavy-hitter summaries."""
    ranked = traffic.articles(facts_of(spark, tables_dir, month, FRENCH_PROJECTS))
    return sketches.approx_top(ranked, "page", "views", k, relative_error)


def duplicate_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump files landed in several folders, and whether the copies agree."""
    return coverage.duplicate_files(lines_of(spark, tables_dir))


def watch_titles_coverage(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Each watch-list title checked against the month's French facts."""
    titles = read_table(spark, tables_dir, "watch_titles")
    return coverage.watch_titles_coverage(facts_of(spark, tables_dir, month, FRENCH_PROJECTS), titles)


def missing_hours(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, days: int = 7) -> DataFrame:
    """Expected hourly dump files absent or empty in the landing listing."""
    files = read_table(spark, tables_dir, "dump_files")
    return coverage.missing_hours(coverage.expected_hours(spark, month, days), files, month)


def late_files(spark: SparkSession, tables_dir: str, allowed_delay_s: int = 3 * 3600) -> DataFrame:
    """Dump files that landed more than the allowed delay after their hour."""
    return coverage.late_files(read_table(spark, tables_dir, "dump_files"), allowed_delay_s)


def site_share_by_hour(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Desktop and mobile French views per hour label with the mobile share."""
    return traffic.site_share_by_hour(facts_of(spark, tables_dir, month, FRENCH_PROJECTS))


def first_seen_titles(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """French titles appearing for the first time on each day of the month."""
    return traffic.first_seen_titles(facts_of(spark, tables_dir, month, FRENCH_PROJECTS))


def traffic_bursts(spark: SparkSession, tables_dir: str, month: str = DEFAULT_MONTH, k: int = 100) -> DataFrame:
    """The French articles whose best hour stands out most from their usual level."""
    return traffic.traffic_bursts(facts_of(spark, tables_dir, month, FRENCH_PROJECTS), k)


def ranking_revision(
    spark: SparkSession,
    tables_dir: str,
    month: str = DEFAULT_MONTH,
    published_at: str = "2025-03-08 02:00:00 UTC",
    k: int = 100,
) -> DataFrame:
    """Which articles entered, left or moved in the ranking published at ``published_at``."""
    lines = lines_of(spark, tables_dir, month).where(fx.line_prefix_filter(FRENCH_PROJECTS))
    known = F.col("landed_at") <= F.to_timestamp(F.lit(published_at))
    totals = traffic.articles(fx.to_facts(lines, keep=["landed_at"])).groupBy("page").agg(
        F.sum(F.when(known, F.col("views"))).alias("published_views"), F.sum("views").alias("current_views")
    )
    return traffic.ranking_revision(kept(totals, "page_totals"), k)


def curated_page_views(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Hourly views per site and title, each dump counted once, as a table partitioned by date.

    The table is written to ``target``, a folder that must not exist yet, or to a new one under
    the shared folder.
    """
    facts = fx.to_facts(coverage.first_copies(lines_of(spark, tables_dir)))
    hourly = facts.groupBy("project", "page", "date", "hour").agg(
        F.sum("views").alias("views"), F.count(F.lit(1)).alias("facts")
    )
    path = target or new_work_dir(spark, "curated_page_views")
    # Rebalancing gathers each date in few files and splits large dates over several tasks.
    hourly.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    return spark.read.schema(hourly.schema).parquet(path).select(*hourly.columns)
