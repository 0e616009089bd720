"""Checks of what has landed: expected hourly files, gaps, late and duplicated files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.functions.parsing import file_date, file_hour
from viewlens.functions.timegrid import seconds_between, utc_hour_start
from viewlens.operators.traffic import keep_projects
from viewlens.sources.storage import kept


def expected_hours(spark: SparkSession, month: str, days: int) -> DataFrame:
    """One row per expected hourly slot from 00h of the month's first day.

    ``(date, hour, file_name, archive_path)``; names and archive folders come from each
    slot's own date, so days past the month's end get their own month.
    """
    year, mon = (int(x) for x in month.split("-"))
    slots = spark.range(days * 24)
    date = F.date_add(F.make_date(F.lit(year), F.lit(mon), F.lit(1)), (F.col("id") / 24).cast("int"))
    hour = (F.col("id") % 24).cast("int")
    return (
        slots.select(date.alias("date"), hour.alias("hour"))
        .withColumn(
            "file_name",
            F.format_string("pageviews-%s-%02d0000.gz", F.date_format("date", "yyyyMMdd"), F.col("hour")),
        )
        .withColumn(
            "archive_path",
            F.concat_ws("/", F.date_format("date", "yyyy"), F.date_format("date", "yyyy-MM"), F.col("file_name")),
        )
    )


def missing_hours(expected: DataFrame, files: DataFrame, month: str) -> DataFrame:
    """Expected slots with no non-empty file of exactly that name in the month folder."""
    present = files.where((F.col("month_dir") == F.lit(month)) & (F.col("length") > 0)).select("file_name")
    return expected.join(present, "file_name", "left_anti").select("date", "hour", "file_name", "archive_path")


def late_files(files: DataFrame, allowed_delay_s: int = 3 * 3600) -> DataFrame:
    """Complete dump files that landed more than the allowed delay after their hour ended."""
    date = file_date(F.col("file_name"))
    hour = file_hour(F.col("file_name"))
    timed = files.where(
        F.col("file_name").endswith(".gz") & (F.col("length") > 0)
    ).select(
        "month_dir",
        "file_name",
        (utc_hour_start(date, hour) + F.expr("INTERVAL 1 HOUR")).alias("hour_end"),
        "modified_at",
    )
    delay = seconds_between(F.col("hour_end"), F.col("modified_at"))
    return (
        timed.where(F.col("hour_end").isNotNull() & (delay > float(allowed_delay_s)))
        .withColumn("delay_s", F.floor(delay).cast("long"))
    )


def hour_coverage(lines: DataFrame) -> DataFrame:
    """Per date: distinct hours with lines, hours missing out of 24, and lines on that date.

    Lines are counted per file first; dates and hours are read from the file names.
    """
    per_file = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    dated = per_file.select(
        file_date(F.col("file_name")).alias("date"), file_hour(F.col("file_name")).alias("hour"), "lines"
    )
    return (
        dated.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count_distinct("hour").cast("int").alias("hours_present"), F.sum("lines").alias("lines"))
        .select("date", "hours_present", (F.lit(24) - F.col("hours_present")).alias("hours_missing"), "lines")
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Dump files present in several folders, with whether every copy has the same lines.

    Copies are compared exactly as multisets: only lines of names held by two or more
    folders are shuffled, by ``(file_name, value)``; a name's copies agree when each of its
    distinct lines occurs equally often in every folder.
    """
    copies = lines.groupBy("file_name", "month_dir").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("lines")
    )
    folders = (
        copies.groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("folders"))
        .where(F.col("folders") >= 2)
    )
    # Few names are left; once their size is known, the join drops all other lines before a shuffle.
    folders = kept(folders, "repeated_files")
    per_value = (
        lines.join(folders.select("file_name"), "file_name", "left_semi")
        .groupBy("file_name", "value", "month_dir")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("file_name", "value")
        .agg(
            F.count(F.lit(1)).alias("holders"),
            F.min("n").alias("least"),
            F.max("n").alias("most"),
        )
    )
    differing = (
        per_value.join(folders, "file_name")
        .where((F.col("holders") < F.col("folders")) | (F.col("least") != F.col("most")))
        .select("file_name")
        .distinct()
        .withColumn("differs", F.lit(True))
    )
    return (
        copies.join(folders, "file_name")
        .join(differing, "file_name", "left")
        .select(
            "file_name",
            "month_dir",
            "landed_at",
            "lines",
            "folders",
            F.col("differs").isNull().alias("same_lines"),
        )
    )


def first_copies(lines: DataFrame) -> DataFrame:
    """The lines of each dump file's first landed copy.

    Some files are fetched into several folders. The copy that landed first stays, at equal
    times that of the smallest folder name; whatever lands later changes nothing.
    """
    copies = lines.groupBy("file_name", "month_dir").agg(F.min("landed_at").alias("landed_at"))
    first = copies.groupBy("file_name").agg(F.min(F.struct("landed_at", "month_dir")).alias("first"))
    later = copies.join(first, "file_name").where(F.col("month_dir") != F.col("first.month_dir"))
    # Few copies are left; once their size is known, the planner need not shuffle the lines.
    return lines.join(kept(later.select("file_name", "month_dir"), "later_copies"), ["file_name", "month_dir"], "left_anti")


def watch_titles_coverage(facts: DataFrame, titles: DataFrame, projects=("fr", "fr.m")) -> DataFrame:
    """Each distinct watch-list title: list entries, whether the dumps have it, its views,
    and whether it carries leading or trailing white space."""
    listed = titles.groupBy("titre").agg(F.count(F.lit(1)).alias("entries"))
    matched = (
        keep_projects(facts, projects)
        .join(listed.select(F.col("titre").alias("page")), "page", "left_semi")
        .groupBy("page")
        .agg(F.sum("views").alias("views"))
    )
    return (
        listed.join(matched, listed["titre"] == matched["page"], "left")
        .select(
            "titre",
            "entries",
            F.col("page").isNotNull().alias("found"),
            F.coalesce(F.col("views"), F.lit(0)).cast("long").alias("views"),
            (F.col("titre") != F.regexp_replace("titre", r"^\s+|\s+$", "")).alias("has_outer_space"),
        )
    )
