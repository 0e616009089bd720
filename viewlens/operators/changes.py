"""Comparing days: hours that are missing, and what drove a change in traffic."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.parsing import file_date, file_hour
from viewlens.functions.rules import FRENCH_PROJECTS, HOME_TITLES, NAMESPACE_PREFIXES
from viewlens.operators.traffic import keep_projects, literal_prefixes_regex
from viewlens.sources.storage import kept
from viewlens.sources.tables import spread


def fill_table(known: np.ndarray) -> np.ndarray:
    """Estimate the missing cells (NaN) of a table of positive numbers as row factor times column factor.

    The factors reproduce the sum of the known cells of every row and every column. They are found by
    fitting rows and columns in turn. A cell stays NaN where no chain of known cells ties its row
    to its column, as its estimate could then be anything.
    """
    present = ~np.isnan(known)
    cells = np.where(present, known, 0.0)
    rows, columns = cells.sum(1), cells.sum(0)
    a, b = np.ones(len(rows)), np.ones(len(columns))
    for _ in range(100_000):
        before = a
        with np.errstate(divide="ignore", invalid="ignore"):
            a = np.where(rows > 0, rows / (present @ b), 0.0)
            b = np.where(columns > 0, columns / (a @ present), 0.0)
        if np.allclose(a, before, rtol=1e-14, atol=0):
            break
    tied = np.eye(len(rows), dtype=bool)
    links = present.astype(int) @ present.T.astype(int) > 0
    for _ in rows:
        tied = tied | (tied.astype(int) @ links > 0)
    reachable = tied.astype(int) @ present > 0
    return np.where(present, known, np.where(reachable, np.outer(a, b), np.nan))


def complete_hourly_totals(facts: DataFrame, expected: DataFrame, projects=FRENCH_PROJECTS) -> DataFrame:
    """``(date, hour, views, estimated)`` of every expected hour, the missing ones estimated.

    ``expected`` has one row per ``(date, hour)`` slot of whole days. Hours whose views do not sum to more than 0
    are missing. Their estimate follows the level of their date and that of their hour of day, see
    :func:`fill_table`; it is null where the known hours do not determine it. Only one sum per slot
    reaches the driver.
    """
    per_file = keep_projects(facts, projects).groupBy("file_name").agg(F.sum("views").alias("views"))
    sums = per_file.groupBy(file_date(F.col("file_name")).alias("date"), file_hour(F.col("file_name")).alias("hour")).agg(F.sum("views").alias("views"))
    slots = expected.select("date", "hour").join(sums, ["date", "hour"], "left").orderBy("date", "hour").collect()
    table = np.array([s.views if s.views is not None and s.views > 0 else np.nan for s in slots], float).reshape(-1, 24)
    filled = fill_table(table).ravel().tolist()
    rows = [(s.date, s.hour, None if np.isnan(v) else v, missing) for s, v, missing in zip(slots, filled, np.isnan(table).ravel().tolist())]
    return facts.sparkSession.createDataFrame(rows, "date date, hour int, views double, estimated boolean")


def page_kind(page, titles=HOME_TITLES, prefixes=NAMESPACE_PREFIXES):
    """``home``, the namespace prefix that starts the page, or ``article``."""
    prefix = F.regexp_extract(page, literal_prefixes_regex(prefixes), 0)
    return F.when(page.isin(*titles), "home").when(prefix != "", prefix).otherwise("article")


def traffic_change_drivers(facts: DataFrame, k: int = 100, projects=FRENCH_PROJECTS) -> DataFrame:
    """What changed against the day before: ``(date, level, project, kind, page, previous, views, change)``.

    Two days are compared over the hours that both have. The levels are ``all``, ``site``, ``kind``, ``title``
    for the ``k`` largest changes of a date, and ``rest`` for the other titles of a kind. Titles and rest
    add up to their kind, kinds to their site, and sites to all. Columns that a level spans are null.
    """
    hourly = keep_projects(facts, projects).groupBy("project", "page", "file_name").agg(F.sum("views").alias("views"))
    at = F.unix_date(file_date(F.col("file_name"))).cast("long") * 24 + file_hour(F.col("file_name"))
    hourly = kept(hourly.select("project", "page", at.alias("at"), "views").where("at IS NOT NULL"), "page_hours")
    # There are few hours, so the planner can hold them beside the page views.
    hours = kept(hourly.select("at").distinct(), "hours")
    paired = hours.join(hours.select((F.col("at") + 24).alias("at")), "at", "left_semi")
    sides = paired.select("at", F.col("at").alias("of"), F.lit(True).alias("new")).union(
        paired.select(F.col("at") - 24, F.col("at"), F.lit(False))
    )

    def side(new: bool):
        return F.sum(F.when(F.col("new") == new, F.col("views")).otherwise(0))

    date = F.date_from_unix_date(F.floor(F.col("of") / 24).cast("int"))
    dealt = spread(hourly, hourly.count(), "project", "page")
    pages = dealt.join(kept(sides, "compared_hours"), "at").groupBy(date.alias("date"), "project", "page")
    pages = pages.agg(side(False).alias("previous"), side(True).alias("views"))
    pages = pages.withColumn("change", F.col("views") - F.col("previous")).withColumn("kind", page_kind(F.col("page")))
    pages = kept(pages, "page_changes")

    largest = Window.partitionBy("date").orderBy(F.abs("change").desc(), "project", "page")
    dealt = spread(pages, pages.count(), "date", "project", "page")
    titles = kept(dealt.withColumn("place", F.row_number().over(largest)).where(F.col("place") <= k), "largest_changes")
    figures = ["previous", "views", "change"]

    def total(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy("date", *by).agg(*[F.sum(c).alias(c) for c in figures], F.count(F.lit(1)).alias("pages"))

    kinds = kept(total(pages, "project", "kind"), "kind_changes")
    shown = titles.select("date", "project", "kind", *[(-F.col(c)).alias(c) for c in figures], F.lit(-1).alias("pages"))
    rest = kinds.union(shown).groupBy("date", "project", "kind").agg(*[F.sum(c).alias(c) for c in (*figures, "pages")])

    def level(rows: DataFrame, name: str) -> DataFrame:
        absent = [c for c in ("project", "kind", "page") if c not in rows.columns]
        rows = rows.withColumns({c: F.lit(None).cast("string") for c in absent})
        return rows.select("date", F.lit(name).alias("level"), "project", "kind", "page", *figures)

    result = level(total(kinds), "all")
    for rows, name in ((total(kinds, "project"), "site"), (kinds, "kind"), (titles, "title"), (rest.where("pages > 0"), "rest")):
        result = result.union(level(rows, name))
    return result
