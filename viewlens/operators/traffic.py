"""Page-view traffic operators: site and title filters, totals, rankings and series.

All take and return DataFrames of facts (see :mod:`viewlens.operators.facts`). Every
aggregate is a sum with a partial (map-side) step, so hot titles and the crawl hour are
absorbed before the shuffle; rankings end in a top-k, never a global sort.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.parsing import file_date, file_hour
from viewlens.functions.rules import FRENCH_PROJECTS, HOME_TITLES, NAMESPACE_PREFIXES


def keep_projects(facts: DataFrame, projects: Iterable[str] = FRENCH_PROJECTS) -> DataFrame:
    """Exact allow-list of site codes (``fr`` is not ``fr.m``)."""
    return facts.where(F.col("project").isin(*projects))


def exclude_titles(facts: DataFrame, titles: Iterable[str] = HOME_TITLES) -> DataFrame:
    """Drop home pages and the placeholder by exact title."""
    return facts.where(~F.col("page").isin(*titles))


def literal_prefixes_regex(prefixes: Iterable[str]) -> str:
    """Anchored regex matching any of the literal prefixes (each quoted with ``\\Q...\\E``)."""
    quoted = []
    for p in prefixes:
        if "\\E" in p:
            raise ValueError(f"prefix cannot contain \\E: {p!r}")
        quoted.append(f"\\Q{p}\\E")
    return "^(?:" + "|".join(quoted) + ")"


def namespace_condition(prefixes: Iterable[str] = NAMESPACE_PREFIXES):
    """True when the page starts with any of the literal, case-sensitive prefixes.

    One anchored regex instead of a chain of ``startswith``: a filter re-evaluates the
    parsed page for every predicate, so a single test keeps the parse to one pass.
    """
    prefixes = list(prefixes)
    if not prefixes:
        return F.lit(False)
    return F.coalesce(F.col("page").rlike(literal_prefixes_regex(prefixes)), F.lit(False))


def exclude_namespaces(facts: DataFrame, prefixes: Iterable[str] = NAMESPACE_PREFIXES) -> DataFrame:
    """Drop titles starting with any prefix. ``Talk:x`` and ``spécial:x`` stay."""
    return facts.where(~namespace_condition(prefixes))


def articles(
    facts: DataFrame,
    projects: Iterable[str] = FRENCH_PROJECTS,
    titles: Iterable[str] = HOME_TITLES,
    prefixes: Iterable[str] = NAMESPACE_PREFIXES,
) -> DataFrame:
    """The facts the ranking counts: allowed sites, no home page, no namespace."""
    return exclude_namespaces(exclude_titles(keep_projects(facts, projects), titles), prefixes)


def match_title(facts: DataFrame, title: str) -> DataFrame:
    """Exact title, byte for byte: case, accents, underscores and spaces all count."""
    return facts.where(F.col("page") == F.lit(title))


def views_by_page(facts: DataFrame) -> DataFrame:
    """Total views per title over all hours (desktop and mobile merged)."""
    return facts.groupBy("page").agg(F.sum("views").alias("views"))


def top_k(totals: DataFrame, k: int, value: str = "views", key: str = "page") -> DataFrame:
    """The ``k`` largest totals, ties by key ascending (planned as a bounded top-k)."""
    return totals.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)


def top_pages(facts: DataFrame, k: int = 100, **rules) -> DataFrame:
    """``(page, views)``: the ``k`` most viewed articles."""
    return top_k(views_by_page(articles(facts, **rules)), k)


def daily_series(facts: DataFrame, title: str, projects=FRENCH_PROJECTS) -> DataFrame:
    """``(date, views)`` of one exact title; absent days stay absent; null date first."""
    return (
        match_title(keep_projects(facts, projects), title)
        .groupBy("date")
        .agg(F.sum("views").alias("views"))
        .orderBy(F.col("date").asc_nulls_first())
    )


def hourly_profile(facts: DataFrame, projects=FRENCH_PROJECTS) -> DataFrame:
    """``(hour, views)``: total (not mean) per hour label over all dates; null hour first.

    The hour is a function of the file name, so views are summed per file first and the
    hour is read from each file's name afterwards, not from every line.
    """
    per_file = keep_projects(facts, projects).groupBy("file_name").agg(F.sum("views").alias("views"))
    return (
        per_file.groupBy(file_hour(F.col("file_name")).alias("hour"))
        .agg(F.sum("views").alias("views"))
        .orderBy(F.col("hour").asc_nulls_first())
    )


def daily_series_for_titles(facts: DataFrame, titles: DataFrame, projects=FRENCH_PROJECTS) -> DataFrame:
    """``(title, date, views)`` for every title of a list in one pass.

    The list is reduced to its distinct titles and semi-joined to the facts; the planner
    broadcasts it when its statistics show it is small and shuffles otherwise.
    """
    wanted = titles.select(F.col("titre").alias("page")).distinct()
    return (
        keep_projects(facts, projects)
        .join(wanted, "page", "left_semi")
        .groupBy("page", "date")
        .agg(F.sum("views").alias("views"))
        .select(F.col("page").alias("title"), "date", "views")
    )


def top_pages_per_day(facts: DataFrame, k: int = 10, **rules) -> DataFrame:
    """``(date, rank, page, views)``: daily top-k of the ranked articles, null dates left out.

    ``row_number <= k`` lets the planner keep only k rows per date inside each partition
    before the exchange by date, so a date's whole page list never meets in one task.
    """
    daily = (
        articles(facts, **rules)
        .where(F.col("date").isNotNull())
        .groupBy("date", "page")
        .agg(F.sum("views").alias("views"))
    )
    w = Window.partitionBy("date").orderBy(F.col("views").desc(), F.col("page").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("date", F.col("rank").cast("int").alias("rank"), "page", "views")
    )


def views_by_project(facts: DataFrame) -> DataFrame:
    """``(project, date, facts, views)`` over every site code, nulls as their own values.

    Summed per site and file first; the date is then read from each file's name.
    """
    per_file = facts.groupBy("project", "file_name").agg(
        F.count(F.lit(1)).alias("facts"), F.sum("views").alias("views")
    )
    return per_file.groupBy("project", file_date(F.col("file_name")).alias("date")).agg(
        F.sum("facts").alias("facts"), F.sum("views").alias("views")
    )


def mobile_share_by_page(facts: DataFrame, desktop: str = "fr", mobile: str = "fr.m") -> DataFrame:
    """``(page, desktop, mobile, total, mobile_share)``; share null when the total is 0."""
    sums = keep_projects(facts, (desktop, mobile)).groupBy("page").agg(
        F.coalesce(F.sum(F.when(F.col("project") == desktop, F.col("views"))), F.lit(0))
        .cast("long")
        .alias("desktop"),
        F.coalesce(F.sum(F.when(F.col("project") == mobile, F.col("views"))), F.lit(0))
        .cast("long")
        .alias("mobile"),
    )
    total = F.col("desktop") + F.col("mobile")
    return sums.select(
        "page",
        "desktop",
        "mobile",
        total.alias("total"),
        F.when(total != 0, F.col("mobile").cast("double") / total.cast("double")).alias(
            "mobile_share"
        ),
    )


def hourly_totals(facts: DataFrame, projects=FRENCH_PROJECTS) -> DataFrame:
    """``(date, hour, views, pages)``: hour-by-hour series with distinct pages per hour."""
    return keep_projects(facts, projects).groupBy("date", "hour").agg(
        F.sum("views").alias("views"), F.count_distinct("page").alias("pages")
    )


def repeated_lines(facts: DataFrame) -> DataFrame:
    """Project and title pairs reported on several lines of one file (their counts add up).

    Needs the raw ``value`` next to the parsed fields.
    """
    return (
        facts.groupBy("month_dir", "file_name", "project", "page")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("value").alias("distinct_values"),
            F.sum("views").alias("views"),
        )
        .where(F.col("lines") > 1)
    )


def variant_key(page):
    """Underscores become spaces, then Unicode lower-casing; nothing else changes."""
    return F.lower(F.translate(page, "_", " "))


def title_variants(facts: DataFrame, projects=FRENCH_PROJECTS) -> DataFrame:
    """Titles that differ only by case or underscore/space, which the jobs keep apart.

    Totals per page first, checkpointed once, then a count of pages per key over that (much
    smaller) table joined back on the key; the lines are parsed a single time.
    """
    per_page = (
        keep_projects(facts, projects)
        .groupBy("page")
        .agg(F.sum("views").alias("views"))
        .withColumn("variant_key", variant_key(F.col("page")))
        .checkpoint(eager=True)
    )
    counts = per_page.groupBy("variant_key").agg(F.count(F.lit(1)).alias("variants")).where(
        F.col("variants") >= 2
    )
    return per_page.join(counts, "variant_key").select("variant_key", "page", "views", "variants")


def trending_pages(facts: DataFrame, **rules) -> DataFrame:
    """``(page, date, views, previous, change)`` day over day, for ranked articles.

    Each daily total is emitted for its own day and for the next one, then summed; days
    after the last date of the input are dropped. No window, so a hot page is just a key.
    The daily totals are checkpointed once: the last date is read from them, which keeps
    the raw lines from being scanned and parsed a second time for that scalar.
    """
    daily = (
        articles(facts, **rules)
        .where(F.col("date").isNotNull())
        .groupBy("page", "date")
        .agg(F.sum("views").alias("views"))
        .checkpoint(eager=True)
    )
    last_day = daily.select(F.max("date")).scalar()
    shifted = daily.select(
        "page",
        F.explode(
            F.array(
                F.struct(F.col("date").alias("d"), F.col("views").alias("cur"), F.lit(0).cast("long").alias("prev")),
                F.struct(F.date_add("date", 1).alias("d"), F.lit(0).cast("long").alias("cur"), F.col("views").alias("prev")),
            )
        ).alias("s"),
    )
    return (
        shifted.where(F.col("s.d") <= last_day)
        .groupBy("page", F.col("s.d").alias("date"))
        .agg(F.sum("s.cur").alias("views"), F.sum("s.prev").alias("previous"))
        .withColumn("change", F.col("views") - F.col("previous"))
    )


def peak_hour_by_page(facts: DataFrame, projects=FRENCH_PROJECTS) -> DataFrame:
    """``(page, peak_hour, peak_views, total)``: the busiest hour of day, ties to the earliest."""
    per_hour = (
        keep_projects(facts, projects)
        .where(F.col("hour").isNotNull())
        .groupBy("page", "hour")
        .agg(F.sum("views").alias("views"))
    )
    # One ordered key per (page, hour): views * 100 + (99 - hour). Hours lie in 0..23, so the
    # greatest key has the most views and, among equal views, the earliest hour; a decimal
    # maximum keeps the aggregate hash-based, where a maximum of a struct would sort.
    key = F.col("views").cast("decimal(38,0)") * F.lit(100) + (F.lit(99) - F.col("hour"))
    best = F.max(key.cast("decimal(38,0)")).alias("best")
    tail = F.pmod(F.col("best"), F.lit(100))
    return per_hour.groupBy("page").agg(best, F.sum("views").alias("total")).select(
        "page",
        (F.lit(99) - tail).cast("int").alias("peak_hour"),
        ((F.col("best") - tail) / F.lit(100)).cast("long").alias("peak_views"),
        "total",
    )


def excluded_views_by_rule(
    facts: DataFrame,
    projects=FRENCH_PROJECTS,
    titles: Iterable[str] = HOME_TITLES,
    prefixes: Iterable[str] = NAMESPACE_PREFIXES,
) -> DataFrame:
    """``(rule, kind, facts, views, pages)``: traffic each exclusion rule removes.

    A fact counts under every rule it meets; only matching facts are exploded.
    """
    rules = [F.when(F.col("page") == F.lit(t), F.struct(F.lit(t).alias("rule"), F.lit("title").alias("kind"))) for t in titles]
    rules += [
        F.when(F.col("page").startswith(p), F.struct(F.lit(p).alias("rule"), F.lit("prefix").alias("kind")))
        for p in prefixes
    ]
    hits = keep_projects(facts, projects).select(
        "page", "views", F.filter(F.array(*rules), lambda r: r.isNotNull()).alias("hits")
    )
    # An inner explode would make the planner repeat all rules, each with its own split, in a filter.
    return (
        hits.select("page", "views", F.explode_outer("hits").alias("r"))
        .where(F.col("r").isNotNull())
        .groupBy(F.col("r.rule").alias("rule"), F.col("r.kind").alias("kind"))
        .agg(
            F.count(F.lit(1)).alias("facts"),
            F.sum("views").alias("views"),
            F.count_distinct("page").alias("pages"),
        )
    )


def site_share_by_hour(facts: DataFrame, desktop: str = "fr", mobile: str = "fr.m") -> DataFrame:
    """``(hour, desktop, mobile, mobile_share)`` per hour label; share null when the total is 0.

    Summed per site and file first; the hour is read from each file's name afterwards.
    """
    per_file = keep_projects(facts, (desktop, mobile)).groupBy("project", "file_name").agg(
        F.sum("views").alias("views")
    )
    sums = per_file.groupBy(file_hour(F.col("file_name")).alias("hour")).agg(
        F.coalesce(F.sum(F.when(F.col("project") == desktop, F.col("views"))), F.lit(0)).cast("long").alias("desktop"),
        F.coalesce(F.sum(F.when(F.col("project") == mobile, F.col("views"))), F.lit(0)).cast("long").alias("mobile"),
    )
    total = F.col("desktop") + F.col("mobile")
    return sums.select(
        "hour",
        "desktop",
        "mobile",
        F.when(total != 0, F.col("mobile").cast("double") / total.cast("double")).alias("mobile_share"),
    )


def first_seen_titles(facts: DataFrame, projects=FRENCH_PROJECTS) -> DataFrame:
    """``(date, new_titles, new_title_views)``: titles whose first dated fact falls on each
    day, and their views on that day. Per page first (one row per page and day), then per day.
    """
    daily = (
        keep_projects(facts, projects)
        .where(F.col("date").isNotNull())
        .groupBy("page", "date")
        .agg(F.sum("views").alias("views"))
    )
    # A page has one row per date, so the views at its first date are exact with min_by,
    # which keeps both aggregates hash-based.
    first = daily.groupBy("page").agg(F.min("date").alias("date"), F.min_by("views", "date").alias("views"))
    return first.groupBy("date").agg(F.count(F.lit(1)).alias("new_titles"), F.sum("views").alias("new_title_views"))


def traffic_bursts(facts: DataFrame, k: int = 100, **rules) -> DataFrame:
    """``(page, date, hour, views, mean_views, surprise)``: the ``k`` articles with the most
    striking hour.

    ``surprise`` is how far the article's best hour lies above its hourly mean, in units of
    the mean's square root, as hourly counts scatter by about that much. The mean runs over
    all hours that have dumps, so an absent article counts 0. Equal hours go to the earliest,
    equal articles to the first title.
    """
    dated = articles(facts, **rules).where(F.col("date").isNotNull() & F.col("hour").isNotNull())
    hours = dated.select("date", "hour").distinct().agg(F.count(F.lit(1)).alias("hours")).scalar()
    per_hour = dated.groupBy("page", "date", "hour").agg(F.sum("views").alias("views"))
    # One ordered key per hour, as in peak_hour_by_page: views first, then the earlier hour.
    places = 10**9
    since = F.unix_date("date").cast("long") * 24 + F.col("hour")
    key = F.col("views").cast("decimal(28,0)") * F.lit(places) + (F.lit(places // 2) - since)
    best = F.max(key.cast("decimal(38,0)")).alias("best")
    tail = F.pmod(F.col("best"), F.lit(places)).cast("long")
    peaks = per_hour.groupBy("page").agg(best, F.sum("views").alias("total")).select(
        "page",
        (F.lit(places // 2) - tail).alias("since"),
        ((F.col("best") - tail) / F.lit(places)).cast("long").alias("views"),
        (F.col("total") / hours).alias("mean_views"),
    )
    scored = peaks.where(F.col("mean_views") > 0).select(
        "page",
        F.date_from_unix_date(F.floor(F.col("since") / 24).cast("int")).alias("date"),
        F.pmod("since", F.lit(24)).cast("int").alias("hour"),
        "views",
        "mean_views",
        ((F.col("views") - F.col("mean_views")) / F.sqrt("mean_views")).alias("surprise"),
    )
    return top_k(scored, k, "surprise")


def _places(totals: DataFrame, views: str, pages: DataFrame, out: str) -> DataFrame:
    """``(page, <out>, <views>)``: the place of each of a few ``pages`` among all ``totals``.

    All totals are counted by the chosen pages they lie between, so nothing is sorted as a
    whole; only one row for each chosen page enters the window.
    """
    order = F.struct((-F.col(views)).alias("below"), F.col("page").alias("page"))
    ranked = totals.where(F.col(views).isNotNull())
    marks = ranked.join(F.broadcast(pages), "page", "left_semi").agg(F.sort_array(F.collect_list(order)).alias("marks"))
    before = F.size(F.filter("marks", lambda m: m < order))
    counts = ranked.withColumn("marks", marks.scalar()).groupBy(before.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    # The place of mark ``at`` counts the pages that have up to ``at`` marks before them, itself included.
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    ahead = counts.select("at", F.sum("n").over(so_far).alias(out))
    each = marks.select(F.posexplode("marks").alias("at", "mark"))
    return each.join(ahead, "at").select(F.col("mark.page").alias("page"), out, (-F.col("mark.below")).alias(views))


def ranking_revision(totals: DataFrame, k: int = 100) -> DataFrame:
    """How late dumps changed a published ranking: ``(page, published_rank, published_views,
    current_rank, current_views)`` of every page among the first ``k`` then or now.

    ``totals`` has one row per page with ``published_views`` (null if it had no fact by then)
    and ``current_views``. It is read several times, so pass a stored table. Ranks are places
    among all pages, ties in the order of the titles.
    """
    then = top_k(totals.where(F.col("published_views").isNotNull()), k, "published_views")
    now = top_k(totals, k, "current_views")
    pages = then.select("page").union(now.select("page")).distinct()
    published = _places(totals, "published_views", pages, "published_rank")
    return _places(totals, "current_views", pages, "current_rank").join(published, "page", "left").select(
        "page", "published_rank", "published_views", "current_rank", "current_views"
    )
