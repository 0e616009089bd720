"""Titles that the dumps do not know, and the pages that were probably meant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.rules import FRENCH_PROJECTS
from viewlens.operators.ledger import distinct_runs
from viewlens.operators.traffic import articles, keep_projects, views_by_page
from viewlens.sources.storage import kept

#: Titles that are compared with a page in one go.
BLOCK = 500


def near_titles(pages: DataFrame, wanted: DataFrame, most: int = 3) -> DataFrame:
    """All ``pages`` within ``most`` edits of a wanted title: ``(month_dir, titre, page, distance, views)``.

    An edit inserts, deletes or replaces one character (code point). ``pages`` is
    ``(month_dir, page, views)``, ``wanted`` is ``(month_dir, titre)``, both without repeats. The wanted
    titles travel in blocks, and a page looks only at those of its month and about its length.
    """
    wanted = kept(wanted, "wanted_titles")
    blocks = -(-wanted.count() // BLOCK)
    if not blocks:
        return pages.limit(0).select("month_dir", F.col("page").alias("titre"), "page", F.lit(0).alias("distance"), "views")
    block = F.pmod(F.xxhash64("month_dir", "titre"), F.lit(blocks)).alias("block")
    packed = wanted.groupBy(block).agg(F.collect_list(F.struct("month_dir", "titre", F.length("titre").alias("n"))).alias("titles"))
    each = pages.select("*", F.length("page").alias("m"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def near(title):
        close = (title["month_dir"] == F.col("month_dir")) & (F.abs(title["n"] - F.col("m")) <= most)
        return F.when(close, F.levenshtein(F.col("page"), title["titre"], most)).otherwise(-1) >= 0

    found = each.join(packed, "block").select("month_dir", "page", "views", F.explode(F.filter("titles", near)).alias("title"))
    distance = F.levenshtein("page", F.col("title.titre"))
    return found.select("month_dir", F.col("title.titre").alias("titre"), "page", distance.alias("distance"), "views")


def title_suggestions(facts: DataFrame, titles: DataFrame, projects=FRENCH_PROJECTS, most: int = 3) -> DataFrame:
    """``(titre, page, distance, views)``: pages close to the listed titles that are no page themselves.

    ``facts`` are those of one month. Titles are compared as they are, with case, accents and outer
    spaces. Titles without a close page have no row, repeated ones count once.
    """
    pages = kept(views_by_page(keep_projects(facts, projects)).withColumn("month_dir", F.lit("")), "page_views")
    unknown = titles.where(F.col("titre").isNotNull()).select(F.lit("").alias("month_dir"), "titre").distinct()
    unknown = unknown.join(pages.select(F.col("page").alias("titre")), "titre", "left_anti").select("month_dir", "titre")
    return near_titles(pages, unknown, most).select("titre", "page", "distance", "views")


def explain_empty_runs(ledger: DataFrame, facts: DataFrame, projects=FRENCH_PROJECTS) -> DataFrame:
    """Why recorded runs returned nothing: ``(run_id, parallelism, job, month, ts_utc, reason,
    rerun_has_rows, suggestion)``.

    Reasons are, in this order: ``wrong_month`` (nothing of the month had landed), ``unknown_title``,
    ``filters`` (the run's filters left nothing of what had landed) and ``unexplained``. Where a repeat
    on today's facts would be empty as well, the nearest French page of the month is suggested.

    ``facts`` keep their ``landed_at``. They are read once, into one row per month and page that says when
    each kind of fact first landed. Runs of other jobs are left out.
    """
    title = F.when(F.col("job").startswith("monument_"), F.substring("job", len("monument_") + 1, 2**31 - 1))
    runs = distinct_runs(ledger).where((F.col("rows_out") == 0) & (F.col("job").isin("top100", "circadian") | title.isNotNull()))
    runs = runs.select("run_id", "parallelism", "job", "month", "ts_utc", title.alias("title"))

    french = F.col("project").isin(*projects)
    pages = facts.groupBy("month_dir", "page").agg(
        F.min("landed_at").alias("any_from"),
        F.min(F.when(french, F.col("landed_at"))).alias("french_from"),
        F.sum(F.when(french, F.col("views"))).alias("views"),
    )
    pages = kept(pages, "landed_pages")
    ranked = articles(pages.withColumn("project", F.lit(projects[0])), projects).groupBy("month_dir").agg(F.min("french_from").alias("articles_from"))
    months = pages.groupBy("month_dir").agg(F.min("any_from").alias("month_from"), F.min("french_from").alias("month_french_from"))
    months = months.join(ranked, "month_dir", "left").withColumnRenamed("month_dir", "month")
    of_title = pages.select(F.col("month_dir").alias("month"), F.col("page").alias("title"), "any_from", "french_from")
    placed = runs.join(months, "month", "left").join(of_title, ["month", "title"], "left")

    result_from = F.when(F.col("title").isNotNull(), F.col("french_from")).when(F.col("job") == "top100", F.col("articles_from"))
    result_from = result_from.otherwise(F.col("month_french_from"))

    def unseen(first):
        return F.coalesce(first > F.col("ts_utc"), F.lit(True))

    reason = (
        F.when(unseen(F.col("month_from")), "wrong_month")
        .when(F.col("title").isNotNull() & unseen(F.col("any_from")), "unknown_title")
        .when(unseen(result_from), "filters")
        .otherwise("unexplained")
    )
    explained = kept(placed.select(*runs.columns, reason.alias("reason"), result_from.isNotNull().alias("rerun_has_rows")), "explained_runs")

    lost = explained.where(F.col("title").isNotNull() & ~F.col("rerun_has_rows"))
    lost = lost.select(F.col("month").alias("month_dir"), F.col("title").alias("titre")).distinct()
    near = near_titles(pages.where("french_from IS NOT NULL").select("month_dir", "page", "views"), lost)
    best = Window.partitionBy("month_dir", "titre").orderBy("distance", F.desc("views"), "page")
    nearest = near.withColumn("place", F.row_number().over(best)).where("place = 1")
    nearest = nearest.select(F.col("month_dir").alias("month"), F.col("titre").alias("title"), F.col("page").alias("suggestion"))
    return explained.join(nearest, ["month", "title"], "left").select(
        "run_id", "parallelism", "job", "month", "ts_utc", "reason", "rerun_has_rows", "suggestion"
    )
