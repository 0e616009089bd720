"""From dump lines to typed page-view facts, and the report of what was dropped.

Input: a lines DataFrame ``(month_dir, file_name, landed_at, value)``, from the
``dump_lines`` table or from :mod:`viewlens.sources.dumps`.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlens.functions.parsing import (
    count_has_form,
    file_date,
    file_hour,
    parse_count,
    token,
    tokens,
)

FACT_COLUMNS = ("month_dir", "file_name", "project", "page", "views", "date", "hour")


def in_month(lines: DataFrame, month: str | None) -> DataFrame:
    """Lines of one month folder (pushed down to the Parquet scan); all when ``month`` is None."""
    return lines if month is None else lines.where(F.col("month_dir") == F.lit(month))


def line_prefix_filter(projects: Iterable[str], title: str | None = None) -> Column:
    """Cheap necessary condition on the raw line for ``project in projects`` (and
    ``page == title``): the line starts with ``"<project> "`` (``"<project> <title> "``).

    A fact always has a third token, so the project (and title) token is followed by a
    space; the exact test still runs after parsing. The test runs before the split and
    reaches the Parquet reader as ``StringStartsWith``.
    """
    starts = [
        F.col("value").startswith(f"{p} " if title is None else f"{p} {title} ") for p in projects
    ]
    cond = starts[0]
    for s in starts[1:]:
        cond = cond | s
    return cond


def with_file_time(df: DataFrame) -> DataFrame:
    """Add ``date`` and ``hour`` taken from ``file_name`` (the file's labels, never shifted)."""
    return df.withColumns({"date": file_date(F.col("file_name")), "hour": file_hour(F.col("file_name"))})


def input_rows(facts: DataFrame) -> int:
    """Number of well-formed facts (all projects), as recorded in a run's ``rows_in``."""
    return facts.count()


def parse_lines(lines: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Every line with its parsed fields; ``views`` is null when the count is unusable.

    ``keep`` names extra input columns to carry along (e.g. the raw ``value``).
    """
    parts = tokens(F.col("value"))
    return lines.select(
        *keep,
        "month_dir",
        "file_name",
        token(parts, 0).alias("project"),
        token(parts, 1).alias("page"),
        parse_count(token(parts, 2)).alias("views"),
        file_date(F.col("file_name")).alias("date"),
        file_hour(F.col("file_name")).alias("hour"),
    )


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Keep rows with a valid count; it is the only validity test."""
    return parsed.where(F.col("views").isNotNull())


def to_facts(lines: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Typed facts ``(month_dir, file_name, project, page, views, date, hour)``.

    Repeated lines stay repeated; no text is trimmed, folded or normalised.
    """
    return drop_malformed(parse_lines(lines, keep))


def reject_reason(value: Column) -> Column:
    """Why a line yields no fact: ``too_few_fields``, ``overflow`` or ``bad_count``; else null."""
    parts = tokens(value)
    count_tok = token(parts, 2)
    return (
        F.when(F.size(parts) < 3, F.lit("too_few_fields"))
        .when(parse_count(count_tok).isNotNull(), F.lit(None))
        .when(count_has_form(count_tok), F.lit("overflow"))
        .otherwise(F.lit("bad_count"))
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no fact, with the reason. Repeated bad lines stay repeated."""
    return (
        lines.select("month_dir", "file_name", "value", reject_reason(F.col("value")).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def file_parse_summary(lines: DataFrame) -> DataFrame:
    """Per landed file: lines read, facts kept, lines dropped and views of its facts.

    One pass and one shuffle keyed by file; the parse runs inside the partial aggregate.
    """
    parts = tokens(F.col("value"))
    views = parse_count(token(parts, 2))
    return (
        lines.groupBy("month_dir", "file_name")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count(views).alias("facts"),
            F.sum(views).alias("views"),
        )
        .select(
            "month_dir",
            "file_name",
            file_date(F.col("file_name")).alias("date"),
            file_hour(F.col("file_name")).alias("hour"),
            "landed_at",
            "lines",
            "facts",
            (F.col("lines") - F.col("facts")).alias("dropped"),
            "views",
        )
    )
