"""Hourly series of single articles: forecasts, lasting level shifts and weekly rhythms.

Articles are many and their series short, so a task takes some thousand articles at a time as
a matrix with one row per article and one column per hour.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.timegrid import micros_to_ts
from viewlens.operators.traffic import articles
from viewlens.sources.storage import kept

#: Cells of the largest matrix, unless one article alone has more.
CELLS = 4_000_000


def page_hours(facts: DataFrame, **rules) -> DataFrame:
    """Views of the ranked articles per hour: ``(page, at, views)``, ``at`` in hours since 1970."""
    # Only a dated file has an hour.
    dated = articles(facts, **rules).where(F.col("hour") < 24)
    at = F.unix_date("date").cast("long") * 24 + F.col("hour")
    return dated.groupBy("page", at.alias("at")).agg(F.sum("views").alias("views"))


def by_pages(rows: DataFrame, n_pages: int, n_hours: int):
    """Group ``rows`` by page, many pages at a time, such that a matrix of them fits in memory."""
    groups = -(-n_pages * n_hours // CELLS) or 1
    return rows.groupBy(F.pmod(F.xxhash64("page"), F.lit(groups)))


def matrix(frame: pd.DataFrame, hours: np.ndarray, pages: pd.Index) -> np.ndarray:
    """Views by page and hour, 0 where there are none."""
    table = np.zeros((len(pages), len(hours)))
    table[pages.get_indexer(frame["page"]), np.searchsorted(hours, frame["at"])] = frame["views"]
    return table


# --- forecast ---------------------------------------------------------------------------

STATE = "page string, level double, offsets array<double>, errors array<double>"


def smooth(state: DataFrame, views: DataFrame, hours: list[int], level_rate: float = 0.1, offset_rate: float = 0.3) -> DataFrame:
    """Carry each page's state on through ``hours``: ``(page, level, offsets, errors)``.

    A page has a level and an offset for every hour of day, all 0 at first. Every hour corrects both by a part of
    the error, that is the views less level and offset. ``errors`` keeps the absolute errors of the last
    24 hours. Pages without views in an hour have 0; pages without a state are new.
    """
    at = np.array(sorted(hours))

    def carry(before: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        pages = pd.Index(before["page"]).union(pd.Index(new["page"].unique()), sort=False)
        level, offsets = np.zeros(len(pages)), np.zeros((len(pages), 24))
        known = len(before["errors"].iloc[0]) if len(before) else 0
        errors = np.zeros((len(pages), known))
        if len(before):
            old = pages.get_indexer(before["page"])
            level[old], offsets[old], errors[old] = before["level"], np.stack(before["offsets"]), np.stack(before["errors"])
        seen = [errors]
        for hour, v in zip(at, matrix(new, at, pages).T):
            error = v - level - offsets[:, hour % 24]
            level = level + level_rate * error
            offsets[:, hour % 24] += offset_rate * error
            seen.append(np.abs(error)[:, None])
        errors = np.concatenate(seen[-25:], axis=1)[:, -24:]
        return pd.DataFrame({"page": pages, "level": level, "offsets": list(offsets), "errors": list(errors)})

    n_pages = state.count() + views.select("page").distinct().count()
    left, right = (by_pages(rows, n_pages, len(at) + 48) for rows in (state, views))
    return left.cogroup(right).applyInPandas(carry, STATE)


def forecast(state: DataFrame, hours_seen: int) -> DataFrame:
    """``(page, forecast, typical_error)``: views of the coming 24 hours and the mean error of the last 24.

    A page that is younger than the table had no error before its first hour.
    """
    total = F.aggregate("offsets", F.lit(0.0), lambda a, b: a + b)
    missed = F.aggregate("errors", F.lit(0.0), lambda a, b: a + b)
    return state.select("page", (24 * F.col("level") + total).alias("forecast"), (missed / min(24, hours_seen)).alias("typical_error"))


# --- level shifts -----------------------------------------------------------------------


def split_levels(x: np.ndarray, shortest: int = 24, strictness: float = 3.0) -> list[list[int]]:
    """Starts of the stretches into which each row of ``x`` falls at the least cost.

    The cost is the squared distance of all values to the mean of their stretch, plus a price per
    stretch: ``strictness`` times the noise times the logarithm of the length. Noise is half the
    mean squared step between neighbours. All best divisions of the first values are kept, so the
    result is exact. At equal cost there are fewer stretches.
    """
    rows, n = x.shape
    if n < 2 * shortest:
        return [[0]] * rows
    x = x - x.mean(1, keepdims=True)
    scale = np.maximum(np.abs(x).max(1, keepdims=True), 1e-300)
    x = x / scale
    price = strictness * np.log(n) * (np.diff(x) ** 2).mean(1) / 2 * (1 + 1e-9)
    sums = np.concatenate([np.zeros((1, rows)), np.cumsum(x.T, 0)])
    # Least cost of the values before each end, less their squares, which every division has in common.
    cost = np.full((n + 1, rows), np.inf)
    cost[0] = 0

    def by_last_start(end: int, some=slice(None)) -> np.ndarray:
        """Cost before ``end`` without the last price, for every start of the last stretch but 0."""
        starts = slice(shortest, max(end - shortest + 1, shortest))
        gap = sums[end, some] - sums[starts, some]
        gap *= gap
        gap *= (1 / np.arange(end - shortest, shortest - 1, -1)).reshape(-1, *[1] * (gap.ndim - 1))
        return np.subtract(cost[starts, some], gap, out=gap)

    for end in range(shortest, n + 1):
        whole = -(sums[end] ** 2) / end
        cost[end] = by_last_start(end).min(0, initial=np.inf)
        divided = cost[end] < whole
        cost[end] = np.minimum(cost[end], whole) + price
    found = [[0] for _ in range(rows)]
    for row in np.flatnonzero(divided):
        starts, end = [], n
        while end:
            costs = by_last_start(end, row)
            end = shortest + int(costs.argmin()) if len(costs) and costs.min() < -(sums[end, row] ** 2) / end else 0
            starts.append(end)
        found[row] = starts[::-1]
    return found


def title_level_shifts(facts: DataFrame, shortest: int = 24, **rules) -> DataFrame:
    """``(page, start_at, end_at, level)``: stretches of articles whose share of traffic moved to a lasting new level.

    A share is an article's part of all views of its hour. Hours without views do not count, and a stretch
    has ``shortest`` of the others at least. Articles that keep one level have no rows.
    """
    views = kept(page_hours(facts, **rules), "page_hours")
    totals = views.groupBy("at").agg(F.sum("views").alias("total")).where("total > 0").orderBy("at").collect()
    hours, sums = np.array([r.at for r in totals], np.int64), np.array([r.total for r in totals], float)
    schema = "page string, start_us bigint, end_us bigint, level double"

    def shifts(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame[np.isin(frame["at"], hours)]
        pages = pd.Index(frame["page"].unique())
        shares = matrix(frame, hours, pages) / sums
        moving = np.flatnonzero(np.ptp(shares, axis=1) > 0)
        found = []
        for first in range(0, len(moving), 1000):
            some = moving[first : first + 1000]
            for row, starts in zip(some, split_levels(shares[some], shortest)):
                if len(starts) > 1:
                    for start, end in zip(starts, [*starts[1:], len(hours)]):
                        found.append((pages[row], hours[start] * 3_600_000_000, hours[end - 1] * 3_600_000_000, shares[row, start:end].mean()))
        return pd.DataFrame(found, columns=["page", "start_us", "end_us", "level"])

    n_pages = views.select("page").distinct().count()
    found = by_pages(views, n_pages, len(hours)).applyInPandas(shifts, schema)
    return found.select("page", micros_to_ts(F.col("start_us")).alias("start_at"), micros_to_ts(F.col("end_us")).alias("end_at"), "level")


# --- weekly rhythms ---------------------------------------------------------------------

WEEK = 168


def weekly_profiles(views: DataFrame, least_hours: int = 24) -> DataFrame:
    """``(page, profile)``: views in the 168 hours of the week, Monday 00h first, scaled to length 1.

    Sums below 0 count as 0. Pages with fewer than ``least_hours`` hours above 0 have no profile.
    """
    # Day 0 of the count of hours was a Thursday.
    weekly = views.groupBy("page", F.pmod(F.col("at") + 72, F.lit(WEEK)).cast("int").alias("hour")).agg(F.sum("views").alias("v")).where("v > 0")
    held = weekly.groupBy("page").agg(F.map_from_entries(F.collect_list(F.struct("hour", F.col("v").cast("double").alias("v")))).alias("v"))
    held = held.where(F.size("v") >= least_hours)
    length = F.sqrt(F.aggregate(F.map_values("v"), F.lit(0.0), lambda s, v: s + v * v))
    profile = F.transform(F.sequence(F.lit(0), F.lit(WEEK - 1)), lambda h: F.coalesce(F.try_element_at("v", h), F.lit(0.0)) / F.col("length"))
    return held.withColumn("length", length).select("page", profile.alias("profile"))


@dataclass
class Rhythms:
    """The centres that decide a page's group, and those of the groups they make."""

    deciding: np.ndarray
    resulting: np.ndarray


def scaled(sums: np.ndarray) -> np.ndarray:
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)


def first_centres(profiles: np.ndarray, groups: int) -> np.ndarray:
    """Profiles that are far from each other: each next one is the least similar to those chosen."""
    chosen = [0]
    for _ in range(groups - 1):
        chosen.append(int((profiles @ profiles[chosen].T).max(1).argmin()))
    centres = profiles[chosen]
    for _ in range(30):
        group = (profiles @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, group, profiles)
        centres = np.where(sums.any(1, keepdims=True), scaled(sums), centres)
    return centres


def find_rhythms(profiles: DataFrame, groups: int = 8, sample: int = 5000, most_misplaced: float = 0.005, rounds: int = 100) -> Rhythms:
    """Divide the profiles into groups around common centres (spherical k-means).

    The first centres come from a sample of ``sample`` profiles, drawn by their hash. Every round reads all profiles
    and adds them up by group, until at most the share ``most_misplaced`` of the pages is clearly more
    similar to another group's centre. An empty group takes the page that fits its own group least.
    """
    n = profiles.count()
    drawn = profiles.where(F.pmod(F.xxhash64("page"), F.lit(1_000_000)) < 1_000_000 * sample / max(n, 1)).select("profile").limit(2 * sample)
    some = np.array([r.profile for r in drawn.collect()])
    if len(some) < groups:
        some = np.array([r.profile for r in profiles.select("profile").limit(sample).collect()])
    deciding = first_centres(some, groups)
    resulting = deciding
    for _ in range(rounds):

        def add_up(frames, deciding=deciding, resulting=resulting):
            for frame in frames:
                x = np.stack(frame["profile"])
                now, then = x @ resulting.T, (x @ deciding.T).argmax(1)
                row, group = np.arange(len(x)), now.argmax(1)
                misplaced = now.max(1) - now[row, then] > 0.001
                worst = int(now.max(1).argmin())
                for g in range(groups):
                    held = group == g
                    yield pd.DataFrame({
                        "g": [g], "n": [int(held.sum())], "misplaced": [int(misplaced[held].sum())], "total": [x[held].sum(0)],
                        "fit": [float(now[worst].max())], "worst": [x[worst]],
                    })

        schema = "g int, n bigint, misplaced bigint, total array<double>, fit double, worst array<double>"
        parts = profiles.select("profile").mapInPandas(add_up, schema)
        each = F.posexplode("total").alias("hour", "v")
        sums = parts.select("g", each).groupBy("g", "hour").agg(F.sum("v").alias("v")).collect()
        counts = {r.g: r for r in parts.groupBy("g").agg(F.sum("n").alias("n"), F.sum("misplaced").alias("misplaced")).collect()}
        totals = np.zeros((groups, WEEK))
        for r in sums:
            totals[r.g, r.hour] = r.v
        empty = [g for g in range(groups) if not counts[g].n]
        if not empty and resulting is not deciding and sum(r.misplaced for r in counts.values()) <= most_misplaced * n:
            break
        deciding, resulting = resulting, scaled(totals)
        if empty:
            worst = parts.orderBy("fit").select("worst").limit(len(empty)).collect()
            resulting[empty] = [r.worst for r in worst] + [resulting[0]] * (len(empty) - len(worst))
            deciding = resulting
    return Rhythms(deciding, resulting)
