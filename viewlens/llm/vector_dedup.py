"""Near-duplicate embeddings, found through an inverted multi-index.

Both halves of the vectors have a codebook of their own, and a pair of codewords is a cell of the
product grid. A vector lies in its nearest cell and visits further ones in the order of their
distance, so many that pairs just within the threshold meet with the wanted recall.

Groups of copies would meet in the square of their number. So vectors of a cell that are close enough
to each other to be linked in any case are first gathered into a ball, and balls meet instead
of their members: a ball's centre and reach mostly tell that all or none of two balls' members
are linked. Only where they do not, the members are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.common import sized, stored
from viewlens.llm.components import connected_components
from viewlens.llm.vectors import embeddings, is_usable, matrix

#: Vectors that the codebooks are fitted on, and vectors for each cell of the grid.
SAMPLE, PER_CELL = 20_000, 32
#: Vectors gathered in one go, and the balls and visitors of a cell that meet in one go.
GATHERED, HOMES, VISITORS = 2048, 4096, 32_768
#: Rounding errors of angles stay below this.
GUARD = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``size`` clusters (k-means from evenly drawn points)."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(1)
        held = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(held[:, None] > 0, sums / np.maximum(held, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, but for a summand that is the same in a row."""
    return (centres**2).sum(1) - 2 * points @ centres.T


@dataclass
class Grid:
    """The product of two codebooks, and how many cells a vector visits."""

    first: np.ndarray
    second: np.ndarray
    visits: int = 1

    def halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.first.shape[1]
        return distances(vectors[:, :cut], self.first), distances(vectors[:, cut:], self.second)

    def cells(self, vectors: np.ndarray, visits: int) -> np.ndarray:
        """The nearest cells of each vector in ascending distance.

        A cell of the i-th and the j-th nearest codeword is preceded by ``i * j - 1`` others at least, so
        only those with ``i * j <= visits`` can be among the first.
        """
        near, far = [], []
        for distance in self.halves(vectors):
            near.append(np.argsort(distance, axis=1, kind="stable")[:, :visits])
            far.append(np.take_along_axis(distance, near[-1], axis=1))
        i, j = np.indices((near[0].shape[1], near[1].shape[1])).reshape(2, -1)
        i, j = i[(i + 1) * (j + 1) <= visits], j[(i + 1) * (j + 1) <= visits]
        order = np.argsort(far[0][:, i] + far[1][:, j], axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(near[0][:, i] * len(self.second) + near[1][:, j], order, axis=1)


def rank_of_cell(grid: Grid, vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many cells each vector visits before that of its partner in ``others``."""
    first, second = grid.halves(vectors)
    home = grid.cells(others, 1)[:, 0]
    row = np.arange(len(vectors))
    limit = first[row, home // len(grid.second)] + second[row, home % len(grid.second)]
    return np.array([np.searchsorted(np.sort(b), top - a).sum() for a, b, top in zip(first, second, limit)])


def fit_grid(sample: np.ndarray, rows: int, threshold: float, recall: float) -> Grid:
    """Codebooks for ``rows`` vectors, and the visits that find the wanted share of linked pairs.

    Recall is taken at its hardest, on partners of the sampled vectors that lie in a random direction
    at exactly the threshold. Either of the two may visit the other's cell.
    """
    size = int(min(max(1, (rows / PER_CELL) ** 0.5), max(1, len(sample) // 8)))
    cut = sample.shape[1] // 2
    grid = Grid(codebook(sample[:, :cut], size), codebook(sample[:, cut:], size))
    some = sample[:2000]
    away = np.random.default_rng(0).standard_normal(some.shape)
    away = away - (away * some).sum(1, keepdims=True) * some
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-300)
    partners = threshold * some + (1 - threshold**2) ** 0.5 * away
    before = np.minimum(rank_of_cell(grid, some, partners), rank_of_cell(grid, partners, some))
    grid.visits = int(np.quantile(before, recall)) + 1
    return grid


def gather(ids: np.ndarray, vectors: np.ndarray, threshold: float) -> np.ndarray:
    """The least id of each vector's ball.

    Balls are the vectors within half the linking angle of one of them, so that all are linked.
    """
    directions = unit(vectors)
    near = directions @ directions.T >= ((1 + threshold) / 2) ** 0.5 + GUARD
    ball, free = ids.copy(), np.ones(len(ids), bool)
    degree = near.sum(1)
    for i in np.argsort(-degree, kind="stable")[: np.count_nonzero(degree > 1)]:
        if free[i]:
            members = near[i] & free
            members[i] = True
            ball[members] = ids[members].min()
            free &= ~members
    return ball


def sure_and_open(cosine: np.ndarray, reach: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Whether all members of two balls are linked, and whether some may be; ``reach`` is the sum of both."""
    angle = np.arccos(threshold)
    single = reach == 0
    every = np.where(single, cosine >= threshold, cosine > np.cos(np.maximum(angle - reach - GUARD, 0)))
    every &= single | (reach + GUARD < angle)
    some = np.where(single, every, cosine >= np.cos(np.minimum(angle + reach + GUARD, np.pi)))
    return every, some


def link_near_duplicates(spark: SparkSession, vectors: DataFrame, threshold: float = 0.9, recall: float = 0.98) -> DataFrame:
    """Link vectors whose cosine reaches ``threshold``: ``vec_id, n_links, component_id``.

    ``n_links`` counts the vectors linked directly, ``component_id`` is the least id that can be reached.
    Links are never wrong; at least the share ``recall`` of them is found, and nearly all of
    those well above the threshold. There is one row per id. Null ids and vectors that are null,
    zero, not finite or of another length than most have no links. Rows that repeat an id count
    once, with the least vector.
    """
    kind = vectors.schema["embedding"].dataType.simpleString()
    usable = is_usable(vectors) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.groupBy("vec_id").agg(F.min(F.when(usable, F.col("embedding"))).alias("embedding"))
    rows = stored(spark, rows, "vectors")
    known = rows.filter("embedding is not null")
    n = known.count()
    if n < 2:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / n
    sample = matrix(known.filter(drawn).select("embedding").toArrow()["embedding"])
    if len(sample) < 2:
        sample = matrix(known.limit(SAMPLE).select("embedding").toArrow()["embedding"])
    grid = spark.sparkContext.broadcast(fit_grid(unit(sample), n, threshold, recall))

    def locate(batches):
        for batch in batches:
            cells = grid.value.cells(unit(matrix(batch.column("embedding"))), 1)[:, 0]
            yield batch.append_column("cell", pa.array(cells.astype(np.int64)))

    located = known.mapInArrow(locate, f"vec_id bigint, embedding {kind}, cell bigint")
    located = stored(spark, located, "located-vectors")
    held = located.groupBy("cell").agg(F.ceil(F.count("*") / GATHERED).alias("parts"))
    located = located.join(sized(stored(spark, held, "cells")), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))

    def to_balls(table: pa.Table) -> pa.Table:
        ids, members = table["vec_id"].to_numpy(), matrix(table["embedding"])
        ball = gather(ids, members, threshold)
        names, number, sizes = np.unique(ball, return_inverse=True, return_counts=True)
        centres = np.zeros((len(names), members.shape[1]))
        np.add.at(centres, number, unit(members))
        centres = unit(centres).astype(members.dtype)
        single = sizes[number] == 1
        centres[number[single]] = members[single]
        cosine = (unit(centres)[number] * unit(members)).sum(1)
        reach = np.zeros(len(names))
        np.maximum.at(reach, number, np.where(single, 0, np.arccos(np.clip(cosine, -1, 1)) + GUARD))
        lists = [centres[k] if i == b else None for i, b, k in zip(ids, ball, number)]
        return pa.table({
            "vec_id": table["vec_id"], "embedding": table["embedding"], "ball": ball, "size": sizes[number], "reach": reach[number],
            "centre": pa.array(lists, table["embedding"].type),
        })

    members = located.select("vec_id", "embedding", "cell", "part").groupBy("cell", "part").applyInArrow(
        to_balls, f"vec_id bigint, embedding {kind}, ball bigint, size bigint, reach double, centre {kind}"
    )
    members = stored(spark, members, "balls")
    balls = members.filter("vec_id = ball").select("ball", "reach", "centre")

    def visit(batches):
        for batch in batches:
            cells = grid.value.cells(unit(matrix(batch.column("centre"))), grid.value.visits)
            yield batch.append_column("cells", pa.array(list(cells.astype(np.int64)), pa.list_(pa.int64())))

    visits = balls.mapInArrow(visit, f"ball bigint, reach double, centre {kind}, cells array<bigint>")
    visits = visits.select("ball", "reach", "centre", F.posexplode("cells").alias("rank", "cell"))
    # A cell with very many balls is split, and so are its visitors; each part meets each.
    counts = balls.mapInArrow(visit, f"ball bigint, reach double, centre {kind}, cells array<bigint>")
    counts = counts.select(F.posexplode("cells").alias("rank", "cell")).groupBy("cell").agg(
        F.ceil(F.count_if(F.col("rank") == 0) / HOMES).alias("homes"), F.ceil(F.count("*") / VISITORS).alias("visitors")
    )
    counts = stored(spark, counts.filter("homes > 0"), "visits")
    split = visits.join(sized(counts), "cell")
    ball = F.xxhash64("ball")

    def each(parts: str):
        return F.sequence(F.lit(0).cast("long"), F.col(parts) - 1)

    homes = split.filter("rank = 0").withColumn("home", F.pmod(ball, "homes")).withColumn("visitor", F.explode(each("visitors")))
    guests = split.withColumn("visitor", F.pmod(ball, "visitors")).withColumn("home", F.explode(each("homes")))
    met = ["cell", "home", "visitor"]
    columns = [*met, "ball", "reach", "centre"]

    def meet(homes: pa.Table, guests: pa.Table) -> pa.Table:
        found = []
        if len(homes) and len(guests):
            here, there = unit(matrix(homes["centre"])), unit(matrix(guests["centre"]))
            names, reach = homes["ball"].to_numpy(), homes["reach"].to_numpy()
            others, reaches = guests["ball"].to_numpy(), guests["reach"].to_numpy()
            least = np.cos(min(np.arccos(threshold) + reach.max() + reaches.max() + GUARD, np.pi))
            for start in range(0, len(there), 1024):
                cosine = there[start : start + 1024] @ here.T
                i, j = np.nonzero(cosine >= least)
                every, some = sure_and_open(cosine[i, j], reaches[start + i] + reach[j], threshold)
                a, b = others[start + i], names[j]
                some &= a != b
                found.append((np.minimum(a, b)[some], np.maximum(a, b)[some], every[some]))
        a, b, every = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
        return pa.table({"a": a, "b": b, "every": every})

    pairs = homes.select(*columns).groupBy(*met).cogroup(guests.select(*columns).toDF(*columns).groupBy(*met))
    pairs = pairs.applyInArrow(meet, "a bigint, b bigint, every boolean").groupBy("a", "b").agg(F.bool_and("every").alias("every"))
    pairs = stored(spark, pairs, "linked-balls")

    def compare(table: pa.Table) -> pa.Table:
        """Links of each member of two balls that are partly linked."""
        ball, ids, directions = table["ball"].to_numpy(), table["vec_id"].to_numpy(), unit(matrix(table["embedding"]))
        first = ball == table["a"].to_numpy()
        linked = directions[first] @ directions[~first].T >= threshold
        links = np.concatenate([linked.sum(1), linked.sum(0)]).astype(np.int64)
        ids, n = np.concatenate([ids[first], ids[~first]]), len(links)
        return pa.table({"a": table["a"].slice(0, n), "b": table["b"].slice(0, n), "vec_id": ids, "links": links}).filter(pa.array(links > 0))

    partly = pairs.filter("not every").select("a", "b", F.explode(F.array("a", "b")).alias("ball"))
    partly = partly.join(members.select("ball", "vec_id", "embedding"), "ball").groupBy("a", "b")
    partly = stored(spark, partly.applyInArrow(compare, "a bigint, b bigint, vec_id bigint, links bigint"), "partly-linked-balls")

    sure = pairs.filter("every")
    sizes = members.filter("vec_id = ball").select("ball", "size")
    both = sure.select("a", "b").union(sure.select("b", "a")).toDF("ball", "other")
    both = both.join(sizes.toDF("other", "links"), "other").groupBy("ball").agg(F.sum("links").alias("ball_links"))
    single = partly.groupBy("vec_id").agg(F.sum("links").alias("own_links"))
    groups = connected_components(spark, sure.select("a", "b").union(partly.select("a", "b")).distinct())
    found = members.select("vec_id", "ball", "size").join(both, "ball", "left").join(groups.withColumnRenamed("node", "ball"), "ball", "left")
    found = found.join(single, "vec_id", "left")
    links = F.col("size") - 1 + F.coalesce("ball_links", F.lit(0)) + F.coalesce("own_links", F.lit(0))
    found = found.select("vec_id", links.alias("n_links"), F.coalesce("label", "ball").alias("component_id"))
    alone = rows.filter("embedding is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone)


def vectors_by_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector of the embeddings table; the least id of a group is kept."""
    found = link_near_duplicates(spark, embeddings(spark, tables_dir))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
