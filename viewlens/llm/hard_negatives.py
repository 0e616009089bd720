"""Hard negatives for contrastive training, found by a vertical scan.

Vectors lie in blocks that are stored by dimension. An anchor reads the dimensions in the
order of its own descending magnitudes and adds up partial scores. What the dimensions not
read yet can still add is known from their minima and maxima, so rows that cannot come into
any wanted window leave the candidates early, and the few that remain get exact scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.common import stored
from viewlens.llm.vectors import embeddings, is_usable

#: Rows of the smallest and the largest block, and how many blocks a table has before they grow.
LEAST_ROWS, MOST_ROWS, FEW_BLOCKS = 4096, 65_536, 32
#: Anchors that visit a block together, and dimensions read between two prunings.
GROUP_ANCHORS, STRIDE = 1024, 8


class Block:
    """Some rows, ordered by id and stored by dimension, as whole numbers."""

    def __init__(self, ids: bytes, labels: bytes, values: bytes):
        self.ids, self.labels = np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64)
        self.columns = np.frombuffer(values, np.int64).reshape(-1, len(self.ids))
        self.low, self.high = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], most: int) -> list[np.ndarray]:
        """For each window the ``most`` best of the ``wanted`` rows whose score lies in it.

        Windows are closed. Returns row numbers with the highest score first, ties by id.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        least, greatest = anchor * self.low, anchor * self.high
        rest_low = np.append(np.cumsum(np.minimum(least, greatest)[order][::-1])[::-1], 0)
        rest_high = np.append(np.cumsum(np.maximum(least, greatest)[order][::-1])[::-1], 0)
        rows = np.flatnonzero(wanted)
        score = np.zeros(len(rows), np.int64)
        for done in range(0, len(order), STRIDE):
            for d in order[done : done + STRIDE]:
                score += anchor[d] * self.columns[d][rows]
            read = min(done + STRIDE, len(order))
            lowest, highest = score + rest_low[read], score + rest_high[read]
            open_to = np.zeros(len(rows), bool)
            for bottom, top in windows:
                reach = (highest >= bottom) & (lowest <= top)
                inside = lowest[(lowest >= bottom) & (highest <= top)]
                if len(inside) >= most:  # so many rows surely lie in the window and above this score
                    reach &= highest >= np.partition(inside, len(inside) - most)[len(inside) - most]
                open_to |= reach
            if not open_to.all():
                rows, score = rows[open_to], score[open_to]
        self.score = dict(zip(rows.tolist(), score.tolist()))
        found = []
        for bottom, top in windows:
            inside = np.flatnonzero((score >= bottom) & (score <= top))
            found.append(rows[inside[np.lexsort((self.ids[rows[inside]], -score[inside]))[:most]]])
        return found


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, values``: one row per id, with each component as ``floor(256 x)``."""
    usable = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_usable(vectors))
    values = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    one = F.min(F.struct(F.col("label").cast("long").alias("label"), values.alias("values"))).alias("row")
    return usable.groupBy("vec_id").agg(one).select("vec_id", "row.*")


def pack(rows: DataFrame, key: str) -> DataFrame:
    """One row per value of ``key``, with its vectors packed by dimension: ``key, ids, labels, columns``."""

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vec_id")
        values = np.stack(frame["values"].to_numpy()).astype(np.int64)
        return pd.DataFrame({
            key: frame[key].iloc[:1].to_numpy(),
            "ids": [frame["vec_id"].to_numpy(np.int64).tobytes()],
            "labels": [frame["label"].to_numpy(np.int64).tobytes()],
            "columns": [np.ascontiguousarray(values.T).tobytes()],
        })

    return rows.groupBy(key).applyInPandas(packed, f"{key} bigint, ids binary, labels binary, columns binary")


def mine_hard_negatives(
    spark: SparkSession, vectors: DataFrame, one_anchor_in: int = 100, positives: int = 5, negatives: int = 10,
    low: int = 30, high: int = 90,
) -> DataFrame:
    """For each anchor and positive the hardest negatives that are safe to use.

    Anchors are the rows whose id is divisible by ``one_anchor_in``. Scores are inner products of
    vectors rounded down to 256ths. An anchor's positives are its best other rows of the same
    label, the negatives the best rows of other labels that score between ``low`` and ``high``
    percent of the positive. Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; ties go to the smaller id.

    Rows without id or label take no part, nor do vectors that are null, not finite or of another
    length than most. Rows that repeat an id count once, with the least label and vector. Scores
    must fit 64 bits. Without rows of another label an anchor has no rows.

    Anchors are compared with all rows, a group of anchors with a block of rows at a time.
    """
    rows = stored(spark, whole_vectors(vectors), "whole-vectors")
    n = rows.count()
    n_blocks = -(-n // min(MOST_ROWS, max(LEAST_ROWS, n // FEW_BLOCKS))) or 1
    n_groups = -(-n // one_anchor_in // GROUP_ANCHORS) or 1
    blocks = pack(rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks))), "block")
    blocks = stored(spark, blocks, "vector-blocks")
    anchors = rows.filter(F.col("vec_id") % one_anchor_in == 0)
    anchors = anchors.withColumn("group", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(n_groups)))

    def visits(anchors: DataFrame, find, schema: str) -> DataFrame:
        """Rows that ``find`` yields for each anchor in each block."""

        def visit(anchors: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(anchors) and len(block):
                held = Block(*block.loc[0, ["ids", "labels", "columns"]])
                for anchor in anchors.to_dict("records"):
                    found.extend(find(held, anchor))
            return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

        def everywhere(name: str, n: int):
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)

        left = anchors.select("*", everywhere("block", n_blocks)).groupBy("block", "group")
        right = blocks.select("*", everywhere("group", n_groups)).groupBy("block", "group")
        return left.cogroup(right).applyInPandas(visit, schema)

    everything = (-(2**62), 2**62)

    def find_positives(block: Block, anchor: dict):
        others = (block.labels == anchor["label"]) & (block.ids != anchor["vec_id"])
        (best,) = block.scan(np.array(anchor["values"]), others, [everything], positives)
        for row in best:
            yield {"anchor_id": anchor["vec_id"], "positive_id": block.ids[row], "positive_score": block.score[row]}

    def find_negatives(block: Block, anchor: dict):
        windows = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in anchor["positives"]]
        found = block.scan(np.array(anchor["values"]), block.labels != anchor["label"], windows, negatives)
        for positive, best in zip(anchor["positives"], found):
            for row in best:
                yield {
                    "anchor_id": anchor["vec_id"], "positive_id": positive["positive_id"], "negative_id": block.ids[row],
                    "positive_score": positive["positive_score"], "negative_score": block.score[row],
                }

    def first(found: DataFrame, keys: list[str], score: str, row: str, most: int) -> DataFrame:
        best = Window.partitionBy(*keys).orderBy(F.desc(score), row)
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)

    near = visits(anchors, find_positives, "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = stored(spark, anchors.join(near, "vec_id"), "anchors-with-positives")
    pairs = "anchor_id bigint, positive_id bigint, negative_id bigint, positive_score bigint, negative_score bigint"
    hard = visits(known, find_negatives, pairs)
    hard = first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def negatives_for_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of the embeddings table; every seventh label is first moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(spark, embeddings(spark, tables_dir).withColumn("label", label))
