"""Quality scores from a regularised quadratic discriminant over text statistics.

Each class has its own mean and shrunken covariance of the transformed statistics. A score
is the difference of the two Gaussian log densities, whose Mahalanobis terms come from
Cholesky factors computed once. The statistics of all labelled documents are summed by
Spark; the driver only sees class totals of a fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.common import documents, held_out, stored, text_batches

#: Byte groups whose shares of a text are statistics: UTF-8 bytes above 127 belong to letters.
GROUPS = {
    "letters": [*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)],
    "capitals": [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"],
    "digits": [*b"0123456789"],
    "stops": [*b".,;:"],
    "marks": [*b"!?"],
    "symbols": [*b"#*$%&|<>=/\\^~_+{}[]@"],
}
GROUP_OF_BYTE = np.zeros((256, len(GROUPS)))
for _column, _bytes in enumerate(GROUPS.values()):
    GROUP_OF_BYTE[_bytes, _column] = 1.0

N_STATISTICS = len(GROUPS) + 6


def statistics(text: str) -> np.ndarray:
    """Transformed statistics of one whole text; an empty text has them all at their least."""
    raw = text.encode("utf-8", "replace")
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ GROUP_OF_BYTE / max(len(raw), 1)
    words = raw.split()
    n, distinct = len(words), len(set(words))
    pairs = len(set(zip(words, words[1:])))
    echoes = sum(map(eq, words, words[1:]))
    lines = [x for x in text.split("\n") if x]
    more = [
        np.log1p(n),
        np.log((len(raw) + 1) / (n + 1)),
        np.log((distinct + 1) / (n + 1)),
        np.log((pairs + 1) / max(n, 1)),
        np.log((echoes + 1) / (n + 20)),
        np.log((len(set(lines)) + 1) / (len(lines) + 1)),
    ]
    return np.concatenate([np.log(shares + 0.003), more])


@dataclass(frozen=True)
class Discriminant:
    """Class means, inverse Cholesky factors and log priors, for class 0 and class 1."""

    means: list[np.ndarray]
    whiteners: list[np.ndarray]
    constants: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        log_density = [
            c - 0.5 * np.square((x - m) @ w.T).sum(axis=1)
            for m, w, c in zip(self.means, self.whiteners, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -50, 50)))


def fit_discriminant(totals: dict[int, tuple[float, np.ndarray, np.ndarray]], own: float = 0.7, ridge: float = 0.05) -> Discriminant:
    """Fit from (count, sum, sum of outer products) of each class.

    A class covariance is ``own`` of itself and the rest of the pooled one, then ``ridge`` of
    its diagonal is added, so that it can always be inverted. A class without examples takes
    the pooled mean and a prior of one example.
    """
    d = N_STATISTICS
    none = (0.0, np.zeros(d), np.zeros((d, d)))
    classes = [totals.get(k, none) for k in (0, 1)]
    count = sum(c[0] for c in classes)
    centre = sum(c[1] for c in classes) / max(count, 1)
    means = [s / n if n else centre for n, s, _ in classes]
    scatter = [q - n * np.outer(m, m) for (n, _, q), m in zip(classes, means)]
    pooled = sum(scatter) / max(count, 1) + 1e-4 * np.eye(d)
    whiteners, constants = [], []
    for (n, _, _), s in zip(classes, scatter):
        covariance = own * s / n + (1 - own) * pooled if n else pooled
        factor = np.linalg.cholesky(covariance + ridge * np.diag(np.diag(covariance)) + 1e-4 * np.eye(d))
        whiteners.append(np.linalg.inv(factor))
        constants.append(float(np.log((n + 1) / (count + 2)) - np.log(np.diag(factor)).sum()))
    return Discriminant(means, whiteners, constants)


def class_totals(labelled: DataFrame, label: str) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Sums over all labelled rows, added up per class and cell before they reach the driver."""

    def add_up(frames):
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            x = np.column_stack([np.ones(len(frame)), np.array(frame["x"].tolist()).reshape(len(frame), N_STATISTICS)])
            for k in (0, 1):
                part = x[frame["label"].to_numpy() == k]
                sums[k] = sums.get(k, 0) + part.T @ part
        for k, total in sums.items():
            yield pd.DataFrame({"label": k, "cell": np.arange(total.size), "total": total.ravel()})

    rows = labelled.select("x", F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    cells = rows.mapInPandas(add_up, "label int, cell int, total double").groupBy("label", "cell").agg(F.sum("total").alias("total"))
    grams = {k: np.zeros((N_STATISTICS + 1) ** 2) for k in (0, 1)}
    for r in cells.collect():
        grams[r.label][r.cell] = r.total
    grams = {k: g.reshape(N_STATISTICS + 1, -1) for k, g in grams.items()}
    return {k: (g[0, 0], g[0, 1:], g[1:, 1:]) for k, g in grams.items()}


def score_quality(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, label: str = "quality", threshold: float = 0.3
) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``.

    Learns from all labelled documents outside the held-out fifth, and only from their text.
    Null texts count as empty and get a score too; null labels and null ids teach nothing;
    repeated rows count as often as they occur. Without any labels every score is 0.5.
    """

    def measure(frames):
        for frame, texts in text_batches(frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"], "x": [statistics(t) for t in texts]})

    measured = docs.select("doc_id", "text").mapInPandas(measure, "doc_id bigint, x array<double>")
    measured = stored(spark, measured, "text-statistics")
    known = labels.select("doc_id", label).filter(~held_out(F.col("doc_id")))
    model = fit_discriminant(class_totals(measured.join(known, "doc_id"), label))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array(x.tolist()).reshape(len(x), N_STATISTICS)))

    return measured.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("x").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def documents_by_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels table."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return score_quality(spark, documents(spark, tables_dir), labels)
