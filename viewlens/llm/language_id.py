"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams. The weights are learned with
follow-the-regularised-leader, whose L1 part keeps them sparse, and a temperature fitted on
documents that the weights have not seen turns the scores into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.common import class_sample, documents, held_out, text_batches

#: Buckets of the n-gram hash, and the n-gram lengths.
BUCKETS = 1 << 13
LENGTHS = (1, 2, 3)
#: Code points counted at a time, so that a very long text needs no more memory than others.
PART = 1 << 16
UNKNOWN = "und"


def ngram_counts(text: str) -> np.ndarray:
    """How often each n-gram bucket occurs in the lower-cased whole text."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS)
    for n in LENGTHS:
        if len(points) < n:
            break
        for start in range(0, len(points) - n + 1, PART):
            part = points[start : start + PART + n - 1]
            grams = np.full(len(part) - n + 1, n, np.uint32)
            for k in range(n):
                grams = grams * np.uint32(0x01000193) + part[k : k + len(grams)]
            grams = (grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            counts += np.bincount(grams, minlength=BUCKETS)
    return counts


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        """Unit-length TF-IDF rows, with term frequency 1 + log(count)."""
        x = np.log1p(counts, dtype=np.float32)
        x *= self.idf
        x /= np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)
        return x

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return self.calibrated(x @ self.weights)

    def calibrated(self, z: np.ndarray) -> np.ndarray:
        z = z / self.temperature
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(
    model: LanguageModel,
    vectors: Callable[[np.ndarray], np.ndarray],
    y: np.ndarray,
    chosen: np.ndarray,
    l1: float,
    l2: float,
    rate: float = 2.0,
    epochs: int = 4,
    step: int = 16,
) -> None:
    """Per-coordinate follow-the-regularised-leader with elastic-net penalties, over the
    ``chosen`` examples in small batches. ``vectors`` gives the rows of a batch."""
    gradient_sum = np.zeros_like(model.weights)
    squares = np.zeros_like(model.weights)
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for rows in np.array_split(order.permutation(chosen), max(len(chosen) // step, 1)):
            x = vectors(rows)
            error = model.probabilities(x)
            error[np.arange(len(rows)), y[rows]] -= 1
            gradient = x.T @ error / len(rows)
            grown = squares + gradient**2
            gradient_sum += gradient - (np.sqrt(grown) - np.sqrt(squares)) / rate * model.weights
            squares = grown
            shrunk = np.sign(gradient_sum) * l1 - gradient_sum
            model.weights = np.where(np.abs(gradient_sum) > l1, shrunk / ((1 + np.sqrt(squares)) / rate + l2), 0.0)


def fit_temperature(model: LanguageModel, z: np.ndarray, y: np.ndarray) -> float:
    """The temperature under which the true languages of unseen texts are likeliest, from their
    uncalibrated scores ``z``."""

    def loss(t: float) -> float:
        model.temperature = t
        return -float(np.log(model.calibrated(z)[np.arange(len(y)), y] + 1e-12).mean())

    return min(np.geomspace(0.02, 10, 60).tolist(), key=loss)


def fit_languages(
    spark: SparkSession, docs: DataFrame, language: str = "lang", max_examples: int = 1000, l1: float = 0.002, l2: float = 0.001
) -> LanguageModel | None:
    """Learn from documents outside the held-out fifth; None if there are none with letters.

    The document frequencies behind the IDF weights cover all those documents. The weights
    are fitted on about ``max_examples`` of them for each language, drawn by the hash of their id; every
    fifth one fits the temperature instead. That sample is all that the driver holds,
    whatever the size of the corpus.
    """
    known = docs.select("doc_id", "text", F.col(language).alias("language")).filter(
        ~held_out(F.col("doc_id")) & F.col("text").isNotNull() & F.col("language").isNotNull()
    )

    def frequencies(frames):
        seen, texts_seen = np.zeros(BUCKETS, np.int64), 0
        for _, texts in text_batches(frames):
            texts_seen += len(texts)
            for text in texts:
                seen += ngram_counts(text) > 0
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "documents": np.concatenate([[texts_seen], seen])})

    found = known.select("text").mapInPandas(frequencies, "bucket int, documents bigint")
    frequency = np.zeros(BUCKETS + 1)
    for r in found.groupBy("bucket").agg(F.sum("documents").alias("documents")).collect():
        frequency[r.bucket + 1] = r.documents
    idf = np.log((frequency[0] + 1) / (frequency[1:] + 1)) + 1

    def sparse(frames):
        for frame, texts in text_batches(frames):
            rows = [ngram_counts(t) for t in texts]
            used = [np.flatnonzero(r) for r in rows]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"],
                "language": frame["language"],
                "buckets": [u.astype(np.int32) for u in used],
                "counts": [r[u].astype(np.int32) for r, u in zip(rows, used)],
            })

    examples = class_sample(known, "language", max_examples).mapInPandas(sparse, "doc_id bigint, language string, buckets array<int>, counts array<int>")
    examples = examples.toPandas().sort_values(["doc_id", "language"], kind="stable")
    if examples.empty:
        return None
    languages = sorted(examples["language"].unique())
    model = LanguageModel(languages, idf.astype(np.float32), np.zeros((BUCKETS, len(languages)), np.float32))
    buckets, counts = examples["buckets"].to_numpy(), examples["counts"].to_numpy()

    def vectors(rows: np.ndarray) -> np.ndarray:
        """Examples stay sparse; only the few in use are spread over all buckets."""
        x = np.zeros((len(rows), BUCKETS), np.float32)
        for row, i in zip(x, rows):
            row[buckets[i]] = counts[i]
        return model.vectors(x)

    y = examples["language"].map(languages.index).to_numpy(np.int64)
    apart = np.arange(len(y)) % 5 == 0
    train_ftrl(model, vectors, y, np.flatnonzero(~apart), l1, l2)
    if apart.any():
        rows = np.flatnonzero(apart)
        scores = [vectors(part) @ model.weights for part in np.array_split(rows, len(rows) // 256 + 1)]
        model.temperature = fit_temperature(model, np.concatenate(scores), y[apart])
    return model


def identify_texts(spark: SparkSession, docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of every whole text: ``document`` as it came, ``lang_pred``, ``score``.

    Column ``document`` is whatever tells the texts apart, small enough to wait beside them.

    ``score`` is the calibrated probability of the predicted language. Texts that are null or
    have no letter, and all texts if nothing could be learned, are ``und`` with score 0.
    Repeated rows get the same answer each.
    """
    if model is None:
        return docs.select("document", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, names, scores = shared.value, [], []
        for text in texts:
            if not isinstance(text, str) or not has_letter(text):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            p = known.probabilities(known.vectors(ngram_counts(text)))
            names.append(known.languages[int(p.argmax())])
            scores.append(float(p.max()))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    found = docs.select("document", predict("text").alias("found"))
    return found.select("document", "found.lang_pred", "found.score")


def identify_languages(spark: SparkSession, docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The same with all columns of ``docs`` in ``row``: ``row, lang_pred, score``."""
    found = identify_texts(spark, docs.select(F.struct("*").alias("document"), "text"), model)
    return found.withColumnRenamed("document", "row")


def documents_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = documents(spark, tables_dir)
    found = identify_texts(spark, docs.select(F.col("doc_id").alias("document"), "text"), fit_languages(spark, docs))
    return found.select(F.col("document").alias("doc_id"), held_out(F.col("document")).alias("held_out"), "lang_pred", "score")
