"""Toxicity by multiple-instance learning.

Labels exist for documents, offence sits in sentences. Every sentence has a probability
from the words it holds, a document is toxic unless all its sentences are harmless
(noisy-or), and fitting the documents' labels teaches the sentence model, which can then
point at the offending sentences.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.common import Memory, class_sample, documents, held_out, sized, stored, text_batches

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")


#: Insults are inflected, so the beginnings of a word are features beside the word itself.
STEMS = (4, 5, 6)


def features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


@dataclass
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct words' features."""

    bias: float
    weights: dict[str, float]

    def __post_init__(self):
        self.of_word = Memory(lambda word: sum(self.weights.get(f, 0.0) for f in features(word)))

    def __reduce__(self):
        return SentenceModel, (self.bias, self.weights)

    def sentences(self, text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
        """Start and end of each sentence with a word, and its log-odds."""
        lowered = text.lower()
        if len(lowered) != len(text):  # a few letters grow when lowered; keep positions true
            lowered = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
        spans, sums = [], []
        for sentence in SENTENCE.finditer(lowered):
            words = WORD.findall(sentence[0])
            if words:
                spans.append(sentence.span())
                sums.append(sum(map(self.of_word.__getitem__, set(words))))
        return spans, self.bias + np.array(sums)


def noisy_or(log_odds: np.ndarray) -> float:
    """Probability that at least one sentence is toxic."""
    return float(-np.expm1(-np.logaddexp(0, log_odds).sum()))


def fit_sentences(
    texts: list[str], toxic: np.ndarray, min_documents: int = 4, l1: float = 2e-4, rate: float = 1.0, epochs: int = 400
) -> SentenceModel:
    """Learn feature weights from document labels by proximal Adagrad on the noisy-or likelihood.

    Both classes weigh the same in sum. Features of fewer than ``min_documents`` texts get
    no weight, and the L1 penalty removes those that do not tell the classes apart. Without
    examples of both classes no sentence is ever toxic.
    """
    if toxic.size == 0 or toxic.all() or not toxic.any():
        return SentenceModel(-30.0, {})
    numbers: dict[str, int] = {}
    of_word = Memory(lambda w: [numbers.setdefault(f, len(numbers)) for f in features(w)])
    # One entry per feature of a distinct word: its number, its sentence and the sentence's document.
    feature, sentence, document = array("i"), array("i"), array("i")
    for number, text in enumerate(texts):
        for part in SENTENCE.findall(text.lower()):
            words = set(WORD.findall(part))
            if words:
                found = list(chain.from_iterable(map(of_word.__getitem__, words)))
                feature.extend(found)
                sentence.extend([len(document)] * len(found))
                document.append(number)
    feature, sentence, document = (np.frombuffer(x, np.int32) for x in (feature, sentence, document))
    held = np.unique(document[sentence].astype(np.int64) * len(numbers) + feature) % len(numbers)
    used = np.bincount(held, minlength=len(numbers)) >= min_documents
    column = np.cumsum(used) - 1
    sentence, word = sentence[used[feature]], column[feature[used[feature]]]
    names = [f for f, i in numbers.items() if used[i]]
    weight_of = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    weights, squares = np.zeros(len(names)), np.full(len(names), 1e-8)
    bias, bias_squares = -4.0, 1e-8
    for _ in range(epochs):
        z = bias + np.bincount(sentence, weights[word], len(document))
        harmless = np.bincount(document, np.logaddexp(0, z), len(texts))
        slope = weight_of * np.where(toxic, -1 / np.expm1(np.clip(harmless, 1e-6, 500)), 1.0)
        slope = slope[document] / (1 + np.exp(-z))
        gradient = np.bincount(word, slope[sentence], len(names))
        squares += gradient**2
        steps = rate / np.sqrt(squares)
        moved = weights - steps * gradient
        weights = np.sign(moved) * np.maximum(np.abs(moved) - steps * l1, 0)
        bias_squares += slope.sum() ** 2
        bias -= rate * slope.sum() / np.sqrt(bias_squares)
    return SentenceModel(float(bias), {f: float(w) for f, w in zip(names, weights) if w})


def learn_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_examples: int = 2000) -> SentenceModel:
    """Fit on about ``max_examples`` labelled documents of each class, none of them held out.

    The sample is drawn by the hash of the id and is all the driver ever holds. Null texts,
    labels and ids teach nothing.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    drawn = stored(docs.sparkSession, class_sample(known.filter(~held_out(F.col("doc_id"))), "label", max_examples), "toxicity-examples")
    examples = docs.select("doc_id", "text").filter("text is not null").join(sized(drawn), "doc_id").toPandas()
    examples = examples.sort_values("doc_id", kind="stable")
    return fit_sentences(examples["text"].tolist(), examples["label"].to_numpy() == 1)


def find_toxic_sentences(docs: DataFrame, model: SentenceModel, threshold: float = 0.5) -> DataFrame:
    """Score every whole text: ``doc_id, score, sentences``.

    ``sentences`` lists the offending ones, each with ``start`` and ``stop`` in code points, its
    own ``score`` and its ``text``. Null and empty texts score 0; repeated rows are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames):
        known = shared.value
        least = np.log(threshold / (1 - threshold))
        for frame, texts in text_batches(frames):
            scores, sentences = [], []
            for text in texts:
                spans, odds = known.sentences(text)
                scores.append(noisy_or(odds))
                sentences.append([
                    {"start": a, "stop": b, "score": float(1 / (1 + np.exp(-z))), "text": text[a:b]}
                    for (a, b), z in zip(spans, odds)
                    if z >= least
                ])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": scores, "sentences": sentences})

    sentence = "struct<start: int, stop: int, score: double, text: string>"
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id bigint, score double, sentences array<{sentence}>")


def documents_by_toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Toxicity of every document with the number of offending sentences."""
    docs = documents(spark, tables_dir)
    model = learn_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return find_toxic_sentences(docs, model, threshold).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("sentences").alias("n_toxic_sentences"),
    )
