"""Helpers shared by the corpus operators.

``documents`` tables have the columns ``doc_id, text, lang, source, n_chars``; operators take
any DataFrame that has the columns they name and ignore or hand through all others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.sources.storage import new_work_dir


#: Entries that a task's memory keeps before the older half goes.
REMEMBERED = 300_000


class Memory(dict):
    """Results by key, made by ``make`` when missing. Entries unused for long are forgotten."""

    def __init__(self, make, size: int = REMEMBERED):
        super().__init__()
        self.make, self.size, self.older = make, size // 2, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then restart from the files when an executor is lost, generated row ids stay
    fixed, and the planner knows the table's real size when it chooses how to join. The
    files stay until the owner of the shared folder clears it, as the result reads them.
    """
    path = new_work_dir(spark, f"llm/{purpose}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(small: DataFrame, values: str | None = None, most: int = 1_000_000) -> DataFrame:
    """Mark a stored table for broadcast if it holds at most ``most`` rows.

    With an array column named in ``values``, its elements count too. Larger tables are joined
    as they are, by a shuffle of both sides.
    """
    held = F.count("*") if values is None else F.coalesce(F.sum(F.size(values) + 1), F.lit(0))
    return F.broadcast(small) if small.agg(held).head()[0] <= most else small


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """True for the fifth of the documents that models never learn from: those whose
    crc32 of the id's text is divisible by ``folds``. A null id counts as held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == 0, F.lit(True))


def normal_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty array for null texts."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def line_marks(numbers: Column) -> Column:
    """From an ascending array of line numbers (from 0), an array that is true at those places.

    ``numbers`` must be a column, not an expression, which would be worked out for every element.
    """
    gaps = F.transform(numbers, lambda at, k: at - F.coalesce(F.get(numbers, k - 1), F.lit(-1)) - 1)
    return F.flatten(F.transform(gaps, lambda gap: F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))))


def without_lines(text: Column, marks: Column) -> Column:
    """``text`` without the lines that ``marks`` holds true, in time that grows with their number only."""
    stay = F.filter(F.split(text, "\n"), lambda _, i: ~F.coalesce(F.get(marks, i), F.lit(False)))
    return F.array_join(stay, "\n")


def class_sample(known: DataFrame, label: str, max_examples: int) -> DataFrame:
    """About ``max_examples`` rows of each class, drawn by the hash of ``doc_id``.

    Classes of fewer rows come whole. The draw needs no sort and gives the same rows each time.
    """
    share = F.lit(0.0)
    for row in known.groupBy(label).count().collect():
        share = F.when(F.col(label) == row[label], F.lit(min(1.0, max_examples / row["count"]))).otherwise(share)
    return known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def text_batches(frames, column: str = "text", max_chars: int = 4_000_000):
    """Cut Arrow batches into pieces of bounded text volume.

    Yields (frame, texts) with null texts as empty strings. A single longer text makes a
    piece of its own.
    """
    for frame in frames:
        texts = [t if isinstance(t, str) else "" for t in frame[column]]
        start = volume = 0
        for i, text in enumerate(texts):
            if volume and volume + len(text) > max_chars:
                yield frame.iloc[start:i], texts[start:i]
                start, volume = i, 0
            volume += len(text)
        if start < len(texts):
            yield frame.iloc[start:], texts[start:]


def stable_hashes(values: list) -> np.ndarray:
    """64-bit hashes of strings (as uint64) that are the same in every process."""
    if not values:
        return np.empty(0, np.uint64)
    column = np.empty(len(values), dtype=object)
    column[:] = values
    return pd.util.hash_array(column)
