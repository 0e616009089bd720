"""Quality rules that know the host: lines that many documents of a host share are chrome.

Each text's statistics and the hashes of its normalised lines are taken in one pass. Lines
are then counted by host over distinct texts, lines above the limits are removed, and a
document that loses too much with them is rejected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.common import documents, line_marks, stable_hashes, stored, text_batches, without_lines

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
FEATURES = (
    "doc_id bigint, host string, text_hash bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, lines array<struct<line: bigint, words: int, at: array<int>>>, text string"
)


def repeated_window_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    if len(numbers) == len(words):
        return 0
    windows = np.zeros(len(ids) - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + ids[k : k + len(windows)] + np.uint64(1)
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    edges = np.zeros(len(ids) + 1, np.int64)
    starts = np.flatnonzero(repeated)
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def line_features(frames):
    """Statistics of each text, and the distinct normalised lines with the words they hold."""
    for frame, texts in text_batches(frames):
        rows, keys, spans = [], [], []
        for text in texts:
            words = text.encode("utf-8", "replace").split()
            numbered = [(at, x) for at, x in enumerate(text.split("\n")) if x.strip(SPACES)]
            lines = [x for _, x in numbered]
            normal: dict[str, tuple[int, list[int]]] = {}
            for at, line in numbered:
                # Lines are equal whatever spaces they use, but words are counted as in the whole text.
                held, places = normal.get(key := " ".join(line.lower().split()), (0, []))
                normal[key] = held + len(line.encode("utf-8", "replace").split()), [*places, at]
            keys.extend(normal)
            spans.append(list(normal.values()))
            rows.append((
                len(words),
                len(text) - sum(map(text.count, SPACES)),
                sum(map(text.count, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated_window_words(words),
            ))
        hashes = iter(stable_hashes(keys).view(np.int64).tolist())
        out = pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])
        out.insert(0, "doc_id", frame["doc_id"].to_numpy())
        out.insert(1, "host", frame["host"].to_numpy())
        out.insert(2, "text_hash", stable_hashes(texts).view(np.int64))
        out["lines"] = [[{"line": next(hashes), "words": n, "at": at} for n, at in span] for span in spans]
        out["text"] = frame["text"].to_numpy()
        yield out


def apply_quality_rules(
    spark: SparkSession,
    docs: DataFrame,
    host: str = "source",
    max_share: float = 0.02,
    max_documents: int = 20,
    min_documents: int = 5,
    min_left: float = 0.3,
    min_words: int = 10,
    max_repeated: float = 0.2,
) -> DataFrame:
    """Judge every document by its own repetition and by the lines it shares with its host.

    A line is chrome when more than ``max_documents`` of the host's distinct texts hold it, or
    more than ``max_share`` of them and at least ``min_documents`` (exact copies of a text count
    once, so a copied article does not condemn itself). ``text`` comes back without such lines. ``chrome_words`` are a document's words in such lines; it is
    depleted when less than ``min_left`` of its words remain. ``base_failed`` marks texts of
    fewer than ``min_words`` words or with more than ``max_repeated`` of their words in
    repeated five-word windows.

    Null texts count as empty and stay null, null hosts as one host, repeated rows are judged each. Returns
    ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept,
    chrome_words, text``.
    """
    texts = docs.select("doc_id", F.coalesce(F.col(host), F.lit("")).alias("host"), "text")
    features = texts.mapInPandas(line_features, FEATURES)
    features = stored(spark, features.withColumn("row", F.monotonically_increasing_id()), "line-features")

    distinct = features.groupBy("host", "text_hash").agg(F.any_value("lines").alias("lines"))
    held = distinct.select("host", F.explode("lines").alias("l")).groupBy("host", F.col("l.line").alias("line")).count()
    hosts = features.select("host", "text_hash").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    held = held.filter(F.col("count") >= min(min_documents, max_documents + 1)).join(hosts, "host")
    large_share = (F.col("count") >= min_documents) & (F.col("count") > max_share * F.col("texts"))
    common = held.filter((F.col("count") > max_documents) | large_share)
    common = stored(spark, common.select("host", "line"), "chrome-lines")

    found = features.select("row", "host", F.explode("lines").alias("l"))
    found = found.select("row", "host", "l.line", "l.words", "l.at").join(common, ["host", "line"])
    removed = found.groupBy("row").agg(F.sum("words").alias("chrome_words"), F.sort_array(F.flatten(F.collect_list("at"))).alias("at"))
    removed = removed.select("row", "chrome_words", line_marks(F.col("at")).alias("gone"))

    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 100 * max_repeated * F.col("n_words"))
    chrome = F.coalesce("chrome_words", F.lit(0)).cast("long")
    depleted = F.col("n_words") - chrome < min_left * F.col("n_words")
    return features.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & ~depleted).alias("kept"), chrome.alias("chrome_words"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("gone"))).alias("text"),
    )


def documents_by_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules over every document, with its source as the host."""
    return apply_quality_rules(spark, documents(spark, tables_dir)).drop("text")
