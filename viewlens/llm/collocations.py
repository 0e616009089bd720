"""Phrases of words that keep together, mined with stripes.

A stripe belongs to a phrase and counts the words that follow it. Tasks build stripes for their
share of the texts, and Spark adds them up word by word. The work goes by length: a phrase can
only be frequent if it is so without its first and without its last word, so longer phrases
are counted only where both are in a bit map of the frequent ones. The map has a bounded size.
When it is too full it lets rare phrases pass, which the summed counts then remove.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.common import documents, stored

#: Characters that end a piece of text; phrases never reach over them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Lower-cases A-Z, turns tabs into spaces and all ends of pieces into line feeds.
PLAIN = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PIECE_ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(PIECE_ENDS)
)
#: Text bytes that a task holds before it emits their stripes.
PORTION = 8_000_000
#: Bits of the largest map of frequent phrases (32 MB), and of one of its segments.
MOST_BITS, SEGMENT_BITS = 28, 16

STRIPE = "lang string, prefix string, following map<string, bigint>"


def phrase_places(words: list[np.ndarray], lang: str, bits: int) -> np.ndarray:
    """Places in the bit map of phrases, given the hashes of their first, second ... words."""
    mixed = np.full(len(words[0]), pd.util.hash_array(np.array([lang], object))[0])
    for hashes in words:
        mixed = (mixed ^ hashes) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed >> np.uint64(64 - bits)


def stripes_of(texts: list[bytes], lang: str, length: int, known: np.ndarray | None) -> pa.RecordBatch:
    """The stripes of all phrases of ``length`` words, keyed by their first ``length - 1`` words.

    ``known`` maps the frequent phrases that are one word shorter; None lets all pass.
    """
    plain = b"\n".join(texts).translate(PLAIN).replace(b"\n", b" \n ")
    split = pc.split_pattern(pa.array([b" \n " + plain], pa.large_binary()), b" ").values.dictionary_encode()
    names, word = split.dictionary, split.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    word = word[word != names.index(b"").as_py()]
    end = names.index(b"\n").as_py()
    starts = len(word) - length + 1
    whole = np.ones(max(starts, 0), bool)
    for i in range(length):
        whole &= word[i : i + starts] != end
    if known is not None:
        hashes = pd.util.hash_array(np.array(names.to_pylist(), object))[word]
        bits = (len(known) * 8).bit_length() - 1
        shorter = [hashes[i : i + starts + 1] for i in range(length - 1)]
        place = phrase_places(shorter, lang, bits)
        frequent = (known[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
        whole &= frequent[:-1] & frequent[1:]
    start = np.flatnonzero(whole)
    prefix = np.zeros(len(start), np.int64)
    for i in range(length - 1):
        prefix = np.unique(prefix * len(names) + word[start + i], return_inverse=True)[1]
    pairs, first, counts = np.unique(prefix * len(names) + word[start + length - 1], return_index=True, return_counts=True)
    start, prefix = start[first], pairs // len(names)
    heads = np.flatnonzero(np.diff(prefix, prepend=-1))
    if length > 1:
        parts = [names.take(pa.array(word[start[heads] + i])) for i in range(length - 1)]
        keys = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
    else:
        keys = pa.array([b""] * len(heads), pa.large_binary())
    following = names.take(pa.array(word[start + length - 1])).cast(pa.large_string()).cast(pa.string())
    offsets = pa.array(np.append(heads, len(start)).astype(np.int32))
    stripes = pa.MapArray.from_arrays(offsets, following, pa.array(counts.astype(np.int64)))
    keys = keys.cast(pa.large_string()).cast(pa.string())
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(heads), pa.string()), keys, stripes], ["lang", "prefix", "following"])


def count_phrases(docs: DataFrame, length: int, known: np.ndarray | None) -> DataFrame:
    """Occurrences ``lang, prefix, next, f`` of the phrases of ``length`` words, from merged stripes."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def build(batches):
        held, volume = {}, 0

        def emit():
            for lang, texts in held.items():
                yield stripes_of(texts, lang, length, shared.value)

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                held.setdefault(lang, []).append(text)
                volume += len(text)
                if volume >= PORTION:
                    yield from emit()
                    held, volume = {}, 0
        yield from emit()

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    stripes = texts.filter("text is not null").mapInArrow(build, STRIPE)
    entries = stripes.select("lang", "prefix", F.explode("following").alias("next", "f"))
    return entries.groupBy("lang", "prefix", "next").agg(F.sum("f").alias("f"))


def map_phrases(phrases: DataFrame, length: int) -> np.ndarray:
    """Bit map of the given phrases ``lang, phrase`` of ``length`` words, put together by segments."""
    bits = min(MOST_BITS, max(SEGMENT_BITS, (16 * phrases.count()).bit_length()))

    def places(frames):
        for frame in frames:
            for lang, group in frame.groupby("lang"):
                words = group["phrase"].str.split(" ", expand=True)
                hashes = [pd.util.hash_array(words[i].to_numpy(object)) for i in range(length)]
                yield pd.DataFrame({"place": phrase_places(hashes, lang, bits).astype(np.int64)})

    def segment(frame):
        marked = np.zeros(1 << SEGMENT_BITS, np.uint8)
        marked[frame["place"].to_numpy() % (1 << SEGMENT_BITS)] = 1
        return pd.DataFrame({"at": frame["place"].iloc[:1] // (1 << SEGMENT_BITS), "bits": [np.packbits(marked, bitorder="little").tobytes()]})

    found = phrases.select("lang", "phrase").mapInPandas(places, "place bigint").distinct()
    segments = found.groupBy(F.shiftright("place", SEGMENT_BITS)).applyInPandas(segment, "at bigint, bits binary")
    known = np.zeros(1 << (bits - 3), np.uint8)
    size = 1 << (SEGMENT_BITS - 3)
    for row in segments.collect():
        known[row["at"] * size : (row["at"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return known


def mine_collocations(
    spark: SparkSession, docs: DataFrame, min_count: int = 30, longest: int = 4, covered: int = 80, most: int = 2000
) -> DataFrame:
    """The ``most`` best phrases of two to ``longest`` words of each language.

    Texts are split into pieces at punctuation and line ends, and these into words at spaces and
    tabs; only A-Z are lower-cased. A phrase found ``a`` times scores ``2000000 a / (l + r)``, rounded
    down, where ``l`` and ``r`` count its two parts at the cut that gives the least. A phrase goes if a
    longer one holds it in at least ``covered`` percent of its occurrences. Returns ``lang, rank,
    phrase, a, l, r, n, score``, ``n`` being the words of the language.

    Null texts have no words; a null language is ``und``. Repeated rows count each time, ties go
    by count and then by phrase, and a table without frequent phrases gives no rows.
    """
    words = stored(spark, count_phrases(docs, 1, None), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    phrase = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    found = None
    for length in range(1, longest + 1):
        counts = words if length == 1 else count_phrases(docs, length, map_phrases(level, length - 1))
        level = counts.filter(F.col("f") >= min_count).select("lang", phrase.alias("phrase"), F.lit(length).alias("length"), "f")
        level = stored(spark, level, "phrases")
        found = level if found is None else found.union(level)

    split = F.split("phrase", " ")
    candidates = found.filter("length > 1").select("lang", "phrase", "length", F.col("f").alias("a"), split.alias("words"))

    def part(start, length):
        return F.array_join(F.slice("words", start, length), " ")

    # What holds a phrase in most places also does so with one word more, so the next length is enough.
    inner = F.explode(F.array(part(1, F.col("length") - 1), part(2, F.col("length") - 1))).alias("phrase")
    longer = candidates.filter("length > 2").select("lang", inner, "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = candidates.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * F.lit(100).cast("decimal(3)") < F.col("a") * F.lit(covered).cast("decimal(3)"))
    )
    cuts = free.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("length")).alias("right"))
    known = found.select("lang", "phrase", "f")
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("(cast(2000000 as decimal(7)) * cast(a as decimal(19))) div (cast(l as decimal(19)) + cast(r as decimal(19)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    return ranked.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def phrases_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of each language of the documents."""
    return mine_collocations(spark, documents(spark, tables_dir))
