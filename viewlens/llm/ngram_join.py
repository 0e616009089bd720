"""Near-duplicate documents by a Jaccard join on word n-grams.

MinHash signatures are cut into bands; documents that agree in a whole band meet in a
shuffle on the band's hash. Whoever can be linked that way forms a candidate group, and
within each group all pairs are verified on the full n-gram sets, in blocks of bounded size.
Documents with equal sets count as one throughout, so copies are never paired.
"""

from __future__ import annotations

import math
import re
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.common import documents, sized, stable_hashes, stored, text_batches
from viewlens.llm.components import connected_components

WORDS = re.compile(r"[^\W_]+")
NGRAM = 5
#: Sets compared with each other in one task, and the n-grams laid out at once to do so.
BLOCK = 400
COLUMNS = 4096


def choose_bands(similarity: float, recall: float, max_hashes: int = 64) -> tuple[int, int]:
    """Bands and rows per band: the most selective rows whose bands reach ``recall`` at ``similarity``."""
    best = None
    for rows in range(1, max_hashes + 1):
        meets = similarity**rows
        if meets < 1e-12:
            break
        bands = 1 if meets >= 1 else math.ceil(math.log(1 - recall) / math.log1p(-meets))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("more hashes are needed for this recall")
    return best


def ngram_sets(texts: list[str]) -> list[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word n-grams, letter case and punctuation aside.

    Texts of fewer words than an n-gram have their words as the only one; texts without
    words have none.
    """
    words = [WORDS.findall(t.lower()) for t in texts]
    hashes = stable_hashes([w for text in words for w in text])
    sets, start = [], 0
    for text in words:
        own = hashes[start : start + len(text)]
        start += len(text)
        n = min(NGRAM, len(own))
        grams = np.full(len(own) - n + 1 if n else 0, n, np.uint64)
        for k in range(n):
            grams = (grams ^ own[k : k + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(32)
        sets.append(np.unique(grams))
    return sets


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One hash per non-empty set and band, from ``bands * rows`` minimum hashes."""
    draw = np.random.default_rng(7)
    factors = draw.integers(1, 1 << 63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    result = np.empty((len(sets), bands), np.uint64)
    for band in range(bands):
        mixed = np.full(len(sets), band + 1, np.uint64)
        for factor in factors[band * rows : (band + 1) * rows]:
            product = values * factor
            product ^= product >> np.uint64(31)
            least = np.minimum.reduceat(product * np.uint64(0xBF58476D1CE4E5B9), starts)
            mixed = (mixed ^ least) * np.uint64(0x94D049BB133111EB)
            mixed ^= mixed >> np.uint64(29)
        result[:, band] = mixed
    return result


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of which sets have a Jaccard similarity of at least ``similarity``; the diagonal is False."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [first, first + COLUMNS])
        part = np.zeros((len(sets), COLUMNS), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    return linked


def least_reachable(linked: np.ndarray, names: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the least name among all it is linked to, directly or not."""
    label = names.copy()
    for start in np.argsort(names):
        if label[start] != names[start]:
            continue
        reached = np.zeros(len(names), bool)
        reached[start] = True
        fresh = reached
        while fresh.any():
            fresh = linked[fresh].any(axis=0) & ~reached
            reached |= fresh
        label[reached] = np.minimum(label[reached], names[start])
    return label


def describe_sets(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document its n-gram set's hash and band hashes; null for texts without words."""

    def describe(frames):
        for frame, texts in text_batches(frames):
            sets = ngram_sets(texts)
            filled = [s for s in sets if len(s)]
            hashes = iter(band_hashes(filled, bands, rows).view(np.int64) if filled else ())
            out = pd.DataFrame({"doc_id": frame["doc_id"], "text_hash": frame["text_hash"]})
            out["ngrams"] = [int.from_bytes(blake2b(s, digest_size=8).digest(), "big", signed=True) if len(s) else None for s in sets]
            out["ngrams"] = out["ngrams"].astype("Int64")
            out["bands"] = [next(hashes) if len(s) else None for s in sets]
            yield out

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return texts.mapInPandas(describe, "doc_id bigint, text_hash bigint, ngrams bigint, bands array<bigint>")


def verified_links(spark: SparkSession, docs: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Compare all sets of each candidate group: ``ngrams, links, least``, one row or more for each set.

    ``candidates`` has ``ngrams, doc_id, text_hash, copies, group``. A group of more than
    ``BLOCK`` sets is dealt into blocks and every two blocks meet in a task of their own, so no
    task holds more than two blocks. ``links`` counts documents, copies included.
    """
    sizes = candidates.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = stored(spark, candidates.join(sizes, "group"), "candidate-sets")
    place = members.select(F.struct("doc_id", "text_hash").alias("place"), "ngrams", "copies", "group", "blocks")
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("at"), "text")
    found = texts.join(sized(place), F.col("at").eqNullSafe(F.col("place"))).select("ngrams", "copies", "group", "blocks", "text")

    def add_sets(frames):
        for frame, texts in text_batches(frames):
            yield frame.drop(columns="text").assign(items=[s.view(np.int64) for s in ngram_sets(texts)])

    schema = "ngrams bigint, copies bigint, group bigint, blocks int, items array<bigint>"
    sets = found.mapInPandas(add_sets, schema).withColumn("own", F.pmod(F.xxhash64("ngrams"), "blocks").cast("int"))
    meetings = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meetings = meetings.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("ngrams", ignore_index=True)
        names, own = frame["ngrams"].to_numpy(np.int64), frame["own"].to_numpy()
        linked = similar_pairs([np.asarray(x, np.int64) for x in frame["items"]], similarity)
        # Pairs inside a block belong to the meeting of the block with itself.
        counted = linked if frame["low"][0] == frame["high"][0] else linked & (own[:, None] != own[None, :])
        links = counted @ frame["copies"].to_numpy(np.int64)
        return pd.DataFrame({"ngrams": names, "links": links, "least": least_reachable(linked, names)})

    return meetings.groupBy("group", "low", "high").applyInPandas(compare, "ngrams bigint, links bigint, least bigint")


def join_near_duplicates(spark: SparkSession, docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Group documents whose five-word n-gram sets are alike: ``doc_id, text_hash, class_id, n_links, class_key``.

    Two documents are linked when the Jaccard similarity of their sets is at least
    ``similarity``; each such pair is found with a probability of ``recall`` or more.
    ``class_id`` is the least ``doc_id`` that a document reaches over links, ``n_links`` counts the
    documents it is linked to, copies included. Documents without words, null texts among
    them, are a class of their own each with no links. Rows that repeat an id and text are
    copies of each other like any others. ``class_key`` tells classes apart even where ids are null
    or used again.
    """
    described = stored(spark, describe_sets(docs, *choose_bands(similarity, recall)), "ngram-sets")
    filled = described.filter("ngrams is not null")
    distinct = filled.groupBy("ngrams").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")
    )
    distinct = stored(spark, distinct, "distinct-sets")

    meet = distinct.select("ngrams", F.explode("bands").alias("band"))
    least = meet.groupBy("band").agg(F.min("ngrams").alias("least"), F.count("*").alias("n")).filter("n > 1")
    least = stored(spark, least.select("band", "least"), "shared-bands")
    edges = meet.join(sized(least), "band").select(F.col("ngrams").alias("a"), F.col("least").alias("b"))
    groups = connected_components(spark, edges).select(F.col("node").alias("ngrams"), F.col("label").alias("group"))

    candidates = distinct.join(sized(groups), "ngrams").select("ngrams", "first.*", "copies", "group")
    links = stored(spark, verified_links(spark, docs, candidates, similarity), "verified-links")
    counts = links.groupBy("ngrams").agg(F.sum("links").alias("links"))
    classes = connected_components(spark, links.select(F.col("ngrams").alias("a"), F.col("least").alias("b")))
    linked = distinct.join(classes, F.col("ngrams") == F.col("node")).join(counts, "ngrams")
    linked = stored(spark, linked.select("ngrams", "label", "links", F.col("first.doc_id").alias("doc_id")), "linked-sets")
    names = linked.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    linked = linked.select("ngrams", "label", "links").join(names, "label")

    single = distinct.select("ngrams", F.col("first.doc_id").alias("first_id"), "copies")
    results = stored(spark, single.join(linked, "ngrams", "left"), "set-classes").withColumnRenamed("ngrams", "own")
    wordless = F.when(F.col("ngrams").isNull(), F.struct("doc_id", "text_hash"))
    return described.join(results, F.col("ngrams") == F.col("own"), "left").select(
        "doc_id",
        "text_hash",
        F.coalesce("class_id", "first_id", "doc_id").alias("class_id"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.struct(F.coalesce("label", "ngrams").alias("ngrams"), wordless.alias("wordless")).alias("class_key"),
    )


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One document of each class of near duplicates, with all its columns: that of the least id.

    Of repeated rows one stays.
    """
    found = join_near_duplicates(spark, docs, similarity).select("class_key", F.struct("doc_id", "text_hash").alias("document"))
    found = stored(spark, found.groupBy("class_key", "document").agg(F.count("*").alias("n")), "classes")
    first = found.groupBy(F.col("class_key").alias("class")).agg(F.min("document").alias("first"))
    of_class = found.join(first, F.col("class_key").eqNullSafe(F.col("class")))
    stays = F.col("document").eqNullSafe(F.col("first"))
    changed = of_class.filter(~stays | (F.col("n") > 1)).select("document", stays.alias("stays"))
    changed = sized(stored(spark, changed, "class-changes"))

    rows = docs.select(F.struct("*").alias("row"))
    same = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash")).eqNullSafe(F.col("document"))
    repeated = rows.join(changed.filter("stays"), same, "inner").groupBy("document").agg(F.any_value("row").alias("row"))
    return rows.join(changed, same, "anti").union(repeated.select("row")).select("row.*")


def documents_by_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of every document."""
    return join_near_duplicates(spark, documents(spark, tables_dir)).select("doc_id", "class_id", "n_links")
