"""From raw documents to clean token ids, in five stages.

Each stage is a function of (spark, docs, tables_dir). Its result is written as Parquet and
read again as the next stage's documents, so a stage can be repeated or replaced by itself
and lost executors cost at most one stage. All stages but the last hand on the columns of
``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm import byte_pair, decontamination, language_id, line_dedup, ngram_join
from viewlens.llm.common import sized, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str, min_score: float = 0.5) -> DataFrame:
    """Drop documents without a letter and those whose language no class explains.

    Where no document names its language nothing can be learned, and all documents stay. Null
    texts go, repeated rows are judged alike. Only ids and texts pass through Python; what it
    rejects is then left out of the full rows.
    """
    model = language_id.fit_languages(spark, docs)
    if model is None:
        return docs
    texts = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document"), "text")
    found = language_id.identify_texts(spark, texts, model)
    rejected = found.filter((F.col("lang_pred") == language_id.UNKNOWN) | (F.col("score") < min_score))
    rejected = stored(spark, rejected.select("document").distinct(), "rejected-by-language")
    rows = docs.select(F.struct("*").alias("row"))
    document = F.struct(F.col("row.doc_id").alias("doc_id"), F.xxhash64("row.text").alias("text_hash"))
    return rows.join(sized(rejected), document.eqNullSafe(F.col("document")), "anti").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line where it comes first; documents of which no letter or digit is left go."""
    found = line_dedup.remove_repeated_lines(spark, docs)
    left = found.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.keep_one_of_each_class(spark, docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark table."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.remove_contaminated(spark, docs, items)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    return byte_pair.encode_documents(docs, byte_pair.vocabulary_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
