"""Raw landed dumps: gzip text files ``<root>/<month>/pageviews-YYYYMMDD-HH0000.gz``.

Both readers return the shape of the ``dump_lines`` table, ``(month_dir, file_name,
landed_at, value)``, so every operator works on raw files and on the table alike.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DUMP_GLOB = "*.gz"


def with_source_file(text: DataFrame) -> DataFrame:
    """Tag each line with the name of the file it came from.

    ``_metadata.file_name`` is deterministic, so filters on parsed fields still move below
    the projection (``input_file_name()`` would keep them above it).
    """
    return text.withColumn("file_name", F.col("_metadata.file_name"))


def _lines_from_text(text: DataFrame, month_dir) -> DataFrame:
    return text.select(
        month_dir.alias("month_dir"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value"),
    )


def scan_dumps(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Every complete ``*.gz`` of one month folder, one row per line.

    Partial ``.gz.part`` downloads do not match. The file name comes from ``_metadata``
    (deterministic, so filters still move below the parse). Raises if nothing matches.
    """
    folder = f"{root.rstrip('/')}/{month}"
    text = spark.read.option("pathGlobFilter", DUMP_GLOB).text(folder)
    return _lines_from_text(text, F.lit(month))


def scan_all_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Every complete ``*.gz`` of every month folder under ``root``."""
    text = spark.read.option("pathGlobFilter", DUMP_GLOB).text(f"{root.rstrip('/')}/*")
    parent = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2)
    return _lines_from_text(text, parent)


def list_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of the landing folders ``(month_dir, file_name, length, modified_at)``.

    Uses the ``binaryFile`` source without reading ``content``, so only metadata is
    touched. It omits zero-byte files, which count as missing anyway.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "false")
        .load(f"{root.rstrip('/')}/*")
    )
    return files.select(
        F.element_at(F.split("path", "/"), -2).alias("month_dir"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("length").cast("long").alias("length"),
        F.col("modificationTime").alias("modified_at"),
    )


def load_pageviews(spark: SparkSession, root: str, month: str) -> DataFrame:
    """Typed facts ``(month_dir, file_name, project, page, views, date, hour)`` of one month
    folder of raw gzip dumps."""
    from viewlens.operators.facts import to_facts

    return to_facts(scan_dumps(spark, root, month))
