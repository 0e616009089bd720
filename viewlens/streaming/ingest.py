"""Incremental, exactly-once loading of landed dump lines into the fact table.

``ingest_dumps`` loads a landing table dump by dump: a dump, known by its folder and file
name, is taken with all its lines wherever they lie, and once. The other loaders are streams.

Their source is a folder of landed files: gzip dumps (``<root>/<month>/*.gz``) or Parquet
files shaped like ``dump_lines``. The streaming file source records which files it has
taken, and the Parquet file sink commits each micro-batch atomically through its log, so
a rerun adds nothing, a late file is added once and whole, and a stop leaves no partial
output visible. Lines without a fact go to a quarantine table beside the facts.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.functions.parsing import file_date
from viewlens.operators import facts as fx
from viewlens.sources.schemas import DUMP_LINES, FACTS
from viewlens.sources.storage import kept, new_work_dir
from viewlens.sources.tables import ANY_FILE_AGE, read_table, stream_table
from viewlens.streaming.manifest import publish, published
from viewlens.streaming.tables import run_to_end

#: What identifies a landed dump.
DUMP = ("month_dir", "file_name")
QUARANTINE_COLUMNS = ("month_dir", "file_name", "value", "reason")
#: Lines of one date for which a load makes one more task, and so one more file.
LINES_A_TASK = 1_000_000


def landed_table_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Stream of lines from Parquet files landing in ``folder`` (``dump_lines`` shape)."""
    reader = spark.readStream.schema(DUMP_LINES).option("pathGlobFilter", glob).option("maxFileAge", ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def landed_dumps_stream(spark: SparkSession, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of lines from complete gzip dumps landing in ``<root>/<month>/``."""
    reader = spark.readStream.option("pathGlobFilter", "*.gz").option("maxFileAge", ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    text = reader.text(f"{root.rstrip('/')}/*")
    return text.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("month_dir"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value"),
    )


def complete_dumps(lines: DataFrame) -> DataFrame:
    """Only lines of files named ``*.gz`` (partial ``.gz.part`` downloads are ignored)."""
    return lines.where(F.col("file_name").endswith(".gz"))


def load_facts(
    lines: DataFrame, facts_path: str, checkpoint: str, quarantine_path: str | None = None, available_now: bool = True
):
    """Write the facts of a lines stream to a date-partitioned table (and the dropped
    lines to a quarantine table), each through its own exactly-once file sink."""
    lines = complete_dumps(lines)
    facts = fx.to_facts(lines).select(*FACTS.fieldNames())
    queries = [
        run_to_end(
            facts.writeStream.format("parquet").partitionBy("date").option("path", facts_path),
            f"{checkpoint}/facts",
            available_now,
        )
    ]
    if quarantine_path:
        bad = fx.malformed_lines(lines).select(*QUARANTINE_COLUMNS)
        queries.append(
            run_to_end(bad.writeStream.format("parquet").option("path", quarantine_path), f"{checkpoint}/quarantine", available_now)
        )
    return queries


def ingest_incremental(
    spark: SparkSession, landing_root: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load the gzip dumps landed under ``landing_root`` that were not loaded before into
    the fact table at ``table`` (quarantine beside it), and return the table."""
    load_facts(
        landed_dumps_stream(spark, landing_root, files_per_batch), f"{table}/facts", checkpoint, f"{table}/quarantine"
    )
    return read_facts(spark, f"{table}/facts")


def read_facts(spark: SparkSession, facts_path: str) -> DataFrame:
    """The committed fact table, columns in their declared order."""
    return spark.read.schema(FACTS).parquet(facts_path).select(*FACTS.fieldNames())


def dump_lines_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the ``dump_lines`` table of ``tables_dir`` (a file or a folder of files)."""
    return stream_table(spark, tables_dir, "dump_lines", files_per_batch)


def new_dumps(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The landed dumps ``(month_dir, file_name)`` of ``lines`` that are not in ``known``, each with its number of ``lines``."""
    found = lines.groupBy(*DUMP).agg(F.count("*").alias("lines"))
    return kept(found.join(known, list(DUMP), "left_anti"), "new_dumps")


def of_dumps(lines: DataFrame, dumps: DataFrame) -> DataFrame:
    """The lines of some ``dumps`` (a stored table with at least one row).

    The range of their folders and names goes to the reader as plain values, so it skips the row groups
    of earlier months and hours.
    """
    ends = dumps.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in DUMP for f in (F.min, F.max)]).head()
    for c in DUMP:
        lines = lines.where(F.col(c).between(ends[f"min_{c}"], ends[f"max_{c}"]))
    return lines.join(dumps, list(DUMP), "left_semi")


def known_dumps(spark: SparkSession, table: str) -> DataFrame:
    """The dumps that a table with a manifest has taken."""
    loads = published(spark, table).get("loads", [])
    schema = "month_dir string, file_name string"
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/dumps/{load}" for load in loads])


def gathered_by_date(rows: DataFrame, dumps: DataFrame) -> DataFrame:
    """``rows`` of some ``dumps``, each date in a task of its own or, if it is long, in several.

    Tasks get ``LINES_A_TASK`` lines at most, give or take a few: the lines of a date are dealt out at
    random, so neither a long dump nor a line that repeats often makes one task larger than others.
    """
    days = dumps.groupBy(file_date(F.col("file_name")).alias("day")).agg(F.ceil(F.sum("lines") / LINES_A_TASK).alias("tasks"))
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("first_task", F.coalesce(F.sum("tasks").over(earlier), F.lit(0)))
    task = (F.col("first_task") + F.floor(F.rand(0) * F.col("tasks"))).cast("int")
    dealt = rows.join(F.broadcast(days), F.col("date").eqNullSafe(F.col("day"))).select(*rows.columns, task.alias("task"))
    return dealt.repartitionById(days.agg(F.sum("tasks")).head()[0], "task").drop("task")


def load_dumps(lines: DataFrame, table: str) -> None:
    """Add every landed dump that ``table`` does not hold yet, facts and rejected lines in one pass.

    ``lines`` is the whole landing table. A dump must have landed completely when it first
    appears there. Of two loads at the same time the second one fails and leaves the table as it was.
    """
    spark = lines.sparkSession
    lines = complete_dumps(lines)
    before = published(spark, table)
    fresh = new_dumps(lines, known_dumps(spark, table))
    if fresh.isEmpty():
        return
    load = uuid.uuid4().hex
    parsed = fx.parse_lines(of_dumps(lines, fresh), ["value"])
    is_fact = F.col("views").isNotNull()
    rows = parsed.select(
        *[c for c in FACTS.fieldNames() if c != "date"],
        F.when(~is_fact, F.col("value")).alias("value"),
        F.when(~is_fact, fx.reject_reason(F.col("value"))).alias("reason"),
        is_fact.alias("is_fact"),
        "date",
    )
    # Every task sorts its rows by date to write them, so it gets a bounded part of one date.
    gathered_by_date(rows, fresh).write.partitionBy("is_fact", "date").parquet(f"{table}/loads/load={load}")
    fresh.write.parquet(f"{table}/dumps/{load}")
    publish(spark, table, {"loads": [*before.get("loads", []), load]}, before)


def loaded_lines(spark: SparkSession, table: str) -> DataFrame:
    """All lines of the published loads, parsed; ``is_fact`` tells facts from rejected ones."""
    schema = T.StructType([*FACTS.fields, *T.StructType.fromDDL("value string, reason string, is_fact boolean").fields])
    loads = published(spark, table).get("loads", [])
    if not loads:
        return spark.createDataFrame([], schema)
    paths = [f"{table}/loads/load={load}" for load in loads]
    return spark.read.schema(schema).option("basePath", f"{table}/loads").parquet(*paths)


def ingest_dumps(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load every not-yet-loaded landed dump of ``tables_dir`` into the fact table at
    ``target`` (a new folder under the shared folder by default) and return its facts."""
    target = target or new_work_dir(spark, "facts")
    load_dumps(read_table(spark, tables_dir, "dump_lines"), target)
    return loaded_lines(spark, target).where("is_fact").select(*FACTS.fieldNames())


def quarantine_dumps(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """The same load, returning the quarantine beside the facts: every line that yields no
    fact, with its reason."""
    target = target or new_work_dir(spark, "facts")
    load_dumps(read_table(spark, tables_dir, "dump_lines"), target)
    return loaded_lines(spark, target).where("NOT is_fact").select(*QUARANTINE_COLUMNS)


def stream_ingest_dumps(
    spark: SparkSession, tables_dir: str, target: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The loader as an unbounded stream, taking what has landed; drained here with an available-now trigger and returned as the committed table."""
    target = target or new_work_dir(spark, "facts_stream")
    load_facts(
        dump_lines_stream(spark, tables_dir, files_per_batch), f"{target}/facts", f"{target}/_checkpoint"
    )
    return read_facts(spark, f"{target}/facts")
