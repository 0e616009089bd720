"""Reading the landing tables, stored as Parquet ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from viewlens.sources.schemas import TABLES
from viewlens.sources.storage import is_dir

#: Spark's file streams ignore files a week older than the newest one seen. Landed files keep
#: the modification time of their origin, so the limit is set beyond any real delay.
ANY_FILE_AGE = "36500d"


#: Rows of a table for which :func:`spread` makes one more task.
ROWS_A_TASK = 250_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema (no inference, pruned columns)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of the rows of one landing table, new files being new rows.

    The table is either a folder of Parquet files ``<folder>/<name>.parquet/`` or a single
    file of that name directly in ``folder``.
    """
    reader = spark.readStream.schema(TABLES[name]).option("maxFileAge", ANY_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(folder, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def spread(rows: DataFrame, total: int, *keys: str) -> DataFrame:
    """Deal ``rows`` out by ``keys``, one task for every ``ROWS_A_TASK`` of ``total`` rows.

    Groups by these keys, or by more, then need no other shuffle. A task that groups rows as it reads
    them holds all groups of a file's part, which can be many millions; here it holds few.
    """
    return rows.repartition(total // ROWS_A_TASK + 1, *keys)
