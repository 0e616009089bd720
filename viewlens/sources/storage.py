"""Shared working storage and file-system checks.

Intermediate tables, streaming checkpoints and default job outputs live under the folder
the cluster names in ``spark.checkpoint.dir``; it must be visible to every executor.
"""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared working folder of the session: ``spark.checkpoint.dir``, or else the
    folder given to ``SparkContext.setCheckpointDir`` (the setting cannot change once the
    session runs)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark)}/viewlens/{purpose}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_dir_exclusive(spark: SparkSession, path: str) -> None:
    """Create a folder, failing if it already exists (write-once outputs)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        raise FileExistsError(f"output folder already exists: {path}")
    write_new_file(spark, f"{path}/_reserved", "")


def write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that must not exist yet; of two writers one fails."""
    fs, p = _fs_path(spark, path)
    try:
        out = fs.create(p, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            raise FileExistsError(f"already exists: {path}") from error
        raise
    out.write(bytearray(text.encode()))
    out.close()


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it does not exist."""
    fs, p = _fs_path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def kept(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that its real size is known."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
