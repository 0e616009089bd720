"""Reading embedding tables: ``vec_id, embedding, label``."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/embeddings.parquet")


def is_usable(vectors: DataFrame, column: str = "embedding") -> Column:
    """True for vectors that have only finite components and the table's most frequent length."""
    sizes = vectors.filter(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), "size").head()
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(column) == (most["size"] if most else 0)) & ~odd, F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column without nulls as a matrix with one vector per row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
