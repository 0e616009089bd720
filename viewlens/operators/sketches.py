"""Bounded-memory approximate aggregates for very large inputs.

* distinct titles per key: HyperLogLog++ (``approx_count_distinct``);
* heavy hitters: mergeable Misra-Gries summaries built per partition;
* quantiles: Greenwald-Khanna summaries (``percentile_approx``).
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlens.operators.traffic import top_k


def approx_distinct(df: DataFrame, keys: list[str], column: str, out: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct ``column`` values per key (relative std. error ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).alias(out))


HEAVY_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("positive", T.DoubleType()),
        T.StructField("negative", T.DoubleType()),
    ]
)


def heavy_hitters(df: DataFrame, key: str, weight: str, capacity: int) -> DataFrame:
    """Per-key weight estimates from mergeable Misra-Gries summaries.

    Each partition streams its Arrow batches through two summaries of ``capacity``
    counters (positive and negative weights apart), so memory is bounded per task. The
    summaries are then summed per key with an ordinary aggregation. For every key the
    estimate ``positive - negative`` is within ``sum(|weight|) / (capacity + 1)`` of its true
    total; keys absent from every summary have a total at most that bound.
    """

    def fold(counters: dict, batch: pd.Series) -> dict:
        # Misra-Gries merge: keep at most ``capacity`` counters; each reduction subtracts the
        # (capacity + 1)-th largest value, so a counter under-estimates its key's weight by
        # at most (weight folded so far) / (capacity + 1).
        merged = pd.concat([pd.Series(counters, dtype="float64"), batch]).groupby(level=0).sum()
        if len(merged) > capacity:
            cut = merged.nlargest(capacity + 1).iloc[-1]
            merged = merged[merged > cut] - cut
        return merged.to_dict()

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pos: dict = {}
        neg: dict = {}
        for pdf in batches:
            w = pdf[weight].astype("float64")
            k = pdf[key]
            plus = w.where(w > 0, 0.0).groupby(k).sum()
            minus = (-w).where(w < 0, 0.0).groupby(k).sum()
            pos = fold(pos, plus[plus > 0])
            neg = fold(neg, minus[minus > 0])
        keys = sorted(set(pos) | set(neg))
        if keys:
            yield pd.DataFrame(
                {
                    "key": keys,
                    "positive": [pos.get(x, 0.0) for x in keys],
                    "negative": [neg.get(x, 0.0) for x in keys],
                }
            )

    return (
        df.select(F.col(key).alias(key), F.col(weight).alias(weight))
        .mapInPandas(summarise, HEAVY_SCHEMA)
        .groupBy("key")
        .agg((F.sum("positive") - F.sum("negative")).alias("estimate"))
    )


def approx_top(df: DataFrame, key: str, weight: str, k: int, relative_error: float) -> DataFrame:
    """The ``k`` keys with the largest estimated totals, ``(key, estimate)``.

    ``relative_error`` bounds each estimate's error as a share of ``sum(|weight|)``.
    """
    capacity = int(1.0 / relative_error) + 1
    est = heavy_hitters(df, key, weight, capacity).select(
        F.col("key").alias(key), F.round("estimate").cast("long").alias("views_est")
    )
    return top_k(est, k, value="views_est", key=key)


def approx_quantiles(
    df: DataFrame, keys: list[str], column: str, quantiles: dict[str, float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles per key; each is an input value with rank error <= n / accuracy."""
    probs = list(quantiles.values())
    agg = df.groupBy(*keys).agg(
        F.percentile_approx(column, probs, accuracy).alias("_q"), F.count(column).alias("n")
    )
    return agg.select(
        *keys,
        *[F.col("_q")[i].alias(name) for i, name in enumerate(quantiles)],
        "n",
    )
