"""What containers used while applications ran on their cluster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.timegrid import seconds_between
from viewlens.operators.panels import application_counts, memory_by_container, panel_counters
from viewlens.operators.timeseries import SPAN_S, STEP_S, running_max, with_previous


def busy_instants(running: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Every instant at which applications ran, with its stretch: ``(cluster, t, start_t)``.

    ``running`` holds ``(cluster, t, apps)`` on a grid. A stretch has no gap between its instants.
    Long stretches are never gathered in one task, and a null cluster is one of its own.
    """
    busy = running.where(F.col("apps") > 0).select("cluster", "t", F.to_json(F.struct("cluster")).alias("of"))
    paired = with_previous(busy, "of", "t", [])
    first = F.col("prev_t").isNull() | (seconds_between(F.col("prev_t"), F.col("t")) != step_s)
    started = paired.withColumn("began", F.when(first, F.col("t")))
    return running_max(started, "of", "t", "began", "start_t").select("cluster", "t", "start_t")


def application_resource_use(samples: DataFrame, span_s: int = SPAN_S, step_s: int = STEP_S) -> DataFrame:
    """CPU, memory and network of each container per busy stretch of its cluster.

    ``(cluster, start_t, end_t, name, cores_mean, cores_max, memory_max, received_max, sent_max)``.
    A stretch is known by its instants, which lie on the same grid as the panels' lines, so lines and
    stretches meet by instant. Memory is first summed over the series of a name. A figure
    without a value in the stretch is null.
    """
    running = application_counts(samples, span_s, step_s).where(F.col("state") == "running")
    busy = busy_instants(running, step_s)
    ends = busy.groupBy("cluster", "start_t").agg(F.max("t").alias("end_t"))

    memory = memory_by_container(samples, span_s, step_s).groupBy("cluster", "name", "t").agg(F.sum("bytes").alias("v"))
    memory = memory.select(F.lit("memory").alias("panel"), "cluster", "name", F.lit("").alias("direction"), "t", "v")
    lines = panel_counters(samples, span_s, step_s).unionByName(memory)

    def of(frame: DataFrame, *columns: str) -> DataFrame:
        return frame.select(F.to_json(F.struct("cluster")).alias("of"), *columns)

    used = of(lines, "t", "panel", "direction", "name", "v").join(of(busy, "t", "cluster", "start_t"), ["of", "t"])
    cores = F.when(F.col("panel") == "cpu", F.col("v"))
    figures = used.groupBy("of", "cluster", "start_t", "name").agg(
        F.avg(cores).alias("cores_mean"),
        F.max(cores).alias("cores_max"),
        F.max(F.when(F.col("panel") == "memory", F.col("v"))).alias("memory_max"),
        F.max(F.when(F.col("direction") == "received", F.col("v"))).alias("received_max"),
        F.max(F.when(F.col("direction") == "sent", F.abs("v"))).alias("sent_max"),
    )
    return figures.join(of(ends, "start_t", "end_t"), ["of", "start_t"]).select(
        "cluster", "start_t", "end_t", "name", "cores_mean", "cores_max", "memory_max", "received_max", "sent_max"
    )
