"""Tables that streaming jobs extend by one folder per micro-batch.

No batch rewrites what earlier ones wrote, and none needs streaming state: a batch stores
its own partial result, and readers combine the parts. A batch counts once its folder is
complete, so a stopped write is never read and a repeated batch changes nothing.

A table belongs to the checkpoint of the stream that writes it, as batches are known by
their number; start a new table together with a new checkpoint.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from viewlens.sources.storage import file_names, path_exists


def complete_batches(spark: SparkSession, table: str) -> dict[int, str]:
    """Folder of every batch whose write has finished, by batch number."""
    found: dict[int, str] = {}
    for name in file_names(spark, table):
        number = int(name.split("-")[1])
        if number not in found and path_exists(spark, f"{table}/{name}/_SUCCESS"):
            found[number] = f"{table}/{name}"
    return found


def append_batch(batch: DataFrame, table: str, number: int) -> None:
    """Add ``batch`` to ``table`` unless a batch of that number is there already."""
    if number not in complete_batches(batch.sparkSession, table):
        batch.write.parquet(f"{table}/batch-{number:010d}-{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, table: str, schema) -> DataFrame:
    """The rows of all complete batches; none before the first."""
    folders = complete_batches(spark, table).values()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def run_to_end(writer, checkpoint: str, available_now: bool = True):
    """Start a streaming write with its checkpoint; with ``available_now`` process what
    has landed and stop, otherwise return the running query."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
