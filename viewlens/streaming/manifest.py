"""Tables whose content changes in one step.

Data goes to new folders first. A small numbered file then names the folders that make up
the table, and readers follow the newest such file. A job that stops before that leaves the
table as it was, and its folders are never read. A job publishes on top of the manifest it started
from, so of two jobs that change a table at the same time, the second one fails.
"""

import json

from pyspark.sql import SparkSession

from viewlens.sources.storage import file_names, write_new_file


def published(spark: SparkSession, table: str) -> dict:
    """The table's newest manifest with its ``number``; an empty dict before anything was published.

    The newest file counts once its text is complete, which its closing brace shows. The number is
    also that of a file which a stopped job left incomplete.
    """
    names = file_names(spark, f"{table}/manifests")
    for name in reversed(names):
        text = "".join(r[0] for r in spark.read.text(f"{table}/manifests/{name}").collect())
        if text.endswith("}"):
            return json.loads(text) | {"number": int(names[-1].split(".")[0])}
    return {"number": int(names[-1].split(".")[0])} if names else {}


def publish(spark: SparkSession, table: str, content: dict, before: dict) -> None:
    """Make ``content`` the manifest that follows ``before``, the one :func:`published` gave when the job started.

    Raises FileExistsError if another job has published since.
    """
    number = before.get("number", 0) + 1
    write_new_file(spark, f"{table}/manifests/{number:010d}.json", json.dumps(content))
