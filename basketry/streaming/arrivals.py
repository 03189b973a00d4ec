"""Append newly arrived invoice lines to a fact with Structured Streaming.

The arrival log is a folder to which files are added. Each run reads the files
that no earlier run has committed, whatever arrival times their rows carry, so
late rows and rows with a time seen before are appended like all others, and
repeated rows are kept. Progress is kept with the output: a run that stops at
any point is taken up by the next one, and every row lands exactly once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Files read in one commit, so that a long backlog lands in steps.
FILES_PER_COMMIT = 1000


def append_arrivals(spark: SparkSession, log_path: str, schema: StructType | str, out_dir: str) -> None:
    """Append all files of the log that are not in ``out_dir`` yet, then stop."""
    # As a pattern that matches this path alone, the log may be a single file as well as a folder.
    log_path = log_path.rstrip("/")
    log_path = f"{log_path[:-1]}[{log_path[-1]}]"
    query = (spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_COMMIT).parquet(log_path)
             .writeStream.format("parquet").option("checkpointLocation", os.path.join(out_dir, "progress"))
             .trigger(availableNow=True).start(os.path.join(out_dir, "fact")))
    query.awaitTermination()


def appended_fact(spark: SparkSession, out_dir: str, schema: StructType | str) -> DataFrame:
    """All rows committed so far."""
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "fact"))
