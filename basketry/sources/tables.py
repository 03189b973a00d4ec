"""Read the input tables (one Parquet data set per table under a base folder) and place outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Name of the column that records where a row sits in its input files.
INPUT_POSITION = "_input_pos"


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None, with_position: bool = False) -> DataFrame:
    """Read table ``name``; selecting columns here lets the scan prune the rest.

    With ``with_position`` the rows also carry ``_input_pos``, a struct of the
    file name and the row's index inside the file, which orders rows as they
    were stored whatever the split of files into tasks.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    cols = [F.col(c) for c in (columns or df.columns)]
    if with_position:
        cols.append(F.struct(F.col("_metadata.file_name").alias("file"),
                             F.col("_metadata.row_index").alias("row")).alias(INPUT_POSITION))
        return df.select(*cols)
    return df.select(*cols) if columns else df


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Shared folder for outputs and lineage cuts: the session's checkpoint folder.

    A local session without one gets a fresh temporary folder; a cluster
    without one is an error, since executors cannot share a machine-local
    folder.
    """
    root = checkpoint_root(spark)
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="basketry-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the output root."""
    return os.path.join(output_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the output root and reread it.

    This cuts the lineage with a copy that outlives any executor.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
