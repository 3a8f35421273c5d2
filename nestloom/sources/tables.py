"""Reading the stored tables of a data set folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside the data set folder ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (one Parquet file or folder) from ``data_dir``.

    Parquet keeps column pruning and filter pushdown available to every query
    built on top.
    """
    return spark.read.parquet(table_path(data_dir, name))
