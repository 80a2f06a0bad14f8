"""Intermediate tables in the cluster's shared folder, so that later steps survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..session import new_run_root


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into a new folder under the shared work folder and read it back."""
    path = f"{new_run_root(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
