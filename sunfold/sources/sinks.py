"""Writers: whole tables, partition-wise upserts, appends, CSV exports and load state.

A table is never overwritten while it is being read: history and facts are
partitioned by (year, month) and rewritten with dynamic partition overwrite,
which replaces only the partitions present in the new data and commits them
after every task has finished.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import SCHEMA_VERSION, STAR_STATE
from .tables import read_months, read_or_empty


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df``, partitions that ``df`` has no rows for included."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for; the others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format("parquet")
        .save(path)
    )


def replace_in_months(rows: DataFrame, path: str, schema: StructType, keys: list[str], months: list[tuple[int, int]]) -> None:
    """Put ``rows``, at most one per ``keys``, in place of those with equal keys in a table partitioned by (year, month).

    ``months`` are all that ``rows`` has; only they are read and rewritten.
    """
    stored = read_months(rows.sparkSession, path, schema, months).select(*schema.fieldNames())
    new = rows.select(*schema.fieldNames())
    equal = [stored[key].eqNullSafe(new[key]) for key in keys]
    merged = stored.join(new, equal, "left_anti").unionByName(new)
    order = ["year", "month", keys[0]]
    overwrite_partitions(merged.repartition(*order).sortWithinPartitions(*order), path, ["year", "month"])


def clear_partitions(spark: SparkSession, path: str, partitions: list[dict[str, int]]) -> None:
    """Replace the rows of the named partitions of ``path`` by none (an overwrite leaves partitions without new rows alone)."""
    if not partitions:
        return
    schema = spark.read.parquet(path).schema
    for values in partitions:
        columns = StructType([f for f in schema if f.name not in values])
        folder = "/".join(f"{name}={value}" for name, value in values.items())
        spark.createDataFrame([], columns).write.mode("overwrite").parquet(f"{path}/{folder}")


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to the table at ``path`` (created when absent)."""
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """A CSV export with a header; the files of an ordered ``df``, taken by name, keep its order.

    Values are written exactly: leading and trailing blanks (part of some city
    names) are kept, and a quote inside a value is doubled, as other tools expect.

    With ``single_file`` all rows go through one task, so use it only for small
    exports meant to be opened as one file.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def save_state(spark: SparkSession, path: str, mark: _dt.datetime | None, version: str = SCHEMA_VERSION) -> None:
    """Store the one-row load state (schema version and high-water mark) as JSON."""
    row = [(version, mark)]
    spark.createDataFrame(row, STAR_STATE).coalesce(1).write.mode("overwrite").json(path)


def load_state(spark: SparkSession, path: str) -> tuple[str | None, _dt.datetime | None]:
    """The stored (schema version, mark); (None, None) when there is no state yet, which means a full load."""
    state = read_or_empty(spark, path, STAR_STATE, fmt="json")
    row = state.select("schema_version", F.col("last_processed")).first()
    if row is None:
        return None, None
    return row["schema_version"], row["last_processed"]
