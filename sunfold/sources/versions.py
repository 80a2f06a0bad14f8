"""Tables kept in versions: a load adds a complete new version, and readers change to it at once.

Every load writes its rows into new folders (``<table>/load=<id>``, below that by
year and month where the table has them). A version is one row of
the ``versions`` log: for each table, and each month of it, the load whose
folder holds the rows. That row is a single small file, written last. So a load
stopped at any point changes nothing, months that a load leaves alone are shared
with the version before, and every earlier version can still be read.

One job writes at a time. Folders of loads that never ended can be deleted.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from .sinks import append_table
from .tables import read_or_empty

MONTHLY = ["year", "month"]

VERSION_LOG = "number int, label string, parts map<string, map<string, string>>"


@dataclass(frozen=True)
class Version:
    """``parts``: per table, the folder that holds each month (``year=2025/month=7``) or, under "", the whole table."""

    number: int
    label: str
    parts: dict[str, dict[str, str]] = field(default_factory=dict)


def month_part(year: int, month: int) -> str:
    return f"year={year}/month={month}"


def _log_path(root: str) -> str:
    return f"{root}/versions"


def version_log(spark: SparkSession, root: str) -> list[Version]:
    """All versions under ``root``, oldest first (one row per load)."""
    schema = StructType.fromDDL(VERSION_LOG)
    return sorted((Version(*row) for row in read_or_empty(spark, _log_path(root), schema, "json").collect()), key=lambda v: v.number)


def current_version(spark: SparkSession, root: str) -> Version | None:
    """The version in force, None before the first load."""
    newest = read_or_empty(spark, _log_path(root), StructType.fromDDL(VERSION_LOG), "json")
    row = newest.orderBy(F.desc("number")).first()
    return Version(*row) if row else None


def read_version(spark: SparkSession, root: str, version: Version, table: str, schema: StructType,
                 months: list[tuple[int, int]] | None = None) -> DataFrame:
    """A table as the version has it, or only the given months of it."""
    parts = version.parts.get(table, {})
    wanted = parts if months is None else {p: parts[p] for p in (month_part(*m) for m in months) if p in parts}
    paths = [f"{root}/{table}/load={load}/{part}".rstrip("/") for part, load in sorted(wanted.items())]
    if not paths:
        return spark.createDataFrame([], schema)
    stored = StructType([*schema.fields, StructField("load", StringType())])
    return spark.read.option("basePath", f"{root}/{table}").schema(stored).parquet(*paths).select(*schema.fieldNames())


class Load:
    """A load in progress: tables are written and read back here, and ``commit`` puts them in force."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.before = current_version(spark, root)
        self.parts = {table: dict(parts) for table, parts in self.before.parts.items()} if self.before else {}

    def replace(self, table: str, rows: DataFrame) -> None:
        """Store a whole table."""
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self.root}/{table}/load={folder}")
        self.parts[table] = {"": folder}

    def replace_months(self, table: str, rows: DataFrame, months: list[tuple[int, int]], near: str) -> list[tuple[int, int]]:
        """Store all rows of their months (columns ``year`` and ``month``) and return these months.

        Of the given ``months``, those without rows are empty from now on. Rows are
        clustered by month and the column ``near``, so that many tasks write one month.
        """
        order = [*MONTHLY, near]
        clustered = rows.repartition(*order).sortWithinPartitions(*order)
        folder = uuid.uuid4().hex
        path = f"{self.root}/{table}/load={folder}"
        append_table(clustered, path, MONTHLY)
        written = read_or_empty(self.spark, path, rows.schema)
        filled = [(r["year"], r["month"]) for r in written.select(*MONTHLY).distinct().collect()]
        kept = self.parts.setdefault(table, {})
        for month in months:
            kept.pop(month_part(*month), None)
        kept.update({month_part(*month): folder for month in filled})
        return filled

    def read(self, table: str, schema: StructType, months: list[tuple[int, int]] | None = None) -> DataFrame:
        """A table as this load leaves it so far."""
        return read_version(self.spark, self.root, Version(-1, "", self.parts), table, schema, months)

    def commit(self, label: str) -> Version:
        """Put the load in force as the next version."""
        version = Version(self.before.number + 1 if self.before else 0, label, self.parts)
        row = self.spark.createDataFrame([(version.number, version.label, version.parts)], VERSION_LOG)
        row.coalesce(1).write.mode("append").json(_log_path(self.root))
        return version
