"""Reading stored tables: the input tables of a folder and tables a job wrote."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Input tables of a workload folder, each stored as ``<name>.parquet``.
INPUT_TABLES = [
    "city_registry",
    "history_exports",
    "forecast_responses",
    "geocode_responses",
    "raw_landings",
    "prior_dim_city",
    "prior_dim_conditions",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """An input table of ``tables_dir``; Parquet, so filters and projections reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A stored table, or an empty one with ``schema`` when nothing has been written there yet.

    Only a missing path counts as empty; any other read error is raised.
    """
    try:
        df = spark.read.format(fmt).schema(schema).load(path)
        df.schema  # resolve now so that a missing path surfaces here
        return df
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, whatever its format (only lists files, reads none)."""
    try:
        spark.read.format("text").load(path).schema
        return True
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def read_months(spark: SparkSession, path: str, schema: StructType, months: list[tuple[int, int]]) -> DataFrame:
    """The rows of some months of a table partitioned by (year, month); only their folders are listed."""
    folders = [f"{path}/year={year}/month={month}" for year, month in months]
    stored = [folder for folder in folders if path_exists(spark, folder)]
    if not stored:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*stored)
