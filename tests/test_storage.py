"""Where tables are stored and what replacing and exporting them leaves behind."""

from __future__ import annotations

import csv
import glob
import subprocess
import sys

from sunfold.sources.sinks import write_csv, write_table

WITHOUT_CHECKPOINT_FOLDER = """
from pyspark.sql import SparkSession
from sunfold.session import ensure_checkpoint_dir, new_run_root, shared_dir

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
root = new_run_root(spark, "job")
spark.range(3).write.parquet(root + "/table")
assert spark.read.parquet(root + "/table").count() == 3
assert root.startswith(shared_dir(spark))
ensure_checkpoint_dir(spark)
assert spark.range(3).checkpoint().count() == 3
"""


def test_a_local_session_without_a_checkpoint_folder_stores_tables():
    done = subprocess.run([sys.executable, "-c", WITHOUT_CHECKPOINT_FOLDER], capture_output=True, text=True, timeout=300, check=False)
    assert done.returncode == 0, done.stderr[-2000:]


def test_replacing_a_partitioned_table_drops_its_old_partitions(spark, workdir):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for rows in ([(1, 1), (2, 2)], [(3, 2)]):
            write_table(spark.createDataFrame(rows, "v int, month int"), f"{workdir}/t", ["month"])
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)
    assert [tuple(r) for r in spark.read.parquet(f"{workdir}/t").collect()] == [(3, 2)]


def test_other_tools_read_exported_quotes(spark, workdir):
    values = ['Ville "B", x', " padded ", "two\nlines", 'ends in \\', '"', "plain"]
    write_csv(spark.createDataFrame([(v, i) for i, v in enumerate(values)], "name string, n int"), f"{workdir}/out", single_file=True)
    (path,) = glob.glob(f"{workdir}/out/*.csv")
    with open(path, newline="", encoding="utf-8") as file:
        assert list(csv.reader(file)) == [["name", "n"], *([v, str(i)] for i, v in enumerate(values))]
