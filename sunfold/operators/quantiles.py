"""Exact quantiles of any number of rows, with no task that holds all values of a group.

Rows are first counted per distinct value. The counts are sorted over all tasks by
group and value; sums per task and group tell the ranks at which each task's
share of a group begins, and only the values at the wanted ranks are picked. A
group may spread over many tasks, and a task may hold many groups.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def value_counts(df: DataFrame, groups: list[str], value: Column) -> DataFrame:
    """``value`` and ``n``, its number of rows, per group; null values are left out. Stored, so it can be used many times."""
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.select(*groups, value.alias("value")).where("value IS NOT NULL").groupBy(*groups, "value")
    return counts.agg(F.count(F.lit(1)).alias("n")).checkpoint()


def exact_quantiles(counts: DataFrame, groups: list[str], probabilities: list[float]) -> DataFrame:
    """Per group of ``value_counts``, the array ``quantiles``: interpolated at position (n-1)p of the sorted values.

    Rows with a null group are left out.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    # stored, because the parts of a sampled range partitioning differ between runs
    placed = counts.repartitionByRange(*groups, "value").withColumn("part", F.spark_partition_id()).checkpoint()
    upto = placed.withColumn("upto", F.sum("n").over(Window.partitionBy(*groups, "part").orderBy("value")))
    group = Window.partitionBy(*groups)
    parts = placed.groupBy(*groups, "part").agg(F.sum("n").alias("rows")).select(
        *groups, "part",
        (F.sum("rows").over(group.orderBy("part")) - F.col("rows")).alias("before"),
        F.sum("rows").over(group).alias("total"),
    )
    last = F.col("before") + F.col("upto")
    picked, quantiles = [], []
    for i, p in enumerate(probabilities):
        position = (F.col("total") - 1) * F.lit(p)
        for name, rank in ((f"low{i}", F.floor(position) + 1), (f"high{i}", F.ceil(position) + 1)):
            picked.append(F.max(F.when((rank <= last) & (rank > last - F.col("n")), F.col("value"))).alias(name))
        share = position - F.floor(position)
        quantiles.append(F.col(f"low{i}") + (F.col(f"high{i}") - F.col(f"low{i}")) * share)
    found = upto.join(parts, [*groups, "part"]).groupBy(*groups, "total").agg(*picked)
    return found.select(*groups, F.array(*quantiles).alias("quantiles"))


def moments(counts: DataFrame, groups: list[str]) -> DataFrame:
    """Per group of ``value_counts``: n, mean, stddev (of a sample, null if n < 2), min and max."""
    value, n = F.col("value").cast("double"), F.col("n")
    first = counts.groupBy(*groups).agg(
        F.sum("n").alias("rows"), (F.sum(value * n) / F.sum("n")).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max")
    )
    same = reduce(lambda a, b: a & b, [F.col(f"c.{g}") == F.col(f"f.{g}") for g in groups])
    apart = counts.alias("c").join(first.alias("f"), same).groupBy(*(F.col(f"f.{c}").alias(c) for c in first.columns)).agg(
        F.sum(F.col("c.n") * (F.col("c.value") - F.col("f.mean")) ** 2).alias("squares")
    )
    deviation = F.when(F.col("rows") > 1, F.sqrt(F.try_divide("squares", F.col("rows") - 1)))
    return apart.select(*groups, F.col("rows").alias("n"), "mean", deviation.alias("stddev"), "min", "max")
