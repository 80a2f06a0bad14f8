"""Insert-only surrogate keys: find new members and number them densely.

New members get consecutive ids after the dimension's current maximum, in the
order of their natural key. Numbering is distributed: members are range
partitioned and sorted, each partition counts its rows, and those counts
(one number per partition, bounded by the partition count, not by the data)
turn local positions into global ids. No step moves all members into
one task, so a rebuild that numbers every city at once scales like any sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row number in the lower 33 bits


def new_members(values: DataFrame, dim: DataFrame, name_col: str) -> DataFrame:
    """Distinct values of ``values``' single column that the dimension lacks (EXCEPT DISTINCT).

    Matching is exact (no trimming or case folding) and null matches null, so a
    null value is one member of its own.
    """
    distinct = values.select(F.col(values.columns[0]).alias(name_col))
    return distinct.subtract(dim.select(name_col))


def max_id(dim: DataFrame, id_col: str) -> int:
    """Largest id in a dimension, 0 when it is empty (one scalar to the driver)."""
    value = dim.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def assign_ids(members: DataFrame, order: list[Column], id_col: str, start_after: int = 0) -> DataFrame:
    """Number ``members`` start_after+1, start_after+2, ... in ``order``; the id comes first.

    ``order`` must make the order total (for example the natural key with an
    explicit null placement). The members are written to the checkpoint
    folder once, so retried tasks see the same positions; the per-partition
    row counts (one number per partition) are collected to turn positions
    into ids.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = members.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_pos"),
    ).checkpoint(eager=True)
    sizes = dict((r["_part"], r["_n"]) for r in tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, running = [], start_after
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(part, 0)
    # One lookup per row into the per-partition offsets (an array as long as the partition count).
    offset_of = F.get(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_part")) if offsets else F.lit(0)
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    new_id = (offset_of + local + F.lit(1)).alias(id_col)
    return tagged.select(new_id, *[F.col(c) for c in members.columns])
