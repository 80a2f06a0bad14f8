"""Keep one whole row per key: the row that sorts last on a delivery order.

Written as ``row_number() = 1`` over a window partitioned by the key. Spark
plans that filter as a group limit in two steps: a partial limit in every map
task before the shuffle and a final one after it, so each task ships at most
one row per key. A key that holds a large share of all rows (a city delivered
many times a day) is reduced where it is read and cannot overload one
reducer. The remaining columns break exact ties, which makes the winner
deterministic even for rows that agree on the whole delivery order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

_RANK = "_keep_last_rank"


def keep_last(df: DataFrame, keys: list[str], order: list[Column | str], drop: list[str] | None = None,
              tie_break: bool = True) -> DataFrame:
    """One row per ``keys``: the one with the largest ``order`` (compared left to right).

    Null order values sort first, so any non-null value beats them. Columns in
    ``drop`` (delivery bookkeeping) are left out of the result; the others keep
    their order and their values, nulls included. With ``tie_break=False`` the
    caller guarantees that rows tying on ``order`` are copies of each other;
    the window then references only keys and order, so columns a later step
    does not use are pruned all the way down to the scan.
    """
    drop = set(drop or [])
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    named = {o for o in order if isinstance(o, str)}
    tie_break = [
        F.col(f.name) for f in df.schema.fields
        if f.name not in keys and f.name not in named and not isinstance(f.dataType, (ArrayType, MapType, StructType))
    ] if tie_break else []
    window = Window.partitionBy(*keys).orderBy(*[c.desc_nulls_last() for c in [*order_cols, *tie_break]])
    ranked = df.withColumn(_RANK, F.row_number().over(window))
    return ranked.where(F.col(_RANK) == 1).select(*[c for c in df.columns if c not in drop])
