"""Mixing the sources of a corpus to target weights by repeating documents.

1. Words are summed per source, and each source gets a weight.
2. All words are shared out by weight. A source cannot be repeated more often
   than a set number of times; what it leaves is shared among the others.
3. A source's repetition rate is its target over its size. Each document is
   taken floor(rate) times, and once more with the remaining fraction as its
   probability, drawn from a hash of the document.
4. The draws of a few long documents can miss a target by far. The hash is
   therefore tried with several seeds, and each source keeps the seed whose
   draws come nearest to its target.

All steps are DataFrame expressions. Only sums over all sources reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.keys import assign_ids
from .stored import store

# Seeds tried for the draws of each source.
SEEDS = 32


def _drawn(key: str, seed: Column, probability: Column) -> Column:
    """1 with the given probability, else 0; the same for equal keys and seeds."""
    share = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))
    return (share < probability).cast("int")


def _targets(sizes: DataFrame, most_repeats: int) -> DataFrame:
    """``sizes`` with the words each source should give.

    Sources that would need more than ``most_repeats`` repeats stop there, which
    raises the words per weight for the others, until no further source stops.
    """
    limit = F.col("source_size") * float(most_repeats)
    total, weight = sizes.agg(F.sum("source_size"), F.sum("weight")).first()
    level, stopped = (total or 0) / (weight or 1), 0
    while True:
        full = limit <= level * F.col("weight")
        now, filled, left = sizes.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if now == stopped:
            return sizes.withColumn("target", F.least(limit, level * F.col("weight")))
        stopped = now
        if left:
            level = max(level, (total - filled) / left)


def source_plan(sized: DataFrame, weights: Sequence[float], most_repeats: int) -> DataFrame:
    """Per source of ``sized(key, source, size)``: its size, target, repetition rate and the seed of its draws."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = assign_ids(sizes, [F.col("source").asc_nulls_last()], "place")
    turn = ((F.col("place") - 1) % len(weights)).cast("int")
    weighted = placed.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = store(
        _targets(weighted, most_repeats).select("source", "source_size", "target", rate.alias("rate")), "source-rates"
    )
    fraction = F.col("rate") - F.floor("rate")
    drawn = _with_source(sized, rated).groupBy("source").agg(
        F.array(*(F.sum(F.col("size") * _drawn("key", F.lit(seed), fraction)) for seed in range(SEEDS))).alias("words")
    )
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.transform("words", lambda words: F.abs(words - wanted))
    best = F.array_position(misses, F.array_min(misses)).cast("int") - 1
    return store(
        _with_source(drawn, rated).select("source", "source_size", "target", "rate", best.alias("seed")), "source-plan"
    )


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows`` with the columns of their source; a null source is one source."""
    named = sources.withColumnRenamed("source", "same_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("same_source"))).drop("same_source")


def _copies() -> Column:
    return (F.floor("rate") + _drawn("key", F.col("seed"), F.col("rate") - F.floor("rate"))).cast("int")


def _sized(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    text = F.col(text_column).cast("string")
    return docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(id_column), text).alias("key"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    )


def document_copies(
    docs: DataFrame,
    weights: Sequence[float],
    most_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """How often the mix takes each document, one row per row of ``docs``.

    ``weights`` are dealt to the sources in the order of their names, a null
    source last, and start over when there are more sources. Columns: the id,
    ``size`` (words), ``source_size``, ``target`` (words wanted of its source)
    and ``copies``.

    A null or empty text has no words; a source without words has the target 0
    and its documents are not taken. Rows that repeat both id and text are drawn
    alike. An empty table gives no rows.
    """
    sized = store(_sized(docs, id_column, text_column, source_column), "document-sizes")
    planned = _with_source(sized, source_plan(sized, weights, most_repeats))
    return planned.select(F.col("id").alias(id_column), "size", "source_size", "target", _copies().alias("copies"))


def mix_documents(
    docs: DataFrame,
    weights: Sequence[float],
    most_repeats: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """The mix itself: ``docs`` with every row as often as ``document_copies`` says, all columns kept."""
    sized = store(_sized(docs, id_column, text_column, source_column), "document-sizes")
    plan = source_plan(sized, weights, most_repeats)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.col(id_column), F.col(text_column).cast("string")).alias("key"),
        F.col(source_column).alias("source"),
    )
    copies = _with_source(rows, plan).withColumn("copies", _copies()).filter("copies > 0")
    return copies.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
