"""Licences in documents, compared with templates by the Dice coefficient of word bigrams.

A whole text is normalized to lower-case words, so that line breaks, comment
signs and punctuation do not matter. Windows as long as a template are compared
with it wherever enough of its bigrams lie close together: with sizes ``a <= b``
the coefficient is at most ``2a / (a + b)``, so a window that reaches the required
similarity shares a known number of bigrams with the template. All steps are
DataFrame expressions on one row; nothing is shuffled before the last count.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from .licence_texts import TEMPLATES

# Least Dice coefficient of a match.
LEAST_SIMILARITY = 0.75

_FOUND = "struct<start: int, end: int, matched: int, similarity: double, licence: string>"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), "")


def _bigrams(words: Column) -> Column:
    """Neighbouring word pairs in text order; a single word has none."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _apart(found: Column, rank: Callable[[Column], Column]) -> Column:
    """Of windows that overlap, the one of highest rank, the first of equals; ``found`` is sorted by start."""
    start = F.struct(F.expr(f"cast(array() AS array<{_FOUND}>)").alias("done"), F.expr(f"cast(null AS {_FOUND})").alias("best"))

    def add(state: Column, window: Column) -> Column:
        best = state["best"]
        return (
            F.when(best.isNull(), F.struct(state["done"].alias("done"), window.alias("best")))
            .when(window["start"] >= best["end"], F.struct(F.array_append(state["done"], best).alias("done"), window.alias("best")))
            .when(rank(window) > rank(best), F.struct(state["done"].alias("done"), window.alias("best")))
            .otherwise(state)
        )

    return F.aggregate(found, start, add, lambda state: F.array_compact(F.array_append(state["done"], state["best"])))


def _windows(template: Column, least_similarity: float) -> Column:
    """Windows of ``pairs`` that resemble one template. Each starts at a bigram of the template."""
    bigrams, n_pairs, least_matched = template["bigrams"], template["n_pairs"], template["least_matched"]

    def compared(start: Column) -> Column:
        window = F.array_distinct(F.slice("pairs", start + 1, n_pairs))
        return _with(window, lambda w: _with(F.size(F.array_intersect(w, bigrams)), lambda matched: F.struct(
            start.alias("start"), F.least(start + n_pairs, F.size("pairs")).alias("end"), matched.alias("matched"),
            (2 * matched / (F.size(w) + F.size(bigrams))).alias("similarity"), template["licence"].alias("licence"),
        )))

    hits = F.filter("known", lambda i: F.array_contains(bigrams, F.get("pairs", i)))
    starts = _with(hits, lambda h: F.array_compact(F.transform(
        h, lambda start, i: F.when(F.get(h, i + least_matched - 1) < start + n_pairs, start)
    )))
    similar = F.filter(F.transform(starts, compared), lambda w: w["similarity"] >= least_similarity)
    return _apart(similar, lambda w: w["similarity"])


def scan_licences(
    docs: DataFrame,
    templates: list[tuple[str, str]] | None = None,
    least_similarity: float = LEAST_SIMILARITY,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document and licence found in it: the id, ``licence``, ``similarity`` and ``n_notices``.

    Of overlapping windows of different templates, the one that shares most
    bigrams with its template counts, then the more similar one. ``similarity``
    is the best of the document's notices of that licence and ``n_notices`` their
    number. Null and empty texts have none. Documents with equal ids are reported
    together.
    """
    words = _words(F.col("wording"))
    least_matched = F.ceil(F.size("bigrams") * (least_similarity / (2 - least_similarity)) - 1e-9).cast("int")
    known = (
        docs.sparkSession.createDataFrame(templates if templates is not None else TEMPLATES, "licence string, wording string")
        .select("licence", (F.size(words) - 1).alias("n_pairs"), F.array_distinct(_bigrams(words)).alias("bigrams"))
        .filter(F.size("bigrams") > 0)
        .select("*", least_matched.alias("least_matched"))
    )
    rows = known.collect()  # the given templates
    all_bigrams = sorted({b for t in rows for b in t.bigrams})
    # one constant, so that the plan does not grow with the templates
    constant = F.from_json(F.lit(json.dumps([t.asDict() for t in rows])), ArrayType(known.schema))
    pairs = (
        docs.select(F.col(id_column), F.explode(F.array(_words(F.col(text_column).cast("string")))).alias("words"))
        .select(id_column, F.explode(F.array(_bigrams(F.col("words")))).alias("pairs"))
        .select(id_column, "pairs", F.explode(F.array(
            F.array_compact(F.transform("pairs", lambda pair, i: F.when(pair.isin(all_bigrams), i)))
        )).alias("known"))
        .filter(F.size("known") > 0)
    )
    windows = F.flatten(F.transform(constant, lambda template: _windows(template, least_similarity)))
    found = pairs.select(id_column, F.explode(F.array(F.array_sort(windows))).alias("found")).filter(F.size("found") > 0)
    notices = _apart(F.col("found"), lambda w: F.struct(w["matched"], w["similarity"]))
    return (
        found.select(id_column, F.explode(notices).alias("notice"))
        .groupBy(id_column, F.col("notice.licence").alias("licence"))
        .agg(F.max("notice.similarity").alias("similarity"), F.count("*").alias("n_notices"))
    )
