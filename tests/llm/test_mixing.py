"""Source mixes against targets shared out one source at a time, on documents made up here."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from sunfold.llm.mixing import document_copies, mix_documents

SCHEMA = "doc_id long, text string, source string, size string, copies int, key int, row int"


def documents(texts: list[tuple[str | None, str | None]]) -> list[tuple]:
    return [(i, text, source, "kept", 9, 9, 9) for i, (text, source) in enumerate(texts)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """One source holds most words, one has a few long texts, one needs more copies than allowed, one has no words."""
    pick = random.Random(2)
    texts = [("w " * pick.randint(1, 60), "large") for _ in range(900)]
    texts += [("w\t" * pick.randint(1, 40), pick.choice(["b", "é", "Z", None])) for _ in range(400)]
    texts += [("w\n" * pick.choice([3, 3000]), "long") for _ in range(30)]
    texts += [("only a few words", "tiny"), (None, "tiny"), (" \n", "silent"), ("", "silent"), (None, "silent")]
    return documents(texts)


def shared_out(sizes: dict, weights: tuple, most: int) -> dict:
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    targets, left, words = {}, set(sizes), float(sum(sizes.values()))
    while left:
        share = {name: words * weight[name] / sum(weight[n] for n in left) for name in left}
        over = [name for name in left if share[name] > most * sizes[name]]
        if not over:
            return targets | share
        for name in over:
            targets[name] = float(most * sizes[name])
            words -= targets[name]
            left.remove(name)
    return targets


@pytest.mark.parametrize(("weights", "most"), [((1, 2, 3), 3), ((1,), 1), ((5, 1), 2)])
def test_sources_come_near_their_targets(spark, rows, weights, most):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = document_copies(docs, weights, most).collect()
    assert sorted(r["doc_id"] for r in found) == [r[0] for r in rows]
    source, text = {r[0]: r[2] for r in rows}, {r[0]: r[1] for r in rows}
    sizes, taken = Counter(), Counter()
    for r in found:
        assert r["size"] == len((text[r["doc_id"]] or "").split())
        assert 0 <= r["copies"] <= most
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["size"] * r["copies"]
    targets = shared_out(sizes, weights, most)
    longest = Counter()
    for r in found:
        name = source[r["doc_id"]]
        assert r["source_size"] == sizes[name]
        assert r["target"] == pytest.approx(targets[name])
        longest[name] = max(longest[name], r["size"])
    for name, target in targets.items():  # whole documents are taken, so one document is as near as a mix can promise
        assert abs(taken[name] - target) <= max(0.02 * target, longest[name])
    again = document_copies(docs.repartition(2), weights, most).collect()
    assert sorted(again) == sorted(found)


def test_the_mix_repeats_whole_rows(spark, rows):
    rows = [*rows, rows[0], (None,) * 7]
    docs = spark.createDataFrame(rows, SCHEMA)
    copies = Counter()
    for r in document_copies(docs, (1, 2, 3)).collect():
        copies[r["doc_id"]] += r["copies"]
    mixed = mix_documents(docs, (1, 2, 3))
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert Counter(r["doc_id"] for r in found) == +copies
    assert {tuple(r) for r in found} <= set(rows)


def test_tables_without_words(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert document_copies(nothing, (1, 2)).count() == 0
    assert mix_documents(nothing, (1, 2)).count() == 0
    blank = spark.createDataFrame(documents([(None, "a"), (" ", None)]), SCHEMA)
    assert [(r["target"], r["copies"]) for r in document_copies(blank, (1, 2)).collect()] == [(0.0, 0), (0.0, 0)]
