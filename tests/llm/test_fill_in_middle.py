"""Fill-in-the-middle texts against cuts made with a regular expression, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sunfold.llm.fill_in_middle import MOST_CHUNK, LineCounts, chunk_bounds, fill_in_middle, locate_cuts, possible_ends, restored

SCHEMA = "doc_id long, text string, output string, form string, n int"
LINE = re.compile(r"[^\n]*\n|[^\n]+")


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    source = random.Random(3)
    passage = "".join(source.choice("abcé中😀 \n") for _ in range(9_000))
    texts = [passage, "other start\n" + passage, passage[:5000] + "x" + passage[5000:], passage]
    texts += [None, "", "\n", "\n\n\n", "one line", "one line\n", "two\nlines", "\r\n\r\n", "a\x0bb\x0cc d\n"]
    texts += ["has a <M> marker\nin it", "almost <\nS> a\n<P a marker\n", "z" * 50_000, "line\n" * 20_000]
    return texts


def expected(doc_id: object, text: str | None, moved: int, suffix_first: int) -> tuple:
    text = text or ""
    lines = LINE.findall(text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draw = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    low, high = sorted(d % (len(lines) + 1) for d in draw[:2])
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= moved:
        return len(lines), "plain", None, None, text
    if draw[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("moved", "suffix_first"), [(100, 50), (60, 0), (100, 100), (0, 50)])
def test_texts_are_cut_between_lines_and_restored(spark, texts, moved, suffix_first):
    rows = [(i, text, "kept", "k", 1) for i, text in enumerate(texts * 3)] + [(None, "a\nb\n", "", "", 0)] + [(0, texts[0], "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = fill_in_middle(docs, moved, suffix_first)
    found = found.withColumn("text", restored(found["output"], found["form"])).collect()
    want = [(i, *expected(i, text, moved, suffix_first), text or "") for i, text, *_ in rows]
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_an_empty_table_gives_no_texts(spark):
    found = fill_in_middle(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    assert found.count() == 0


def test_every_cut_of_a_text_is_found(texts):
    text = texts[0]
    lines = LINE.findall(text)
    draws = np.arange(len(lines) + 1)
    counts, (places,) = locate_cuts(pa.array([text] * len(draws)), [draws], LineCounts())
    assert set(counts) == {len(lines)}
    assert places == [len("".join(lines[:cut])) for cut in draws]


def test_shared_passages_give_shared_chunks():
    source = np.random.default_rng(1)
    passage = source.integers(97, 123, 40_000, np.uint8)
    other = np.concatenate([source.integers(97, 123, 777, np.uint8), passage])

    def chunks_of(data: np.ndarray) -> list[bytes]:
        bounds = chunk_bounds(possible_ends(data), 0, len(data))
        assert bounds[0] == 0 and bounds[-1] == len(data)
        assert all(0 < b - a <= MOST_CHUNK for a, b in zip(bounds, bounds[1:], strict=False))
        return [data[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]

    ours, theirs = chunks_of(passage), chunks_of(other)
    assert len(set(ours) & set(theirs)) > 0.8 * len(ours)
