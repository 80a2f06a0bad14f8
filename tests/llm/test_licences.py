"""Licence texts, headers and notices in documents, against a plain search of all windows."""

from __future__ import annotations

import random
import re

import pytest

from sunfold.llm.licence_texts import OPENINGS_AND_HEADERS, TEMPLATES, WHOLE_LICENCES
from sunfold.llm.licences import scan_licences


def _found(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {(r.doc_id, r.licence): (round(r.similarity, 9), r.n_notices) for r in scan_licences(docs, **options).collect()}


def _pairs(text):
    words = re.sub(r"[\W_]+", " ", text.lower()).split()
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _apart(windows, rank):
    done = []
    for w in windows:
        if not done or w[0] >= done[-1][1]:
            done.append(w)
        elif rank(w) > rank(done[-1]):
            done[-1] = w
    return done


def _plain(texts, templates, least=0.75):
    """Every window that starts at a bigram of the template is compared."""
    result = {}
    for doc, text in enumerate(texts):
        pairs, found = _pairs(text or ""), []
        for licence, wording in templates:
            template, n = set(_pairs(wording)), len(_pairs(wording))
            windows = []
            for start in (i for i, p in enumerate(pairs) if p in template):
                window = set(pairs[start:start + n])
                matched = len(window & template)
                similarity = 2 * matched / (len(window) + len(template))
                if similarity >= least:
                    windows.append((start, min(start + n, len(pairs)), matched, similarity, licence))
            found += _apart(windows, lambda w: w[3])
        for _, _, _, similarity, licence in _apart(sorted(found), lambda w: (w[2], w[3])):
            best, n = result.get((doc, licence), (0, 0))
            result[doc, licence] = (max(best, round(similarity, 9)), n + 1)
    return result


def test_every_template_is_found_as_itself(spark):
    known = WHOLE_LICENCES + OPENINGS_AND_HEADERS
    texts = [f"# ka to mi\n * {re.sub(r' (?=[a-m])', chr(10) + ' * ', wording)}\nso la ti do" for _, wording in known]
    found = _found(spark, texts)
    assert {doc: licence for doc, licence in found} == {i: licence for i, (licence, _) in enumerate(known)}
    assert len(found) == len(known)


def test_notices_inside_and_across_lines(spark):
    found = _found(spark, [
        "Free to use. Released under the MIT License. See the docs.",
        "This work is licensed under the GNU General Public\nLicense, version 2. Thank you.",
        "Released under the MIT License. Licensed under the Apache License, Version 2.0. Released under the MIT License.",
        "The license of a ship is kept under the deck.", "", None, "MIT",
    ])
    assert {k: n for k, (_, n) in found.items()} == {(0, "MIT"): 1, (1, "GPL-2.0-only"): 1, (2, "MIT"): 2, (2, "Apache-2.0"): 1}


@pytest.mark.parametrize("seed", [1, 2])
def test_changed_texts_agree_with_a_plain_search(spark, seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(40):
        words = []
        for _ in range(rng.randrange(1, 4)):
            part = rng.choice(TEMPLATES)[1].split()
            for _ in range(rng.randrange(len(part) // 4 + 1)):
                i = rng.randrange(len(part))
                part[i:i + 1] = rng.choice([[], ["other"], [part[i], "more"], ["of", "the"]])
            words += part + ["ka"] * rng.randrange(3)
        texts.append(" ".join(words))
    assert _found(spark, texts) == _plain(texts, TEMPLATES)


def test_no_templates(spark):
    assert _found(spark, ["Released under the MIT License."], templates=[]) == {}
