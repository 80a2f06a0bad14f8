"""The corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunfold.llm.components import connected_components
from sunfold.llm.decontamination import best_distance, drop_contaminated, find_benchmark_items
from sunfold.llm.language_id import identify_languages, train_languages
from sunfold.llm.language_model import score_documents
from sunfold.llm.licences import scan_licences
from sunfold.llm.near_duplicates import _sketch_links, _unsettled, drop_near_duplicates, near_duplicate_groups
from sunfold.llm.packing import pack, pack_documents
from sunfold.llm.personal_data import find_personal_data, mask_personal_data, pattern_spans, train_span_field
from sunfold.llm.quality import RULES, Rule, judge_quality, measure, order_rules
from sunfold.llm.token_counts import count_tokens
from sunfold.llm.token_shards import compress, expand, expansion_lengths, pack_symbols, read_documents, unpack_symbols, write_shards
from sunfold.llm.tokenizing import TextEncoder

SCHEMA = "doc_id long, text string, lang string, kept string, id string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = {"north": ["ka", "to", "mi", "ren", "shu"], "south": ["blo", "ver", "ast", "quo", "ing"]}


def sentence(source: random.Random, language: str, words: int) -> str:
    return " ".join("".join(source.choices(SYLLABLES[language], k=source.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Texts in two made-up languages with copies, edits and odd rows; columns that clash with internal names."""
    source = random.Random(5)
    texts = [(sentence(source, name, source.randint(1, 120)), name) for _ in range(25) for name in SYLLABLES]
    base = texts[4][0] + " " + sentence(source, "north", 80)
    changed = base.split()
    changed[40] = "other"
    texts += [(base, "north"), (base.upper(), "north"), (" ".join(changed), "north"), (base + " tail", None)]
    texts += [(None, "north"), ("", "south"), (" \n\t ", None), ("…", None), ("word", "south"), ("a b  c \n d<|endoftext|> e", None)]
    texts += [("x" * 50_000, None), ("ka to mi " * 9_000, "north"), ("12 34", None), ("Release 2 ###\nsame line\nsame line\n" * 3, None)]
    found = [(i * 3, t, name, "k", "i", "r") for i, (t, name) in enumerate(texts)]
    return found + [found[0], (None, texts[1][0], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encoded(rows, tokenizer_path) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [(r[0], tokenizer.encode(r[1] or "", add_special_tokens=False).ids) for r in rows]


def words_of(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def test_token_counts_equal_whole_text_encoding(docs, nothing, rows, encoded, tokenizer_path):
    found = Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_path).collect())
    assert found == Counter((i, len((r[1] or "").encode()), len(ids)) for r, (i, ids) in zip(rows, encoded, strict=True))
    assert count_tokens(nothing, tokenizer_path).count() == 0


def test_shards_give_back_every_document_in_order(docs, nothing, spark, encoded, tokenizer_path, workdir):
    write_shards(docs, f"{workdir}/shards", tokenizer_path, end_id=0)
    found = sorted(read_documents(spark, f"{workdir}/shards").collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, r.ids) for r in found) == Counter((i, np.array([*ids, 0], "<u4").tobytes()) for i, ids in encoded)
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    order = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert order == sorted(order)
    write_shards(nothing, f"{workdir}/none", tokenizer_path)
    assert read_documents(spark, f"{workdir}/none").count() == 0


def test_ids_gathered_from_pieces_equal_whole_text_encoding(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    # made-up texts with odd blanks, special strings and letters of several bytes
    parts = ["a", "b ", "  ", "\n", "é", " ", "1", "'s", "\t", "中", "\u200b", "\x85", "Ġ", "<|endoftext|>"]
    draw = random.Random(3)
    texts = [None, "", " ", "a b", *("".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(2000))]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
    assert found == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_pair_replacement_round_trip_and_random_access():
    source = np.random.default_rng(3)
    ids = np.concatenate([source.integers(0, 5, 5000), np.zeros(300, int), source.integers(0, 50_000, 500)]).astype(np.uint32)
    starts = np.array([0, 0, 7, 1000, 5100, 5800])
    symbols, rules, passes, at = compress(ids, starts)
    assert len(symbols) < 0.6 * len(ids)
    packed, width = pack_symbols(symbols)
    bounds = [*at, len(symbols)]
    for first, last, a, b in zip(starts, [*starts[1:], len(ids)], bounds, bounds[1:], strict=False):
        assert (expand(unpack_symbols(packed, width, a, b), rules, passes) == ids[first:last]).all()
    lengths = expansion_lengths(rules, passes)
    assert lengths[symbols[symbols >= passes[0]] - passes[0]].sum() + (symbols < passes[0]).sum() == len(ids)


def test_words_are_encoded_once_for_all_marks_that_end_them(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    texts = ["so kalo, kalo. kalo; kalo: kalo! kalo? kalo", "so kalo,, kalo.. kalo.\n kalé, 12, , .", "kalo, so mira."]
    whole = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert list(encoder.encode(pa.array(texts))) == whole
    remembered = encoder._pieces.to_pylist()
    assert remembered.count("kalo") == 1 and not {"kalo,", "kalo.", "kalo?", "mira."} & {*remembered}


def test_packing_covers_each_id_once(docs, nothing, encoded, tokenizer_path):
    found = pack_documents(docs, tokenizer_path, end_id=1, length=256, group_documents=20).collect()
    assert sum(r.length for r in found) == sum(len(ids) + 1 for _, ids in encoded)
    whole = {i: np.array([*ids, 1], "<u4").tobytes() for i, ids in encoded}
    assert all(r.ids == whole[r.doc_id][4 * r.start : 4 * (r.start + r.length)] for r in found if r.doc_id is not None)
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]]
        assert sum(n for _, n in parts) <= 256
    assert pack_documents(nothing, tokenizer_path).count() == 0


def test_first_fit_decreasing_matches_a_plain_search():
    source = random.Random(2)
    sizes = [source.randint(1, 100) for _ in range(300)]
    free: list[int] = []
    wanted = {}
    for i in sorted(range(300), key=lambda i: -sizes[i]):
        at = next((b for b, f in enumerate(free) if f >= sizes[i]), len(free))
        if at == len(free):
            free.append(100)
        wanted[i] = (at, 100 - free[at])
        free[at] -= sizes[i]
    assert pack(sizes, 100) == [wanted[i] for i in range(300)]


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 199)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)} | {200: 199}


def test_near_duplicates_equal_all_pairs(docs, nothing, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    ids = [i for i in sets if i is not None]
    group = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicate_groups(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.n_shingles == len(sets[r.doc_id])
        assert (r.component_id, r.kept) == ((None, True) if r.doc_id is None else (group[r.doc_id], group[r.doc_id] == r.doc_id))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*set(group.values()), None])
    assert near_duplicate_groups(nothing).count() == 0


def test_near_copies_of_a_frequent_line_are_found(spark):
    source = random.Random(4)
    texts = []
    for _ in range(10):
        line = sentence(source, "north", 8)
        texts += [line, line + " more"]
        texts += [f"{line} {sentence(source, 'south', source.randint(12, 30))}" for _ in range(500)]
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    groups = {r.doc_id: r.component_id for r in found}
    assert all(groups[i + 1] == i for i in range(0, len(texts), 502))


def test_crowded_lists_and_large_groups_equal_all_pairs(spark, monkeypatch):
    """Texts that share a passage, and near copies of one text that are partly alike only by way of others."""
    monkeypatch.setattr("sunfold.llm.near_duplicates.BLOCK_DOCUMENTS", 8)
    source = random.Random(11)
    passage = sentence(source, "north", 40)
    texts = [f"{passage} {sentence(source, 'south', source.randint(1, 60))}" for _ in range(60)]
    texts += [text + " tail" for text in texts[:10]]
    words = sentence(source, "south", 90).split()
    for step in range(50):
        changed = list(words)
        for place in range(step // 3):
            changed[place * 5] = f"new{place}"
        texts.append(" ".join(changed) + f" {step}")
    sets = []
    for text in texts:
        parts = text.lower().split()
        sets.append({tuple(parts[i : i + 5]) for i in range(len(parts) - 4)})
    group = list(range(len(texts)))
    for i, ours in enumerate(sets):
        for j, theirs in enumerate(sets[:i]):
            if 100 * len(ours & theirs) >= 75 * len(ours | theirs):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert sorted((r.doc_id, r.component_id) for r in near_duplicate_groups(docs).collect()) == list(enumerate(group))


def test_lists_whose_texts_are_all_linked_are_settled(spark):
    compared = spark.createDataFrame(
        [("a", 0.4, [(1, 2), (2, 3)]), ("b", 0.5, [(1, 2)]), ("c", 0.1, [(2, 5)]), ("d", 0.9, [(2, 3)])],
        "name string, estimate double, lists array<struct<key long, at int>>",
    )
    assert sorted(map(tuple, _unsettled(compared).select("key", "at", "name").collect())) == [(2, 3, "a"), (2, 5, "c")]


def test_sketches_estimate_the_similarity_of_short_texts(spark, monkeypatch):
    monkeypatch.setattr("sunfold.llm.near_duplicates.CELL_SIMILARITY", 0.5)
    source = random.Random(3)
    texts = []
    for _ in range(60):
        words = sentence(source, "north", 60).split()
        texts += [" ".join(words), " ".join([*words[:-1], *sentence(source, "south", 13).split()])]
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id // 2 * 2 for r in found)


def test_benchmark_items_are_found_with_edits_only_up_to_the_budget(spark, docs, nothing):
    source = random.Random(8)
    items = [(i, sentence(source, "south", 30).capitalize() + ".") for i in range(4)]
    near = items[1][1].replace("ver", "vr", 2)
    far = items[2][1].replace("ast", "zzz")
    texts = [(1000, f"start {items[0][1].upper()} end"), (1001, f"ka to. {near} mi"), (1002, f"ka {far} to"), (1003, items[3][1][:60])]
    mixed = docs.select("doc_id", "text").unionByName(spark.createDataFrame(texts, "doc_id long, text string"))
    benchmark = spark.createDataFrame([*items, (9, None), (10, "word")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in find_benchmark_items(mixed, benchmark).collect()} == {(1000, 0, 0), (1001, 1, 2)}
    left = drop_contaminated(mixed, benchmark)
    assert left.count() == mixed.count() - 2
    assert find_benchmark_items(nothing, benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_bit_parallel_distance_equals_the_table():
    source = random.Random(4)
    for _ in range(200):
        a, b = ("".join(source.choices("abc", k=source.randint(n, 90))) for n in (1, 0))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j - 1] + (x != y), before[j] + 1, row[-1] + 1))
        assert best_distance(a, b) == min(row)


def test_languages_are_told_apart_on_held_out_texts(docs, nothing, spark):
    source = random.Random(11)
    test = [(i, sentence(source, name, 6), name) for i, name in enumerate([*SYLLABLES] * 40)]
    model = train_languages(docs)
    found = identify_languages(spark.createDataFrame(test, "doc_id long, text string, truth string"), model).collect()
    assert sum(r.lang_pred == r.truth for r in found) >= 78
    assert all(0 <= r.score <= 1 for r in found)
    odd = {r.text: r.lang_pred for r in identify_languages(docs, model).collect()}
    assert odd[None] == odd[""] == odd["12 34"] == "und"
    assert {r.lang_pred for r in identify_languages(docs, train_languages(nothing)).collect()} == {"und"}
    assert identify_languages(nothing, model).count() == 0


def test_likelihoods_equal_counts_and_the_network_learns(docs, nothing, rows):
    found = score_documents(docs, docs).collect()
    counts = Counter(w for r in rows for w in [*words_of(r[1]), None])
    total, distinct = sum(counts.values()), len(counts)
    wanted = Counter()
    for r in rows:
        tokens = [*words_of(r[1]), None]
        wanted[r[0], len(tokens), round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens), 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 4)) for r in found) == wanted
    assert all(r.n_known == r.n_tokens and r.train_tokens == total and r.score < 0 for r in found)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert score_documents(nothing, docs).count() == 0
    assert score_documents(docs, nothing).count() == len(rows)


def test_likelihoods_learn_from_all_texts_beside_a_very_long_one(spark):
    from pyspark.sql import functions as F

    source = random.Random(8)
    cycle = " ".join(SYLLABLES["south"] + SYLLABLES["north"])
    # the first id by hash has a text of 500,000 words in random order; all others repeat one cycle
    first = spark.range(800).orderBy(F.xxhash64(F.col("id").cast("string"))).first().id
    texts = [(i, " ".join(source.choices("abcdefghij", k=500_000)) if i == first else " ".join([cycle] * 25)) for i in range(800)]
    found = score_documents(spark.createDataFrame([(0, cycle)], "doc_id long, text string"), spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).first()
    assert found.score > found.base_score + 4


def test_personal_data(spark, docs, nothing):
    # addresses, numbers and credentials made up for this test
    secret = "".join(random.Random(1).choices("0123456789abcdef", k=40))
    texts = [
        (1, f'write to jo.n@mail.example.com from 10.2.30.4, token = "{secret}" now'),
        (2, "call +1 (702) 555-0142 or pay 4111 1111 1111 1111 in version 2.0"),
        (3, "a@b 1.2.3.400 4111 1111 1111 1112 +12 @ nothing here"),
        (4, None),
    ]
    more = [(10 + i, f'ka token = "{random.Random(i).getrandbits(160):040x}" to mi {i}') for i in range(30)]
    made = spark.createDataFrame(texts + more, "doc_id long, text string")
    field = train_span_field(made)
    found = {r.doc_id: r for r in find_personal_data(made, field).collect()}
    assert [s.kind for s in found[1].spans] == ["email", "ip", "secret"]
    assert texts[0][1][found[1].spans[2].start : found[1].spans[2].end] == secret
    assert [s.kind for s in found[2].pattern_spans] == ["card", "phone"]
    assert found[3].pattern_spans == found[4].spans == []
    masked = {r.doc_id: r.text for r in mask_personal_data(made, field).collect()}
    assert masked[1] == 'write to <email> from <ip>, token = "<secret>" now'
    assert masked[4] is None
    assert find_personal_data(docs, field).count() == docs.count()
    assert mask_personal_data(nothing, train_span_field(nothing)).columns == nothing.columns


def test_long_windows_are_searched_in_parts(spark, docs):
    """Made-up addresses and cards in a long text of numbers, where all of it is one window."""
    from sunfold.llm.personal_data import all_spans, masked, parts

    covered = list(parts(10, 30_000))
    assert covered[0][0] == covered[0][2] == 10 and covered[-1][1] == covered[-1][3] == 30_000
    assert all(a[3] == b[2] and a[1] - b[0] > 0 for a, b in zip(covered, covered[1:], strict=False))
    source = random.Random(4)
    pieces = [str(source.randint(0, 99_999)) for _ in range(6000)]
    pieces[3000], pieces[5500] = "4111 1111 1111 1111", "someone@example.org"
    text = " ".join(pieces)
    base, every = all_spans(text, train_span_field(docs))
    assert base == pattern_spans(text) and set(base) <= set(every)
    assert ("email", text.index("someone"), text.index(".org") + 4) in base
    for kind, a, b in set(every) - set(base):
        assert not [other for other in every if other != (kind, a, b) and other[1] < b and a < other[2]]
    assert "someone@" not in masked(text, every) and "<email>" in masked(text, every)


def test_short_benchmark_items_are_whole_words(spark):
    texts = [(1, "so: What is 7 times 8? ok"), (2, "whatever is 7 times 80"), (3, "what is 7 times 8"), (4, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is 7 times 8?"), (2, "?!"), (3, None)], "item_id long, text string")
    found = find_benchmark_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.edits, r.item_chars) for r in found) == [(1, 1, 0, 17), (3, 1, 0, 17)]


def test_patterns_take_linear_time_on_long_runs():
    assert pattern_spans("7" * 200_000 + " " + "a." * 100_000 + "@") == []


def test_quality_measures_equal_a_plain_count(docs, nothing, rows):
    wanted = Counter()
    for i, text, *_ in rows:
        text = text or ""
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        seen = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        covered = {p for k in range(len(w) - 4) if seen[tuple(w[k : k + 5])] > 1 for p in range(k, k + 5)}
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        symbols = sum(c in "#*$%&|<>" for c in text)
        wanted[i, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered), failed] += 1
    found = judge_quality(docs).collect()
    assert Counter(tuple(r)[:7] for r in found) == wanted
    assert not any(r.kept and r.base_failed for r in found)
    assert judge_quality(nothing).count() == 0


def test_the_cascade_keeps_what_no_rule_rejects(spark, docs):
    """Each rule alone, against the cascade; whatever their order, the same texts stay."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    measured = measure(texts.union(spark.createDataFrame([(9001, "LOUD WORDS " * 20), (9002, "- a\n" * 30), (9003, "so ... \n" * 30)], "doc_id long, text string")))
    rejected = {r.doc_id for rule in RULES for r in measured.filter(rule.rejects()).select("doc_id").collect()}
    found = judge_quality(measured.select("doc_id", "text")).collect()
    assert {r.doc_id for r in found if not r.kept and not r.base_failed} == rejected - {r.doc_id for r in found if r.base_failed}
    assert all(r.kept != (r.base_failed or r.doc_id in rejected) for r in found)


def test_rules_that_reject_more_for_their_cost_come_first(spark, monkeypatch):
    monkeypatch.setattr("sunfold.llm.quality.rule_costs", lambda sample, rules: {"dear": 9.0, "cheap": 1.0, "same": 1.1, "other": 1.0})
    sample = spark.range(100)
    rules = [Rule("dear", lambda: F.col("id") < 90), Rule("same", lambda: F.col("id") < 59), Rule("other", lambda: F.col("id") >= 95),
             Rule("cheap", lambda: F.col("id") < 60)]
    # once "cheap" is done, "same" has nothing left to reject
    assert [rule.name for rule in order_rules(sample, rules)] == ["cheap", "other", "dear", "same"]


def test_licence_notices(spark, docs, nothing):
    texts = [(1, "ka to\nReleased under the MIT license!\nmi"), (2, "LICENSED UNDER*** the Apache License, Version 2.0"), (3, "the license of a ship")]
    found = scan_licences(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.n_notices) for r in found} == {(1, "MIT", 1), (2, "Apache-2.0", 1)}
    assert scan_licences(docs).count() == 0
    assert scan_licences(nothing).count() == 0


def test_pipeline_stages_accept_odd_rows(spark, docs, nothing, workdir):
    import corpus_pipeline

    benchmark = [(1, "a made-up benchmark item that is long enough to be searched for")]
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    for table in (docs, nothing):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, table, workdir)
            assert kept.columns == table.columns
            assert kept.count() <= table.count()
        corpus_pipeline.STAGES[-1][1](spark, table, workdir).count()


def test_held_out_rule_matches_the_python_crc32(spark):
    from pyspark.sql import functions as F

    found = spark.range(50).select("id", F.crc32(F.col("id").cast("string")).alias("c")).collect()
    assert all(r.c == zlib.crc32(str(r.id).encode()) for r in found)


def joined_rows(df) -> list[int]:
    """Runs ``df`` and tells how many rows came out of each join."""
    df.collect()

    def below(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return below(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return below(node.plan())
        own = [node.metrics().apply("numOutputRows").value()] if "Join" in node.nodeName() else []
        return own + [n for i in range(node.children().size()) for n in below(node.children().apply(i))]

    return below(df._jdf.queryExecution().executedPlan())


def test_texts_in_many_lists_meet_their_sketch_once(spark):
    sketch = list(range(32))
    classes = spark.createDataFrame([(bytes([i]), sketch) for i in range(5)], "name binary, sketch array<int>")
    members = [(key, 3, 1, bytes([i])) for key in range(20) for i in range(5)]
    links = _sketch_links(spark.createDataFrame(members, "key long, size long, at int, name binary"), classes)
    assert max(joined_rows(links)) <= 5
    assert {bytes(n) for r in links.collect() for n in (r.a, r.b)} == {bytes([i]) for i in range(5)}


def test_remembered_pieces_take_little_memory(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    pieces = 50_000
    texts = pa.array([" ".join(f"w{i}x" for i in range(at, at + 1000)) for at in range(0, pieces, 1000)])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    for _ in encoder.encode(texts):
        pass
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 100 * pieces
