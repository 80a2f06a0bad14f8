"""Shared operators checked against brute-force versions on small, odd inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sunfold.operators import assign_ids, keep_last, new_members, union_by_name


def test_keep_last_picks_largest_order_and_keeps_nulls(spark):
    rows = [
        ("a", 1, 5, None), ("a", 1, 9, "late"), ("a", 1, 7, "mid"),
        ("b", 1, None, "no order"), ("b", 1, 2, None),
        ("c", 2, 1, "only"),
    ]
    df = spark.createDataFrame(rows, "city string, day int, seq int, note string")
    got = {(r["city"], r["day"]): (r["seq"], r["note"]) for r in keep_last(df, ["city", "day"], ["seq"]).collect()}
    assert got == {("a", 1): (9, "late"), ("b", 1): (2, None), ("c", 2): (1, "only")}


def test_keep_last_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else f"k{rnd.randint(0, 200)}"  # a third of the rows share one key
        rows.append((key, rnd.randint(0, 50), i, rnd.random()))
    df = spark.createDataFrame(rows, "k string, o int, tie int, v double").repartition(16)
    got = {r["k"]: (r["o"], r["tie"], r["v"]) for r in keep_last(df, ["k"], ["o", "tie"]).collect()}
    want = {}
    for k, o, tie, v in rows:
        if k not in want or (o, tie) > want[k][:2]:
            want[k] = (o, tie, v)
    assert got == want


def test_keep_last_breaks_exact_order_ties_deterministically(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y")], "k string, o int, v string")
    results = {keep_last(df.repartition(n), ["k"], ["o"]).first()["v"] for n in (1, 2, 4)}
    assert results == {"y"}


def test_assign_ids_dense_ordered_nulls_last(spark):
    names = [f"city{i:04d}" for i in range(500)] + ["Zurich", "aarau", None, "Écublens"]
    df = spark.createDataFrame([(n,) for n in names], "name string").repartition(7)
    got = assign_ids(df, [F.col("name").asc_nulls_last()], "id", start_after=10).collect()
    ids = sorted(r["id"] for r in got)
    assert ids == list(range(11, 11 + len(names)))
    by_id = [r["name"] for r in sorted(got, key=lambda r: r["id"])]
    expected = sorted([n for n in names if n is not None], key=lambda s: s.encode("utf-8")) + [None]
    assert by_id == expected


def test_new_members_exact_text_and_null(spark):
    dim = spark.createDataFrame([(1, "Lyon"), (2, "clear sky")], "id long, name string")
    values = spark.createDataFrame([("Lyon",), ("Lyon ",), ("lyon",), (None,), ("clear sky",), (None,)], "v string")
    got = {r["name"] for r in new_members(values, dim, "name").collect()}
    assert got == {"Lyon ", "lyon", None}


def test_union_by_name_aligns_columns(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([("y", 2.0)], "s string, d double")
    got = union_by_name(a, b).orderBy("s").collect()
    assert [tuple(r) for r in got] == [(1, "x", None), (None, "y", 2.0)]
