"""Gapless numbering without a single-partition window, against Python sorting."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.operators.numbering import number_rows


def test_global_numbering_matches_sort(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, 1, 2, 3, 4])) for i in range(3000)]
    df = spark.createDataFrame(rows, "id BIGINT, k INT").repartition(7)
    got = number_rows(df, [F.col("k").asc_nulls_last(), "id"], num_partitions=5)
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[0]))
    assert [(r["id"], r["row_number"]) for r in got.orderBy("row_number").collect()] == \
        [(r[0], i + 1) for i, r in enumerate(want)]


def test_grouped_numbering_with_a_hot_group(spark):
    rnd = random.Random(9)
    rows = [("hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 20)}", i, rnd.randint(0, 50))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "g STRING, id BIGINT, v INT").repartition(6)
    got = {(r["g"], r["id"]): r["n"] for r in
           number_rows(df, ["v", "id"], ["g"], start=0, output="n", num_partitions=8).collect()}
    by_group = {}
    for g, i, v in rows:
        by_group.setdefault(g, []).append((v, i))
    for g, items in by_group.items():
        for n, (_, i) in enumerate(sorted(items)):
            assert got[(g, i)] == n



@settings(max_examples=5, deadline=None)
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-3, 3)),
                     min_size=1, max_size=60),
       parts=st.integers(1, 9))
def test_numbering_property(spark, rows, parts):
    data = [(g, i, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "g STRING, id BIGINT, v INT")
    got = {(r["g"], r["id"]): r["n"] for r in
           number_rows(df, ["v", "id"], ["g"], output="n", num_partitions=parts).collect()}
    for g in {g for g, _, _ in data}:
        ordered = sorted((v, i) for gg, i, v in data if gg == g)
        assert [got[(g, i)] for _, i in ordered] == list(range(1, len(ordered) + 1))


def test_null_groups_are_numbered_and_sized(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2)], "g STRING, v INT")
    got = number_rows(df, ["v"], ["g"], output="n", size="of").collect()
    assert sorted((r["g"] or "", r["v"], r["n"], r["of"]) for r in got) == [
        ("", 1, 1, 2), ("", 3, 2, 2), ("a", 2, 1, 1)]
