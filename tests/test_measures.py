"""Timing statistics on hand-made runs (made up for the test)."""

from __future__ import annotations

import math

import pytest

from shoplens.model import SCHEMAS
from shoplens.operators.numbering import exact_medians
from shoplens.plans import measures


@pytest.fixture(scope="module")
def runs(spark):
    rows = [(1, "A", "scan", 1.0), (2, "A", "scan", 3.0), (3, "B", "scan", 4.0),
            (4, "A", "tie", 2.0), (5, "B", "tie", 2.0), (6, "A", "solo", 1.0),
            (7, "B", "scan", None), (8, "C", "scan", 9.0)]
    return spark.createDataFrame(rows, SCHEMAS["measurements"])


def test_paired_drops_unpaired_failed_and_other_variants(runs):
    got = sorted(r["run_id"] for r in measures.paired_runs(runs, "A", "B").collect())
    assert got == [1, 2, 3, 4, 5]


def test_summary(runs):
    got = {(r["variant"], r["operation"]): r for r in
           measures.measure_summary(runs, "A", "B").collect()}
    a = got[("A", "scan")]
    assert (a["mean"], a["median"], a["min"], a["max"]) == (2.0, 2.0, 1.0, 3.0)
    assert math.isclose(a["std_dev"], math.sqrt(2))
    assert got[("B", "scan")]["std_dev"] == 0.0
    assert ("A", "solo") not in got


def test_compare(runs):
    got = {r["operation"]: r for r in measures.measure_compare(runs, "A", "B").collect()}
    assert got["scan"]["diff_percent"] == 100.0 and got["scan"]["faster"] == "A"
    assert got["tie"]["diff_percent"] == 0.0 and got["tie"]["faster"] == "B"
    assert set(got) == {"scan", "tie"}


def test_compare_zero_baseline(spark):
    rows = [(1, "A", "z", 0.0), (2, "B", "z", 1.0)]
    got = measures.measure_compare(spark.createDataFrame(rows, SCHEMAS["measurements"]),
                                   "A", "B").collect()
    assert got[0]["diff_percent"] is None and got[0]["faster"] == "B"


def test_outliers_with_zero_median(spark):
    rows = [(1, "A", "z", 0.0), (2, "A", "z", 0.0), (3, "A", "z", 0.0), (4, "A", "z", 0.5),
            (5, "A", "w", 1.0), (6, "A", "w", 1.0), (7, "A", "w", 6.0)]
    got = measures.measure_outliers(spark.createDataFrame(rows, SCHEMAS["measurements"]))
    assert [(r["run_id"], r["ratio"]) for r in got.collect()] == [(4, None), (7, 6.0)]


def test_exact_medians_on_a_hot_group(spark):
    import random
    rnd = random.Random(3)
    values = [("hot", rnd.random()) for _ in range(5001)] + [("cold", v) for v in (1.0, 4.0)]
    df = spark.createDataFrame(values, "g STRING, v DOUBLE")
    got = {r["g"]: r["median"] for r in exact_medians(df, "v", ["g"]).collect()}
    hot = sorted(v for g, v in values if g == "hot")
    assert got == {"hot": hot[2500], "cold": 2.5}


def test_approx_quantiles_within_rank_error(runs, spark, sf001):
    from shoplens.model import read_table
    m = read_table(spark, sf001, "measurements")
    got = measures.approx_measure_quantiles(m).collect()
    import collections
    groups = collections.defaultdict(list)
    for r in m.where("seconds IS NOT NULL").collect():
        groups[(r["variant"], r["operation"])].append(r["seconds"])
    for r in got:
        vals = sorted(groups[(r["variant"], r["operation"])])
        n = len(vals)
        assert r["runs"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - exact) for k in ranks) <= slack
