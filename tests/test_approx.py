"""Approximate and sampled queries stay within their stated error against exact counts."""

from __future__ import annotations

import collections
import math

import pytest

from shoplens.model import load_shop, read_table
from shoplens.plans import approx, line_reports


@pytest.fixture(scope="module")
def lines(spark, odd):
    return read_table(spark, odd, "ticket_lines")


@pytest.fixture(scope="module")
def distinct_rows(lines):
    return lines.distinct().collect()


def test_distinct_tickets_per_product(lines, distinct_rows):
    exact = collections.defaultdict(set)
    for r in distinct_rows:
        if r["product_id"] is not None and r["sale_id"] is not None:
            exact[r["product_id"]].add(r["sale_id"])
    got = {r["product_id"]: r["tickets"]
           for r in approx.approx_distinct_tickets_per_product(lines).collect()}
    assert set(got) == set(exact)
    for p, tickets in exact.items():
        assert got[p] >= 1 and abs(got[p] - len(tickets)) <= math.ceil(0.1 * len(tickets))


def test_heavy_products(lines, distinct_rows):
    t = 0.01
    ids = {r["id"] for r in distinct_rows}
    per = collections.Counter(r["product_id"] for r in distinct_rows if r["product_id"] is not None)
    share = {p: n / len(ids) for p, n in per.items()}
    got = {r["product_id"]: r["share"] for r in approx.approx_heavy_products(lines, t).collect()}
    assert {p for p, s in share.items() if s >= t} <= set(got)
    assert all(share[p] >= t / 2 and abs(s - share[p]) <= t / 10 for p, s in got.items())


def test_ticket_value_quantiles(spark, odd):
    shop = load_shop(spark, odd)
    values = sorted(r["value"] for r in line_reports.ticket_totals(shop).collect())
    got = approx.approx_ticket_value_quantiles(shop).first()
    n = len(values)
    assert got["tickets"] == n
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        ranks = [i + 1 for i, v in enumerate(values) if v == got[name]]
        assert min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, math.ceil(0.005 * n))


def test_sample_is_reproducible_and_unbiased(lines, distinct_rows):
    a = approx.sample_ticket_lines(lines, 0.05, seed=3).collect()
    b = approx.sample_ticket_lines(lines.repartition(5), 0.05, seed=3).collect()
    assert a == b
    assert len({r["id"] for r in a}) == len(a)
    n = len({r["id"] for r in distinct_rows})
    assert abs(len(a) - 0.05 * n) <= 5 * math.sqrt(n * 0.05 * 0.95)
    assert set(a) <= set(distinct_rows)


def test_sample_rejects_bad_fraction(lines):
    with pytest.raises(ValueError):
        approx.sample_ticket_lines(lines, 1.5)


def test_lines_are_not_sorted_by_product_to_find_heavy_ones(spark):
    lines = spark.range(3_000_000).selectExpr("id", "IF(id % 4 = 0, id, 1) AS product_id")
    heavy = approx.approx_heavy_products(lines)
    plan = heavy._jdf.queryExecution().executedPlan().toString()
    assert not [x for x in plan.splitlines() if "SortMergeJoin" in x]
    assert [tuple(r) for r in heavy.collect()] == [(1, 0.75)]
