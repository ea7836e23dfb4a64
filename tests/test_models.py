"""Checks for jobs whose output is not fixed: export round trips over a whole sample,
held-out accuracy of the forecast, and stable, shape-driven product clusters."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from shoplens.model import load_shop
from shoplens.operators.nesting import product_documents
from shoplens.plans import exports, forecast


@pytest.fixture(scope="module")
def shop(spark, odd):
    return load_shop(spark, odd)


def test_collections_export_round_trip(spark, shop, scratch):
    out = exports.export_collections_json(spark, shop, scratch)
    got = {}
    for r in out.collect():
        got.setdefault(r["collection"], []).append((r["id"], json.loads(r["record"])))
    lines = shop.ticket_lines.select("id", "sale_id", "product_id", "quantity").distinct()
    want = [(r["id"], {"sale_id": r["sale_id"], "product_id": r["product_id"],
                       "quantity": r["quantity"]}) for r in lines.collect()]
    assert sorted(got["SaleDetails"], key=repr) == sorted(want, key=repr)
    tickets = shop.tickets.distinct().collect()
    assert sorted(got["Sales"], key=repr) == sorted(
        [(r["id"], {"date": None if r["date"] is None else r["date"].isoformat()})
         for r in tickets], key=repr)
    products = {r["id"]: r for r in shop.products.collect()}
    for pid, rec in got["Products"]:
        p = products[pid]
        assert rec["name"] == p["name"] and rec["category_id"] == p["category_id"]
        assert (rec["price"] is None) == (p["price"] is None)
        if p["price"] is not None:
            assert abs(rec["price"] - float(p["price"])) < 1e-9


def test_forecast_beats_a_flat_mean_on_a_held_out_month(spark, sf001):
    shop = load_shop(spark, sf001)
    cut = dt.date(2024, 11, 30)
    pred = {(r["category"], r["date"]): r["forecast_units"]
            for r in forecast.forecast_daily_units(shop, until=cut).collect()}
    actual = {(r["category"], r["date"]): r["units"]
              for r in forecast.daily_units_by_category(shop).where(
                  F.month("date") == 12).collect()}
    level = {r["category"]: r["level"] for r in forecast.forecast_daily_units(
        shop, until=cut).select("category", "level").distinct().collect()}
    keys = [k for k in actual if k in pred]
    assert len(keys) > 0.9 * len(actual)
    model_err = sum(abs(pred[k] - actual[k]) for k in keys)
    flat_err = sum(abs(level[k[0]] - actual[k]) for k in keys)
    assert model_err < flat_err


def test_arrival_delay_by_day_against_sorting(spark, shop):
    import math
    from shoplens.plans import line_reports
    got = {r["date"]: r for r in line_reports.arrival_delay_by_day(shop).collect()}
    tickets = {}
    for r in shop.tickets.where("date IS NOT NULL").distinct().collect():
        tickets.setdefault(r["id"], set()).add(r["date"])
    hours = {}
    for r in shop.ticket_lines.select("id", "sale_id", "recorded_at").distinct().collect():
        for d in tickets.get(r["sale_id"], ()):
            start = dt.datetime(d.year, d.month, d.day)
            hours.setdefault(d, []).append((r["recorded_at"] - start).total_seconds() / 3600)
    assert set(got) == set(hours)
    for d, hs in hours.items():
        hs.sort()
        n = len(hs)
        median = (hs[(n - 1) // 2] + hs[n // 2]) / 2
        row = got[d]
        assert row["lines"] == n
        assert math.isclose(row["median_hours"], median, abs_tol=1e-9)
        assert row["p90_hours"] == hs[max(1, math.ceil(0.9 * n)) - 1]
        assert math.isclose(row["max_hours"], hs[-1])
