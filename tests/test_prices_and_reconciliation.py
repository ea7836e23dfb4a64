"""Hand-worked rows for past prices, promotions, restatements, the conversion audit, the
significance of timings and the import of the catalogue export."""

from __future__ import annotations

import datetime as dt
import json
import math
from decimal import Decimal

import pytest

from shoplens.model import SCHEMAS
from shoplens.plans import catalog_store, measures, price_reports, reconciliation
from tests.conftest import make_shop


def day(month: int, n: int) -> dt.date:
    return dt.date(2024, month, n)


@pytest.fixture(scope="module")
def sold_at_changing_prices(spark):
    """Product 1 costs 10, then 6 from 3 to 4 March, then 10 again; product 2 costs 5 from 4 March."""
    tickets = [(n, day(3, n)) for n in range(1, 7)] + [(7, None), (6, day(3, 1))]
    lines = [(1, 1, 1, 1), (2, 2, 1, 1), (3, 3, 1, 4), (3, 3, 1, 4), (4, 4, 1, 3), (5, 5, 1, None), (6, 6, 2, 2),
             (7, 7, 1, 1), (8, None, 1, 1), (9, 3, None, 6)]
    history = [(1, 1, day(2, 1), "10.00"), (2, 1, day(3, 2), "10.00"), (3, 1, day(3, 3), "7.00"),
               (4, 1, day(3, 3), "6.00"), (5, 1, day(3, 4), None), (6, 1, day(3, 5), "10.00"),
               (7, 2, day(3, 4), "5.00"), (8, 2, day(4, 1), "4.00")]
    prices = spark.createDataFrame([(*r[:3], None if r[3] is None else Decimal(r[3]))
                                    for r in history], SCHEMAS["price_history"])
    return make_shop(spark, [(1, "A", None)], [(1, "x", None, None, 1)], tickets, lines), prices


def test_lines_take_the_price_of_their_day(sold_at_changing_prices):
    rows = price_reports.lines_at_sale_price(*sold_at_changing_prices).collect()
    got = {(r.line_id, r.date and r.date.day): (r.sale_price, r.total_price) for r in rows}
    assert len(rows) == len(got)
    assert got == {(1, 1): (10, 10), (2, 2): (10, 10), (3, 3): (6, 24), (4, 4): (6, 18), (5, 5): (10, None),
                   (6, 6): (5, 10), (6, 1): (None, None), (7, None): (None, None), (8, None): (None, None),
                   (9, 3): (None, None)}


def test_price_changes_beside_the_whole_shop(sold_at_changing_prices):
    rows = {r.valid_from.day: r for r in
            price_reports.price_change_uplift(*sold_at_changing_prices, days=2).collect()}
    assert set(rows) == {3, 5}                       # product 2's next price starts after the last ticket
    cut = rows[3]
    assert (cut.old_price, cut.new_price, cut.days_before, cut.days_after) == (10, 6, 2, 2)
    assert (cut.units_before, cut.units_after, cut.uplift) == (2, 7, 3.5)
    assert cut.shop_uplift == pytest.approx((13 / 2) / (4 / 2))      # line 6 also counts on 1 March
    assert (rows[5].units_before, rows[5].units_after, rows[5].uplift) == (7, 0, 0)


def test_promotion_against_the_days_before(sold_at_changing_prices):
    row, = price_reports.promotion_payoff(*sold_at_changing_prices).collect()
    assert tuple(row) == (1, day(3, 3), day(3, 4), 10, 6, 7, 2, 5, 7 * 6 - 2 * 10)
    assert price_reports.promotion_payoff(*sold_at_changing_prices, max_days=1).count() == 0


def test_reports_on_prices_of_a_shop_without_tickets(spark, sold_at_changing_prices):
    empty = make_shop(spark, [], [], [], [(1, 1, 1, 1)])
    prices = sold_at_changing_prices[1]
    assert [r.sale_price for r in price_reports.lines_at_sale_price(empty, prices).collect()] == [None]
    assert price_reports.price_change_uplift(empty, prices).count() == 0
    assert price_reports.promotion_payoff(empty, prices).count() == 0


def test_every_line_has_one_outcome(spark):
    shop = make_shop(spark, [(1, "A", None), (2, "A", None), (3, "a", None)],
                     [(1, "x", None, Decimal("2.00"), 1), (2, "x", None, Decimal("3.00"), 2),
                      (3, "x", None, None, 3), (4, "y", None, Decimal("1.00"), 9)],
                     [(1, day(1, 1)), (1, day(1, 2)), (2, None)],
                     [(1, 1, 1, 5), (1, 1, 1, 5), (2, 1, 2, 1), (3, 1, 3, 4), (4, 1, 4, 2), (5, 2, 1, 1),
                      (6, 1, 77, 1), (7, 1, None, None), (8, None, 2, None)])
    got = {(r.outcome, r.category): (r.lines, r.units, r.revenue)
           for r in reconciliation.document_conversion_audit(shop).collect()}
    assert got == {("overwritten", "A"): (1, 5, 10), ("kept", "A"): (1, 1, 3), ("kept", "a"): (1, 4, 0),
                   ("no_category", None): (1, 2, 2), ("no_ticket", "A"): (2, 1, 2), ("no_product", None): (2, 1, 0)}


def test_lines_recorded_after_the_close_restate_the_month(spark):
    at = lambda *moment: dt.datetime(2024, *moment)
    shop = make_shop(spark, [(1, "A", None)], [(1, "x", None, Decimal("2.50"), 1)], [(1, day(1, 31)), (2, day(12, 1))],
                     [(1, 1, 1, 2, at(2, 5, 23, 59)), (2, 1, 1, 4, at(2, 6, 0, 0)), (3, 2, 1, None, dt.datetime(2025, 1, 6)),
                      (4, 9, 1, 1, at(1, 1))])
    rows = sorted(tuple(r) for r in reconciliation.month_close_restatement(shop).collect())
    assert rows == [(day(1, 1), "A", 2, 6, 5.0, 15.0, 10.0, 1), (day(12, 1), "A", 0, 0, 0.0, 0.0, 0.0, 1)]


def test_significance_counts_ties_half_and_mirrors(spark):
    runs = [("relational", "find", s) for s in (2.0, 3.0, 4.0, None)] + [("document", "find", s) for s in (1.0, 2.0, math.nan)]
    runs += [("relational", "load", 1.0), ("document", "load", math.nan)]
    runs += [(v, "scan", s + x) for v, s in (("relational", 9.0), ("document", 1.0)) for x in range(5)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(runs)], SCHEMAS["measurements"])
    got = {r.operation: r for r in measures.measure_significance(table).collect()}
    assert set(got) == {"find", "scan"}
    find = got["find"]
    assert (find.baseline_runs, find.candidate_runs, find.faster) == (3, 2, None)
    assert find.candidate_faster == pytest.approx(5.5 / 6)
    assert find.z == pytest.approx((5.5 / 6 - 0.5) * math.sqrt(12 * 6 / 6))
    assert got["scan"].faster == "document"
    swapped = {r.operation: r for r in measures.measure_significance(table, "document", "relational").collect()}
    assert swapped["find"].z == -find.z and swapped["scan"].faster == "document"


def test_import_of_the_export(spark, scratch):
    sale = lambda ticket, date, quantity: {"ticket": ticket, "date": date, "quantity": quantity}
    entry = lambda price, *sales: {"description": None, "price": price,
                                   "sales": {str(i): s for i, s in enumerate(sales, 1)}}
    body = lambda position, category, products: json.dumps(
        {"position": position, "category": category, "products": products})
    lines = [(1, body(2, "B", {"z": entry(1.5, sale(5, "2024-2-3", 1), sale(5, "2024-02-30", None))})),
             (2, body(1, "C", {})),
             (3, body(4, "B", {"a": entry(None, sale(4, "2024-01-09", 2)), "z": entry(2, sale(5, "2024-02-01", 7))})),
             (4, "{"),
             (5, body(3, "A", {"z": entry(9.99, sale(5, "2024-03-01", 3), sale(6, "never", 1))}))]
    table = spark.createDataFrame(lines, SCHEMAS["catalog_json"])
    shop = catalog_store.import_catalog(spark, table, scratch)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    assert rows(shop.categories.select("id", "name")) == [(1, "C"), (2, "B"), (3, "A")]
    assert [(r[0], r[1], r[2] and float(r[2]), r[3]) for r in
            rows(shop.products.select("id", "name", "price", "category_id"))] == [
        (1, "a", None, 2), (2, "z", 2.0, 2), (3, "z", 9.99, 3)]
    assert rows(shop.tickets) == [(4, day(1, 9)), (5, day(2, 1)), (6, None)]
    want = [(0, 4, 1, 2), (1, 5, 2, 7), (2, 5, 3, 3), (3, 6, 3, 1)]
    assert rows(shop.ticket_lines.select("id", "sale_id", "product_id", "quantity")) == want
    catalog_store.import_catalog(spark, table.where("line_no = 2"), scratch)      # replaces the whole shop
    latest = catalog_store.imported_shop(spark, scratch)
    assert latest.ticket_lines.count() == 0 and rows(latest.categories.select("id", "name")) == [(1, "C")]
