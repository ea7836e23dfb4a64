"""A small shop exposing the cases clean data hides: an empty category, a category whose
only product never sold, one name in two categories, a product named like its category,
two lines with the same content, a ticket without lines and dates on both sides of each
end of August.  The expected rows were worked out by hand.

The document reports run on the hierarchical export of the same shop, so they also check
that export and reading it back agree."""

from __future__ import annotations

import datetime as dt

import pytest
from shoplens.plans import exports, table_reports
from tests.conftest import bag, make_shop

D = dt.date


def shop_rows():
    # Made up for the test: a hand-built shop whose reports were worked out by hand.
    categories = [(1, "Audio", "sound"), (2, "Garden", None), (3, "Empty", "no products"),
                  (4, "Tea", "drinks"), (5, "Toys", "unsold")]
    products = [(1, "Speaker", "shelf", 100, 1), (2, "Cable", "indoor", 5, 1),
                (3, "Cable", "outdoor", 8, 2), (4, "Rake", None, 20, 2), (5, "Tea", "leaf", 4, 4),
                (6, "Kite", "red", 12, 5)]
    tickets = [(1, D(2024, 7, 31)), (2, D(2024, 8, 1)), (3, D(2024, 8, 10)), (4, D(2024, 8, 10)),
               (5, D(2024, 8, 31)), (6, D(2024, 9, 1)), (7, D(2024, 12, 31))]
    lines = [(0, 1, 1, 1), (1, 2, 1, 2), (2, 3, 1, 1), (3, 3, 1, 3), (4, 3, 2, 2), (5, 3, 2, 2),
             (6, 4, 3, 1), (7, 5, 1, 1), (8, 6, 1, 1), (9, 6, 5, 5)]
    from decimal import Decimal
    products = [(i, n, d, Decimal(p), c) for i, n, d, p, c in products]
    return categories, products, tickets, lines


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark, *shop_rows())


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_category_units(shop):
    assert bag(table_reports.category_units(shop).collect()) == bag(
        [(13, "Audio"), (1, "Garden"), (5, "Tea")])


def test_product_revenue(shop):
    assert rows(table_reports.product_revenue(shop)) == [
        ("Speaker", 100.0, 9, 900.0), ("Cable", 5.0, 4, 20.0), ("Tea", 4.0, 5, 20.0),
        ("Cable", 8.0, 1, 8.0), ("Kite", 12.0, 0, 0.0), ("Rake", 20.0, 0, 0.0)]


Q3 = [("Audio", "Speaker", 100.0, 3, 300.0, D(2024, 8, 10)),
      ("Audio", "Speaker", 100.0, 1, 100.0, D(2024, 8, 10)),
      ("Audio", "Cable", 5.0, 2, 10.0, D(2024, 8, 10)),
      ("Audio", "Cable", 5.0, 2, 10.0, D(2024, 8, 10)),
      ("Garden", "Cable", 8.0, 1, 8.0, D(2024, 8, 10))]


def test_sales_on_date(shop):
    assert rows(table_reports.sales_on_date(shop, "2024-08-10")) == Q3


def test_product_sales_in_range(shop):
    assert rows(table_reports.product_sales_in_range(shop, "Speaker", "2024-08-01",
                                                     "2024-08-31")) == [
        ("Speaker", 100.0, 2, 200.0, D(2024, 8, 1)),
        ("Speaker", 100.0, 3, 300.0, D(2024, 8, 10)),
        ("Speaker", 100.0, 1, 100.0, D(2024, 8, 10)),
        ("Speaker", 100.0, 1, 100.0, D(2024, 8, 31))]


def test_units_rollup(shop):
    assert rows(table_reports.units_rollup(shop)) == [
        ("Audio", None, 13), ("Audio", "Speaker", 9), ("Audio", "Cable", 4),
        ("Empty", None, 0), ("Empty", None, 0), ("Garden", None, 1), ("Garden", "Cable", 1),
        ("Garden", "Rake", 0), ("Tea", None, 5), ("Tea", "Tea", 5), ("Toys", None, 0),
        ("Toys", "Kite", 0), (None, None, 19)]


def test_units_union(shop):
    assert rows(table_reports.units_union(shop)) == [
        ("Audio", 13), ("Speaker", 9), ("Cable", 5), ("Tea", 5), ("Garden", 1), ("Empty", 0),
        ("Kite", 0), ("Rake", 0), ("Toys", 0)]


def test_units_rollup_on_empty_tables(spark):
    empty = make_shop(spark, [], [], [], [])
    assert rows(table_reports.units_rollup(empty)) == [(None, None, 0)]
    assert table_reports.category_units(empty).count() == 0


def test_repeated_name_in_category_keeps_highest_id(spark):
    categories, products, tickets, lines = shop_rows()
    from decimal import Decimal
    shop = make_shop(spark, categories, products + [(7, "Cable", "spare", Decimal(6), 1)],
                     tickets, lines)
    import json
    bodies = {r["category"]: json.loads(r["body"])
              for r in exports.hierarchy_lines(shop).collect()}
    cable = bodies["Audio"]["products"]["Cable"]
    assert cable == {"description": "spare", "price": 6, "sales": {}}
    assert bodies["Empty"]["products"] == {}
    assert bodies["Garden"]["products"]["Rake"]["description"] is None
    # The product documents keep both Audio cables, by id.
    docs = exports.product_documents(shop).where("category = 'Audio' AND name = 'Cable'")
    assert docs.count() == 2
