"""Optional behaviours: orphan handling, duplicate names in the document summary, rollup
levels, renumbered collections, display formats and the single-document reader."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from shoplens.operators.nesting import product_documents
from shoplens.plans import exports, table_reports
from tests.conftest import make_shop
from tests.test_edge_fixture import shop_rows


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark, *shop_rows())


def test_orphans_raise_only_when_asked(spark):
    categories, products, tickets, lines = shop_rows()
    orphaned = make_shop(spark, categories, products, tickets, lines + [(10, None, 1, 2)])
    assert product_documents(orphaned).count() == 7
    with pytest.raises(ValueError):
        product_documents(orphaned, on_orphan="error")
    product_documents(make_shop(spark, *shop_rows()), on_orphan="error")


def test_rollup_levels(shop):
    got = [(r["category"], r["product"], r["level"])
           for r in table_reports.units_rollup(shop, with_level=True).collect()
           if r["category"] in ("Empty", None)]
    assert got == [("Empty", None, "product"), ("Empty", None, "category"), (None, None, "total")]


def test_renumbered_collections(spark, shop, scratch):
    out = exports.export_collections_json(spark, shop, scratch, renumber=True)
    sales = out.where("collection = 'Sales'").orderBy("doc_id").collect()
    assert [r["doc_id"] for r in sales] == list(range(1, 8))
    assert [r["id"] for r in sales] == list(range(1, 8))
    assert json.loads(sales[0]["record"]) == {"date": "2024-07-31"}
    rake = json.loads(out.where("collection = 'Products' AND id = 4").first()["record"])
    assert rake == {"name": "Rake", "description": None, "price": 20, "category_id": 2}


def test_sql_runner_binds_parameters(spark, shop):
    from shoplens.plans import sql
    got = sql.sql_query(spark, shop, "SELECT name FROM products WHERE price > :min ORDER BY name",
                        {"min": 50}).collect()
    assert [r["name"] for r in got] == ["Speaker"]
    on_day = sql.sql_query(spark, shop, sql.UNITS_ON_DAY_SQL, {"day": dt.date(2024, 8, 10)})
    assert sorted(tuple(r) for r in on_day.collect()) == [("Audio", 8, 4), ("Garden", 1, 1)]
