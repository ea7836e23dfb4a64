"""The catalogue export reader: shape checks on made-up lines, and every document report
against a plain-Python reading of the same export."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest

from shoplens.model import read_table

# Made-up export lines for the shape checks.
GOOD = ('{"position": 3, "category": "Tea", "products": {"Cup": {"description": null, '
        '"price": 2.5, "sales": {"1": {"ticket": 9, "date": "2024-8-3", "quantity": null}}}, '
        '"Pot": {"description": "big", "price": null, "sales": {}}, '
        '"Cup": {"description": "later", "price": 3, "sales": {}}}}')


# Made-up lines that do not have the documented shape.
BAD = [
    None,
    "",
    GOOD[:60],                                                    # truncated
    GOOD + "x",                                                   # text after the object
    GOOD + "]",
    GOOD + "," + GOOD,
    GOOD.replace('"', "'"),                                       # single quotes
    GOOD.replace('"price": 2.5', '"price": "2.5"'),               # price as text
    GOOD.replace('"price": 2.5', '"price": true'),
    GOOD.replace('"price": 2.5', '"price": NaN'),
    GOOD.replace('"price": 2.5', '"price": ' + "9" * 401),        # no finite number
    GOOD.replace('"price": 2.5, ', ""),                           # price missing
    GOOD.replace('"position": 3', '"position": 3.5'),             # position not an integer
    GOOD.replace('"category": "Tea"', '"category": 5'),
    GOOD.replace('"ticket": 9', '"ticket": true'),                # ticket not an integer
    GOOD.replace('"quantity": null', '"quantity": 1.5'),          # quantity not an integer
    GOOD.replace('"quantity": null', '"quantity": 99999999999'),
    GOOD.replace('"sales": {}}}}', '"sales": []}}}'),             # sales not an object
    GOOD.replace('"sales": {}}}}', '"sales": null}}}'),
    "[1, 2]",                                                     # not an object
    "null",
    '{"position": 1, "category": "X"}',                           # products missing
    '{"position": 1, "category": "X", "products": {"Cup": null}}',
]


def _brute_force(rows):
    """Plain-Python merge of the export: lines sorted by position, categories merged by
    text, later product entries replacing earlier ones."""
    cats = {}
    for line_no, body in sorted(rows, key=lambda r: (json.loads(r[1])["position"]
                                                     if _ok(r[1]) else 0, r[0])):
        if not _ok(body):
            continue
        doc = json.loads(body)
        pos = doc["position"]
        cat = cats.setdefault(doc["category"], {"position": pos, "products": {}})
        cat["position"] = min(cat["position"], pos)
        for name, entry in doc["products"].items():
            cat["products"].pop(name, None)
            cat["products"][name] = (pos, entry)
    return cats


def _ok(body):
    """Whether a line has the documented shape, read with Python's own JSON module."""
    def whole(v):
        return type(v) is int
    try:
        doc = json.loads(body)
        return (whole(doc["position"]) and type(doc["category"]) is str and all(
            type(e["description"]) in (str, type(None)) and type(e["price"]) in (int, float, type(None))
            and all(whole(s["ticket"]) and type(s["date"]) is str
                    and (s["quantity"] is None or whole(s["quantity"])) for s in e["sales"].values())
            for e in doc["products"].values()))
    except (ValueError, KeyError, TypeError, AttributeError):
        return False


def _units(entry):
    return sum(s["quantity"] for s in entry["sales"].values() if s["quantity"] is not None)


def _day(text):
    try:
        y, m, d = (int(x) for x in text.split("-"))
        return dt.date(y, m, d)
    except ValueError:
        return None


def test_a_price_too_large_for_the_tables_sets_its_line_aside(spark, scratch):
    from shoplens.plans.catalog_store import import_catalog
    # Made-up lines: the second holds a price that no price column can take.
    body = '{"position": %d, "category": "C%d", "products": {"P": {"description": null, "price": %s, "sales": {}}}}'
    lines = spark.createDataFrame([(1, body % (1, 1, "2.50")), (2, body % (2, 2, "1e11"))], "line_no BIGINT, body STRING")
    shop = import_catalog(spark, lines, scratch)
    assert [(r.name, float(r.price)) for r in shop.products.collect()] == [("P", 2.5)]
    assert [r.name for r in shop.categories.collect()] == ["C1"]
    (aside,) = spark.read.parquet(f"{scratch}/v=*/quarantine.parquet").collect()
    assert (aside.line_no, aside.reason) == (2, "a product's price is too large")
