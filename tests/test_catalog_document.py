"""A catalogue kept as one JSON document gives the same entries however many tasks read it."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from shoplens.sources.catalog_document import read_hierarchy_document


@pytest.fixture()
def range_bytes(spark, request):
    """Read files in byte ranges of the given size."""
    sizes = {"spark.sql.files.maxPartitionBytes": str(request.param), "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def product(n: int, description=None) -> dict:
    return {"description": description, "price": n + 0.5,
            "sales": {str(i): {"ticket": i, "date": "2024-01-02", "quantity": None if i == 2 else i} for i in range(1, n + 1)}}


# Made up for the test: names and descriptions full of JSON's own marks.
CATEGORIES = {
    'Tea {"cups"}': {"a{b": product(3, 'says \\"{'), "c}, \"d\": {": product(0, "}}{{\\"), "é\n{": product(1, "naïve ☕ {")},
    "Empty": {},
    "\\": {"{": product(2), "Categories": product(1, '"Categories": ')},
    "Last": {"x": product(5)},
}


def entries(doc) -> dict:
    return {(r.category, r.product): (r.description, r.price, [tuple(s) for s in r.sales])
            for r in doc.entries(F.col("sales")).collect()}


def expected(categories: dict) -> dict:
    return {(c, name): (p["description"], p["price"],
                        [(int(i), s["ticket"], s["date"], s["quantity"]) for i, s in p["sales"].items()])
            for c, products in categories.items() for name, p in products.items()}


@pytest.mark.parametrize("text", ['{"Other": {}}', "", '{"Categories": {"A": {}'])
def test_documents_without_whole_categories_are_refused(spark, scratch, text):
    with open(f"{scratch}/bad.json", "w", encoding="utf-8") as out:
        out.write(text)
    with pytest.raises(ValueError, match="Categories object"):
        read_hierarchy_document(spark, f"{scratch}/bad.json")
