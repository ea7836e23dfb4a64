"""Shared fixtures: one local Spark session and the sample table folders."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from shoplens.model import SCHEMAS, Shop

DATA_DIR = os.environ["TEST_DATA_DIR"]
SHOP_TABLE_NAMES = ("categories", "products", "tickets", "ticket_lines", "price_history",
                    "catalog_json", "measurements")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("shoplens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shoplens-ckpt-")))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{DATA_DIR}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{DATA_DIR}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="shoplens-test-")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per table of ``root``."""
    con = duckdb.connect()
    for t in SHOP_TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def norm(v):
    """Comparable form of a value: floats to nine digits, structs and lists as tuples."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list:
    """Rows as a sorted multiset."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def make_shop(spark, categories, products, tickets, lines) -> Shop:
    """A shop built from small row lists (lines may omit recorded_at)."""
    lines = [tuple(r) + (None,) * (5 - len(r)) for r in lines]
    return Shop(spark.createDataFrame(categories, SCHEMAS["categories"]),
                spark.createDataFrame(products, SCHEMAS["products"]),
                spark.createDataFrame(tickets, SCHEMAS["tickets"]),
                spark.createDataFrame(lines, SCHEMAS["ticket_lines"]))
