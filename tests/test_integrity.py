"""Key and reference checks on a shop with planted violations, and the all-or-nothing
checked load."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.operators.integrity import foreign_key_violations
from shoplens.plans import integrity
from tests.conftest import bag, make_shop

# A tiny shop made up for the test.
CATS = [(1, "A", None), (2, "B", None)]
PRODS = [(1, "x", None, Decimal("1.00"), 1), (2, "y", None, Decimal("2.00"), 2)]
TICKETS = [(1, None), (2, None)]
LINES = [(1, 1, 1, 1), (2, 2, 2, 1)]


def test_planted_violations(spark):
    shop = make_shop(spark, CATS + [(3, None, None)],
                     PRODS + [(1, "x", None, Decimal("1.00"), 1), (3, "z", None, None, 9)],
                     TICKETS, LINES + [(3, 9, 2, 1), (3, 9, 2, 1), (4, None, 7, 1)])
    assert bag(integrity.check_primary_key(shop).collect()) == bag(
        [("products", 1, 2), ("ticket_lines", 3, 2)])
    assert bag(integrity.check_not_null(shop).collect()) == [("categories", 3)]
    assert bag(integrity.check_foreign_key(shop).collect()) == bag(
        [("products", "category_id", 3, 9), ("ticket_lines", "sale_id", 3, 9),
         ("ticket_lines", "product_id", 4, 7)])


def test_checked_load_is_all_or_nothing(spark, scratch):
    clean = make_shop(spark, CATS, PRODS, TICKETS, LINES)
    counts = integrity.load_shop_checked(spark, clean, scratch).collect()
    assert len(counts) == 9 and all(r["violations"] == 0 for r in counts)
    assert integrity.stored_shop(spark, scratch).ticket_lines.count() == 2
    # Loading the same rows again repeats every key: nothing is written.
    again = {(r["table_name"], r["rule"]): r["violations"]
             for r in integrity.load_shop_checked(spark, clean, scratch).collect()}
    assert again[("ticket_lines", "primary_key")] == 2
    stored = integrity.stored_shop(spark, scratch)
    for table in ("categories", "products", "tickets", "ticket_lines"):
        assert getattr(stored, table).count() == 2
    # New lines may reference stored parents.
    more = make_shop(spark, [], [], [], [(5, 1, 2, 3)])
    assert all(r["violations"] == 0 for r in integrity.load_shop_checked(spark, more, scratch).collect())
    assert integrity.stored_shop(spark, scratch).ticket_lines.count() == 3


def test_uncommitted_load_folders_are_ignored(spark, scratch):
    clean = make_shop(spark, CATS, PRODS, TICKETS, LINES)
    integrity.load_shop_checked(spark, clean, scratch)
    # A load stopped before its log record: its folder is on disk but not committed.
    spark.createDataFrame([(9, 1, 1, 1, None)], "id BIGINT, sale_id BIGINT, product_id BIGINT, "
                          "quantity INT, recorded_at TIMESTAMP_NTZ") \
        .write.parquet(f"{scratch}/ticket_lines/load=unfinished")
    assert integrity.stored_shop(spark, scratch).ticket_lines.count() == 2


def test_category_name_variants_fold_unicode_blanks_and_case(spark):
    from shoplens.plans.catalogue import category_name_variants
    # Made-up names: a no-break space, a tab, a trailing blank and other letter cases.
    cats = spark.createDataFrame(
        [(1, "Garden", None), (2, "\u00a0garden\t", None), (3, "GARDEN ", None),
         (4, "Crème", None), (5, "crème", None), (6, "Tea", None)],
        "id BIGINT, name STRING, description STRING")
    got = {r["folded"]: (r["ids"], r["names"]) for r in category_name_variants(cats).collect()}
    assert got == {"garden": ([1, 2, 3], sorted(["Garden", "\u00a0garden\t", "GARDEN "])),
                   "crème": ([4, 5], ["Crème", "crème"])}


def test_rows_of_a_frequent_value_are_not_sorted_to_find_missing_ones(spark):
    # Made-up lines: nearly all name product 1, and a few name one that does not exist.
    lines = spark.range(3_000_000).selectExpr(
        "id", "id AS sale_id", "IF(id % 1000000 = 7, -id, 1) AS product_id", "1 AS quantity",
        "CAST(NULL AS TIMESTAMP_NTZ) AS recorded_at")
    products = spark.range(3_000_000).selectExpr("id", "'p' AS name", "'' AS description", "1.00BD AS price", "1L AS category_id")
    shop = make_shop(spark, [(1, "c", None)], [], [], [])
    shop = replace(shop, products=products, tickets=lines.select("id", F.lit(None).cast("date").alias("date")), ticket_lines=lines)
    found = foreign_key_violations(lines, "ticket_lines", "product_id", products)
    counts = integrity.violation_counts(shop)
    assert {r.id for r in found.collect()} == {7, 1_000_007, 2_000_007}
    assert {r.rule: r.violations for r in counts.collect() if r.table_name == "ticket_lines"} == {
        "primary_key": 0, "sale_id": 0, "product_id": 3}
    for df in (found, counts):
        final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert not [x for x in final.splitlines() if "SortMergeJoin" in x and "LeftSemi" in x]
