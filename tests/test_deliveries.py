"""Loads that run at the same time, and checked loads that read little of a large store."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from shoplens.model import SCHEMAS, read_table
from shoplens.plans import deliveries, integrity
from shoplens.sources import commits
from tests.conftest import DATA_DIR, bag, duck, make_shop


def test_a_log_number_is_taken_once(spark, scratch):
    with ThreadPoolExecutor(8) as pool:
        taken = list(pool.map(lambda i: commits.enter(spark, scratch + "/log", 1, {"by": i}), range(16)))
    assert sum(taken) == 1
    assert commits.entries(spark, scratch + "/log") == [{"version": 1, "by": taken.index(True)}]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_deliveries_sent_twice_at_once_are_stored_once(spark, scratch, sample):
    lines = read_table(spark, f"{DATA_DIR}/{sample}", "ticket_lines")
    log = deliveries.load_deliveries_at_once(spark, lines, scratch).collect()
    totals = duck(f"{DATA_DIR}/{sample}").execute(deliveries.LOAD_DELIVERIES_TOTALS_SQL).fetchall()
    assert bag((r.delivery, r.lines, r.units) for r in log) == bag(totals)
    assert sorted(r.version for r in log) == list(range(1, len(log) + 1))
    stored = deliveries.stored_lines(spark, scratch)
    assert bag(stored.collect()) == bag(lines.distinct().collect())
    again = deliveries.load_deliveries_at_once(spark, lines, scratch, times=1).collect()
    assert bag(again) == bag(log)
    # A load that broke off before its entry: its rows, made up for the test, stay unseen.
    spark.createDataFrame([(-1, 1, 1, 1, None)], SCHEMAS["ticket_lines"]).write.parquet(f"{scratch}/lines/broken")
    assert deliveries.stored_lines(spark, scratch).count() == len(stored.collect())


def test_overlapping_loads_keep_each_line_once(spark, scratch):
    def part(first, last):
        return spark.range(first, last).select("id", F.lit(1).cast("bigint").alias("sale_id"), F.lit(1).cast("bigint").alias("product_id"),
                                               F.lit(2).alias("quantity"), F.lit(None).cast("timestamp_ntz").alias("recorded_at"))

    with ThreadPoolExecutor(4) as pool:
        for load in [pool.submit(deliveries.load_delivery, spark, part(i * 50, i * 50 + 100), scratch, None) for i in range(4)]:
            load.result()
    ids = [r.id for r in deliveries.stored_lines(spark, scratch).collect()]
    assert sorted(ids) == list(range(250))
    assert sum(r.units for r in deliveries.load_log(spark, scratch).collect()) == 500


def test_a_small_load_finds_the_same_violations_near_its_keys(spark, scratch):
    # A made-up store: 5,000 tickets with one line each, then a load with planted faults.
    many = [(i, None) for i in range(5000)]
    stored = make_shop(spark, [(1, "A", None)], [(1, "x", None, None, 1)], many, [(i, i, 1, 1) for i in range(5000)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert not any(r.violations for r in integrity.load_shop_checked(spark, stored, scratch).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    lines = [(4990, 4990, 1, 1), (5001, 4991, 1, 1), (5002, 6000, 1, 1), (5002, 4999, 2, 1), (5003, None, None, 1)]
    new = make_shop(spark, [], [], [(5000, None)], lines)
    before = integrity.stored_shop(spark, scratch)
    both = type(new)(*(getattr(before, t).unionByName(getattr(new, t)) for t in ("categories", "products", "tickets", "ticket_lines")))
    want = bag(integrity.violation_counts(both).collect())
    assert bag(integrity.violation_counts(new, before).collect()) == want
    assert bag(integrity.load_shop_checked(spark, new, scratch).collect()) == want
    near = before.ticket_lines.where(commits.near_keys(new.ticket_lines, "id"))
    files = lambda df: df.select(F.input_file_name().alias("f")).distinct().count()
    assert files(near) == 1 < files(before.ticket_lines)
    assert "GreaterThanOrEqual(id,4990)" in near._jdf.queryExecution().toString()


def test_checked_loads_at_once_store_the_same_rows_once(spark, scratch):
    shop = make_shop(spark, [(1, "A", None)], [(1, "x", None, None, 1)], [(1, None)], [(1, 1, 1, 1)])
    with ThreadPoolExecutor(3) as pool:
        results = list(pool.map(lambda _: integrity.load_shop_checked(spark, shop, scratch).collect(), range(3)))
    assert sorted(any(r.violations for r in rows) for rows in results) == [False, True, True]
    assert integrity.stored_shop(spark, scratch).ticket_lines.count() == 1


def test_copies_are_dropped_in_the_shuffle_that_sorts_the_lines(spark):
    lines = spark.createDataFrame([(2, 1), (1, 1), (2, 1)], "id BIGINT, sale_id BIGINT")
    sorted_lines = deliveries._by_id(lines)
    assert [r.id for r in sorted_lines.collect()] == [1, 2]
    assert sorted_lines._jdf.queryExecution().sparkPlan().toString().count("Exchange") <= 1
    assert "hashpartitioning" not in sorted_lines._jdf.queryExecution().executedPlan().toString()
