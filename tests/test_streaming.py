"""Streaming jobs over a feed of line files, stopped and restarted part way."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.model import read_table
from shoplens.sources.tables import child_dirs
from shoplens.streaming import category_units, daily_units, merge_lines
from shoplens.streaming.feeds import line_feed
from tests.conftest import bag


@pytest.fixture(scope="module")
def lines(spark, odd):
    return read_table(spark, odd, "ticket_lines").cache()


def _drop(lines, folder, part, k):
    """Write the ``k``-th slice (by arrival) of the table as a new file of the feed."""
    part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/tmp-{k}")
    import glob
    import os
    src = glob.glob(f"{folder}/tmp-{k}/*.parquet")[0]
    os.makedirs(f"{folder}/feed", exist_ok=True)
    os.link(src, f"{folder}/feed/part-{k}.parquet")


def _slices(lines):
    edges = [dt.datetime(2024, 1, 1), dt.datetime(2024, 5, 1), dt.datetime(2024, 9, 1),
             dt.datetime(2026, 1, 1)]
    return [lines.where((F.col("recorded_at") >= F.lit(a)) & (F.col("recorded_at") < F.lit(b)))
            for a, b in zip(edges, edges[1:])]


def test_category_units_restart(spark, odd, lines, scratch):
    products, categories = read_table(spark, odd, "products"), read_table(spark, odd, "categories")
    parts = _slices(lines)
    _drop(lines, scratch, parts[0], 0)
    _drop(lines, scratch, parts[0], 9)          # a re-delivered file
    feed = lambda: line_feed(spark, f"{scratch}/feed", max_files_per_trigger=1)
    category_units.stream_category_units(spark, feed(), products, categories, f"{scratch}/out",
                                         f"{scratch}/ckpt").awaitTermination()
    for k in (1, 2):
        _drop(lines, scratch, parts[k], k)
    category_units.stream_category_units(spark, feed(), products, categories, f"{scratch}/out",
                                         f"{scratch}/ckpt").awaitTermination()
    got = bag(category_units.published_totals(spark, f"{scratch}/out").collect())
    want = bag(category_units.category_totals(lines, products, categories).collect())
    assert got == want


def test_merge_restart_stores_each_id_once(spark, lines, scratch):
    parts = _slices(lines)
    _drop(lines, scratch, parts[0], 0)
    run = lambda: merge_lines.stream_merge_ticket_lines(
        spark, line_feed(spark, f"{scratch}/feed", max_files_per_trigger=1),
        f"{scratch}/store", f"{scratch}/ckpt").awaitTermination()
    run()
    for k in (1, 2):
        _drop(lines, scratch, parts[k], k)
    _drop(lines, scratch, parts[1], 7)          # overlaps an earlier batch
    run()
    got = merge_lines.merged_lines(spark, f"{scratch}/store")
    assert got.count() == got.select("id").distinct().count()
    assert bag(got.collect()) == bag(lines.distinct().collect())


def test_daily_units_within_lateness_bounds(spark, odd, lines, scratch):
    tickets = read_table(spark, odd, "tickets")
    for k, part in enumerate(_slices(lines)):
        _drop(lines, scratch, part, k)
    daily_units.stream_daily_units(spark, line_feed(spark, f"{scratch}/feed", 1), tickets,
                                   f"{scratch}/out", f"{scratch}/ckpt", 3).awaitTermination()
    got = {r["date"]: (r["units"], r["lines"])
           for r in daily_units.published_days(spark, f"{scratch}/out").collect()}
    dated = (lines.select("id", "sale_id", "quantity", "recorded_at").distinct()
             .join(tickets.where("date IS NOT NULL").select(F.col("id").alias("sale_id"), "date")
                   .distinct(), "sale_id")
             .withColumn("late", F.col("recorded_at").cast("timestamp").cast("long")
                         - F.col("date").cast("timestamp").cast("long") > 3 * 86400))
    lo, hi = {}, {}
    for r in dated.collect():
        q = r["quantity"] or 0
        hi[r["date"]] = hi.get(r["date"], 0) + q
        if not r["late"]:
            lo[r["date"]] = lo.get(r["date"], 0) + q
    for day, units in lo.items():
        assert lo[day] <= got.get(day, (0, 0))[0] <= hi[day]


def test_daily_units_emits_closed_days_once(spark, odd, lines, scratch):
    tickets = read_table(spark, odd, "tickets")
    for k, part in enumerate(_slices(lines)):
        _drop(lines, scratch, part, k)
    daily_units.stream_daily_units(spark, line_feed(spark, f"{scratch}/feed", 1), tickets,
                                   f"{scratch}/out", f"{scratch}/ckpt", 3).awaitTermination()
    final = daily_units.final_days(spark, f"{scratch}/out").collect()
    assert len(final) > 0
    assert len({r["date"] for r in final}) == len(final)
    latest = {r["date"]: (r["units"], r["lines"])
              for r in daily_units.published_days(spark, f"{scratch}/out").collect()}
    assert all(latest[r["date"]] == (r["units"], r["lines"]) for r in final)


def test_daily_units_with_a_ticket_dated_ahead(spark, scratch):
    from shoplens.model import SCHEMAS
    day = lambda n, hour=9: dt.datetime(2024, 3, n, hour)
    # Ticket 2 was sent again with a date far after its arrival.
    tickets = spark.createDataFrame([(1, day(1).date()), (2, day(1).date()), (2, day(28).date()),
                                     (3, day(9).date())], "id bigint, date date")
    feed = [(1, 2, 7, 1, day(1)), (2, 1, 7, 2, day(2)), (3, 1, 7, 4, day(3)), (4, 1, 7, 50, day(8)),
            (5, 3, 7, 1, day(9))]
    lines = spark.createDataFrame(feed, SCHEMAS["ticket_lines"])
    for k in range(5):
        _drop(lines, scratch, lines.where(F.col("id") == k + 1), k)
        daily_units.stream_daily_units(spark, line_feed(spark, f"{scratch}/feed", 1), tickets,
                                       f"{scratch}/out", f"{scratch}/ckpt", 3).awaitTermination()
    rows = {r["date"].day: (r["units"], r["lines"])
            for r in daily_units.published_days(spark, f"{scratch}/out").collect()}
    assert rows == {1: (7, 3), 9: (1, 1), 28: (1, 1)}
    assert [r["date"].day for r in daily_units.final_days(spark, f"{scratch}/out").collect()] == [1]


@pytest.mark.parametrize("job", [jobs.stream_daily_units_watermark, jobs.stream_category_units])
def test_state_is_split_by_the_size_of_the_feed(spark, odd, scratch, monkeypatch, job):
    tasks = "spark.sql.shuffle.partitions"
    earlier = spark.conf.get(tasks)
    monkeypatch.setattr(jobs, "fresh_dir", lambda *_: scratch)
    spark.conf.set(tasks, "20")
    try:
        job(spark, odd)
        assert spark.conf.get(tasks) == "20"
    finally:
        spark.conf.set(tasks, earlier)
    assert sum(name.isdigit() for name in child_dirs(spark, f"{scratch}/checkpoint/state/0")) == 8
