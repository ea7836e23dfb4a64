"""Physical plans: filters reach the Parquet scan, only needed columns are read, and the
relational reports run without Python."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from shoplens.model import SCHEMAS, load_shop, read_table
from shoplens.operators.lines import small_tasks
from shoplens.plans import line_reports, repairs, stock, table_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(table_reports.sales_on_date(load_shop(spark, sf001)))
    assert "EqualTo(date,2024-08-10)" in plan
    # The day's ticket-id range is pushed into the line scan, so row groups outside it
    # are skipped.
    assert "GreaterThanOrEqual(sale_id," in plan and "LessThanOrEqual(sale_id," in plan
    assert "recorded_at" not in plan


def test_relational_reports_stay_in_the_jvm(spark, sf001):
    shop = load_shop(spark, sf001)
    for report in (table_reports.category_units, table_reports.product_revenue,
                   table_reports.units_rollup, table_reports.units_union):
        plan = _plan(report(shop))
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "description" not in plan


def test_lines_are_reduced_before_the_catalogue_join(spark, sf001):
    plan = _plan(table_reports.product_revenue(load_shop(spark, sf001)))
    join_at = plan.find("Join")
    assert plan.find("HashAggregate", join_at) > join_at


def test_top_k_is_cut_before_the_shuffle(spark, sf001):
    from shoplens.plans import line_reports
    plan = _plan(line_reports.top_products_per_category(load_shop(spark, sf001)))
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    assert plan.find("Exchange hashpartitioning(category_id") < plan.rfind("Partial")


def test_numbering_has_no_window_over_rows(spark, sf001):
    from shoplens.plans import tickets
    from shoplens.model import read_table
    plan = _plan(tickets.number_tickets_globally(read_table(spark, sf001, "tickets")))
    # The only window runs over the per-partition counts behind a broadcast.
    assert plan.count("Window [") <= 1
    assert "BroadcastExchange" in plan


def test_shuffle_partitions_scale_with_input():
    from shoplens.session import shuffle_partitions_for
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(128 * 1024 ** 2) == 8
    assert shuffle_partitions_for(1024 ** 4) == 8192
    assert shuffle_partitions_for(100 * 1024 ** 4) == 200_000


def test_two_branch_reports_shuffle_the_lines_once(spark, sf001):
    shop = load_shop(spark, sf001)
    for report in (table_reports.units_union, table_reports.units_rollup):
        df = report(shop)
        df.collect()
        final = df._jdf.queryExecution().executedPlan().toString()
        assert "ReusedExchange" in final


@pytest.fixture()
def stored(spark, scratch) -> str:
    """A folder that holds a shop of one sale."""
    rows = {"categories": (1, "Tea", None), "products": (1, "Pot", None, Decimal(9), 1), "tickets": (1, date(2024, 1, 2)),
            "ticket_lines": (1, 1, 1, 2, datetime(2024, 1, 2, 9)),
            "catalog_json": (1, '{"position": 1, "category": "Tea", "products": {}}')}
    for name, row in rows.items():
        spark.createDataFrame([row], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def _dealt_out(df) -> int:
    """How often rows are dealt out to a number of tasks that follows the size of their files."""
    return _plan(df).count("REPARTITION_BY_NUM")


def test_ticket_totals_deals_lines_out_before_gathering_them(spark, stored):
    assert _dealt_out(line_reports.ticket_totals(load_shop(spark, stored))) == 1


def test_small_tasks_grow_in_number_with_the_files(spark, stored, monkeypatch):
    lines = load_shop(spark, stored).ticket_lines
    assert small_tasks(lines, "id").rdd.getNumPartitions() == 8
    monkeypatch.setattr("shoplens.operators.lines.TASK_BYTES", 64)
    assert small_tasks(lines, "id").rdd.getNumPartitions() > 16


def test_repeated_products_are_grouped_in_small_tasks(spark, stored):
    assert _dealt_out(line_reports.repeated_product_in_ticket(load_shop(spark, stored))) == 2


def test_reorder_levels_groups_cases_in_small_tasks(spark, stored):
    assert _dealt_out(stock.reorder_levels(load_shop(spark, stored), 1)) == 3


def test_a_repair_moves_the_lines_once(spark, stored, scratch, monkeypatch):
    written, store = {}, repairs._store
    monkeypatch.setattr(repairs, "_store", lambda spark, tables, path: written.update(tables) or store(spark, tables, path))
    repairs.repair_shop(spark, load_shop(spark, stored), f"{scratch}/repaired")
    assert _plan(written["ticket_lines"]).count("Exchange hashpartitioning") == 1
