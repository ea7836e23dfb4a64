"""One entry point per job: ``job(spark, root)`` reads the tables stored under ``root``
(one Parquet dataset per table, ``<root>/<table>.parquet``), runs the job with its default
parameters and returns the result DataFrame.

Jobs that store output write below the cluster's shared folder (``spark.checkpoint.dir``),
in a fresh folder per run, and return what they read back from the store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.model import load_shop, read_table, table_path
from shoplens.plans import (approx, catalog_store, catalogue, deliveries, doc_reports, exports, forecast,
                            generate, incremental, integrity, line_reports, measures, mining, month_store,
                            price_reports, printed, reconciliation, repairs, sales_documents, sql, stock,
                            table_reports, tickets)
from shoplens.session import fresh_dir
from shoplens.streaming import category_units as stream_categories
from shoplens.streaming import daily_units as stream_days
from shoplens.streaming import merge_lines as stream_merge
from shoplens.streaming.batches import state_parts_for
from shoplens.streaming.feeds import line_feed


def category_units(spark: SparkSession, root: str) -> DataFrame:
    return table_reports.category_units(load_shop(spark, root))


def product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return table_reports.product_revenue(load_shop(spark, root))


def sales_on_date(spark: SparkSession, root: str) -> DataFrame:
    return table_reports.sales_on_date(load_shop(spark, root))


def product_sales_in_range(spark: SparkSession, root: str) -> DataFrame:
    return table_reports.product_sales_in_range(load_shop(spark, root))


def units_rollup(spark: SparkSession, root: str) -> DataFrame:
    return table_reports.units_rollup(load_shop(spark, root))


def units_union(spark: SparkSession, root: str) -> DataFrame:
    return table_reports.units_union(load_shop(spark, root))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_key(load_shop(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(load_shop(spark, root))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_key(load_shop(spark, root))


def load_shop_checked(spark: SparkSession, root: str) -> DataFrame:
    return integrity.load_shop_checked(spark, load_shop(spark, root),
                                       fresh_dir(spark, "load_shop_checked"))


def measure_paired(spark: SparkSession, root: str) -> DataFrame:
    return measures.paired_runs(read_table(spark, root, "measurements"))


def measure_summary(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_summary(read_table(spark, root, "measurements"))


def measure_compare(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_compare(read_table(spark, root, "measurements"))


def measure_outliers(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_outliers(read_table(spark, root, "measurements"))


def measure_significance(spark: SparkSession, root: str) -> DataFrame:
    return measures.measure_significance(read_table(spark, root, "measurements"))


def approx_measure_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return measures.approx_measure_quantiles(read_table(spark, root, "measurements"))


def dedupe_tickets(spark: SparkSession, root: str) -> DataFrame:
    return tickets.dedupe_tickets(read_table(spark, root, "tickets"))


def number_tickets_globally(spark: SparkSession, root: str) -> DataFrame:
    return tickets.number_tickets_globally(read_table(spark, root, "tickets"))


def _catalog(spark: SparkSession, root: str) -> doc_reports.CatalogDoc:
    return doc_reports.read_catalog(read_table(spark, root, "catalog_json"))


def doc_category_units(spark: SparkSession, root: str) -> DataFrame:
    return doc_reports.doc_category_units(_catalog(spark, root))


def doc_product_revenue(spark: SparkSession, root: str) -> DataFrame:
    return doc_reports.doc_product_revenue(_catalog(spark, root))


def doc_sales_on_date(spark: SparkSession, root: str) -> DataFrame:
    return doc_reports.doc_sales_on_date(_catalog(spark, root))


def doc_product_month(spark: SparkSession, root: str) -> DataFrame:
    return doc_reports.doc_product_month(_catalog(spark, root))


def doc_units_summary(spark: SparkSession, root: str) -> DataFrame:
    return doc_reports.doc_units_summary(_catalog(spark, root))


def flatten_doc_lines(spark: SparkSession, root: str) -> DataFrame:
    return doc_reports.flatten_doc_lines(_catalog(spark, root))


def catalog_json_errors(spark: SparkSession, root: str) -> DataFrame:
    return doc_reports.catalog_json_errors(read_table(spark, root, "catalog_json"))


def categories_holding_product(spark: SparkSession, root: str) -> DataFrame:
    return doc_reports.categories_holding_product(_catalog(spark, root))


def read_catalog_json(spark: SparkSession, root: str) -> DataFrame:
    return catalog_store.store_catalog(spark, read_table(spark, root, "catalog_json"),
                                       fresh_dir(spark, "read_catalog_json"))


def import_catalog_json(spark: SparkSession, root: str) -> DataFrame:
    shop = catalog_store.import_catalog(spark, read_table(spark, root, "catalog_json"),
                                        fresh_dir(spark, "import_catalog_json"))
    return shop.ticket_lines.select("id", "sale_id", "product_id", "quantity")


def dedupe_last_wins(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.dedupe_last_wins(read_table(spark, root, "products"))


def duplicate_product_names(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.duplicate_product_names(read_table(spark, root, "products"))


def category_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.category_name_variants(read_table(spark, root, "categories"))


def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.unsold_products(load_shop(spark, root))


def empty_categories(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.empty_categories(load_shop(spark, root))


def nest_product_sales(spark: SparkSession, root: str) -> DataFrame:
    return exports.nest_product_sales(spark, load_shop(spark, root),
                                      fresh_dir(spark, "nest_product_sales"))


def product_month_sales(spark: SparkSession, root: str) -> DataFrame:
    return exports.product_month_sales(spark, load_shop(spark, root),
                                       fresh_dir(spark, "product_month_sales"))


def export_hierarchy_json(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_hierarchy_json(spark, load_shop(spark, root),
                                         fresh_dir(spark, "export_hierarchy_json"))


def export_collections_json(spark: SparkSession, root: str) -> DataFrame:
    return exports.export_collections_json(spark, load_shop(spark, root),
                                           fresh_dir(spark, "export_collections_json"))


def enrich_lines(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.enrich_lines(load_shop(spark, root))


def late_arriving_lines(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.late_arriving_lines(load_shop(spark, root))


def product_first_last_sale(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.product_first_last_sale(load_shop(spark, root))


def repeated_product_in_ticket(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.repeated_product_in_ticket(load_shop(spark, root))


def quantity_distribution(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.quantity_distribution(load_shop(spark, root))


def monthly_product_units_change(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.monthly_product_units_change(load_shop(spark, root))


def daily_category_units(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.daily_category_units(load_shop(spark, root))


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.monthly_category_revenue(load_shop(spark, root))


def ticket_totals(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.ticket_totals(load_shop(spark, root))


def basket_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.basket_size_histogram(load_shop(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.top_products_per_category(load_shop(spark, root))


def running_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.running_daily_revenue(load_shop(spark, root))


def category_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.category_revenue_share(load_shop(spark, root))


def quarantine_ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.quarantine_ticket_lines(spark, load_shop(spark, root),
                                                fresh_dir(spark, "quarantine_ticket_lines"))


# Arrival-day batches applied per commit by the incremental jobs: a catch-up run applies
# all delivered days in one commit; a daily schedule passes one day at a time.
DAYS_PER_COMMIT = None
# Arrival days that one update of the product totals takes in.
DAYS_PER_UPSERT = 120
# Parts in which a stored line table is replayed as a feed.
FEED_PARTS = 3


def merge_ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    return incremental.merge_ticket_lines(spark, read_table(spark, root, "ticket_lines"),
                                          fresh_dir(spark, "merge_ticket_lines"),
                                          days_per_commit=DAYS_PER_COMMIT)


def upsert_product_totals(spark: SparkSession, root: str) -> DataFrame:
    return incremental.upsert_product_totals(spark, read_table(spark, root, "ticket_lines"),
                                             fresh_dir(spark, "upsert_product_totals"),
                                             days_per_commit=DAYS_PER_UPSERT)


def stream_merge_ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    run = fresh_dir(spark, "stream_merge_ticket_lines")
    feed = line_feed(spark, table_path(root, "ticket_lines"))
    stream_merge.stream_merge_ticket_lines(spark, feed, f"{run}/store",
                                          f"{run}/checkpoint").awaitTermination()
    return stream_merge.merged_lines(spark, f"{run}/store")


def stream_category_units(spark: SparkSession, root: str) -> DataFrame:
    run = fresh_dir(spark, "stream_category_units")
    feed = line_feed(spark, table_path(root, "ticket_lines"))
    stream_categories.stream_category_units(
        spark, feed, read_table(spark, root, "products"), read_table(spark, root, "categories"),
        f"{run}/store", f"{run}/checkpoint",
        state_parts=state_parts_for(spark, table_path(root, "ticket_lines"))).awaitTermination()
    return stream_categories.published_totals(spark, f"{run}/store")


def stream_daily_units_watermark(spark: SparkSession, root: str) -> DataFrame:
    run = fresh_dir(spark, "stream_daily_units_watermark")
    lines, tickets = read_table(spark, root, "ticket_lines"), read_table(spark, root, "tickets")
    first, last = lines.agg(F.min(F.to_date("recorded_at")), F.max(F.to_date("recorded_at"))).first()
    days = (last - first).days + 1 if first else 0
    parts = state_parts_for(spark, table_path(root, "ticket_lines"))
    edges = [first + timedelta(days=days * i // FEED_PARTS) for i in range(FEED_PARTS + 1)] if days else []
    # The lines land in arrival order; the query stops after each part and resumes with the next.
    for start, end in zip(edges, edges[1:]):
        (lines.where((F.col("recorded_at") >= F.lit(start).cast("timestamp_ntz"))
                     & (F.col("recorded_at") < F.lit(end).cast("timestamp_ntz")))
         .write.mode("append").parquet(f"{run}/feed"))
        stream_days.stream_daily_units(spark, line_feed(spark, f"{run}/feed"), tickets,
                                       f"{run}/store", f"{run}/checkpoint", state_parts=parts).awaitTermination()
    return stream_days.published_days(spark, f"{run}/store")


def shop_generate(spark: SparkSession, root: str) -> DataFrame:
    return generate.shop_generate(spark, read_table(spark, root, "products"),
                                  fresh_dir(spark, "shop_generate"))


def sql_query(spark: SparkSession, root: str) -> DataFrame:
    return sql.sql_query(spark, load_shop(spark, root), sql.UNITS_ON_DAY_SQL,
                         {"day": "2024-08-10"})


def approx_distinct_tickets_per_product(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_tickets_per_product(read_table(spark, root, "ticket_lines"))


def approx_heavy_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_heavy_products(read_table(spark, root, "ticket_lines"))


def approx_ticket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_ticket_value_quantiles(load_shop(spark, root))


def sample_ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    return approx.sample_ticket_lines(read_table(spark, root, "ticket_lines"))


def product_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    return mining.product_pair_counts(read_table(spark, root, "ticket_lines"))


def frequent_product_sets(spark: SparkSession, root: str) -> DataFrame:
    return mining.frequent_product_sets(read_table(spark, root, "ticket_lines"))


def product_clusters(spark: SparkSession, root: str) -> DataFrame:
    return mining.product_clusters(load_shop(spark, root))


def forecast_daily_units(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_daily_units(load_shop(spark, root))


def weekday_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.weekday_sales_profile(load_shop(spark, root))


def product_month_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.product_month_revenue_change(load_shop(spark, root))


def arrival_delay_by_day(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.arrival_delay_by_day(load_shop(spark, root))


def category_price_bands(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.category_price_bands(load_shop(spark, root))


def product_pair_lift(spark: SparkSession, root: str) -> DataFrame:
    return mining.product_pair_lift(read_table(spark, root, "ticket_lines"))


def category_basket_mix(spark: SparkSession, root: str) -> DataFrame:
    return line_reports.category_basket_mix(load_shop(spark, root))


def lines_at_sale_price(spark: SparkSession, root: str) -> DataFrame:
    return price_reports.lines_at_sale_price(load_shop(spark, root), read_table(spark, root, "price_history"))


def price_change_uplift(spark: SparkSession, root: str) -> DataFrame:
    return price_reports.price_change_uplift(load_shop(spark, root), read_table(spark, root, "price_history"))


def promotion_payoff(spark: SparkSession, root: str) -> DataFrame:
    return price_reports.promotion_payoff(load_shop(spark, root), read_table(spark, root, "price_history"))


def document_conversion_audit(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.document_conversion_audit(load_shop(spark, root))


def reconcile_stores(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.reconcile_stores(load_shop(spark, root),
                                           doc_reports.read_catalog(read_table(spark, root, "catalog_json")))


def month_close_restatement(spark: SparkSession, root: str) -> DataFrame:
    return reconciliation.month_close_restatement(load_shop(spark, root))


def load_deliveries_at_once(spark: SparkSession, root: str) -> DataFrame:
    return deliveries.load_deliveries_at_once(spark, read_table(spark, root, "ticket_lines"),
                                              fresh_dir(spark, "load_deliveries_at_once"))


def printed_sales_reports(spark: SparkSession, root: str) -> DataFrame:
    return printed.printed_sales_reports(doc_reports.read_catalog(read_table(spark, root, "catalog_json")))


def benchmark_report(spark: SparkSession, root: str) -> DataFrame:
    return printed.benchmark_report(read_table(spark, root, "measurements"))


def maintain_sales_documents(spark: SparkSession, root: str) -> DataFrame:
    return sales_documents.maintain_sales_documents(spark, load_shop(spark, root),
                                                    fresh_dir(spark, "maintain_sales_documents"))


def repair_shop(spark: SparkSession, root: str) -> DataFrame:
    return repairs.repair_shop(spark, load_shop(spark, root), fresh_dir(spark, "repair_shop"))


def unify_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return repairs.unify_catalogue(spark, load_shop(spark, root), fresh_dir(spark, "unify_catalogue"))


def suspected_stockouts(spark: SparkSession, root: str) -> DataFrame:
    return stock.suspected_stockouts(load_shop(spark, root))


def reorder_levels(spark: SparkSession, root: str) -> DataFrame:
    return stock.reorder_levels(load_shop(spark, root))


def stored_day_sales(spark: SparkSession, root: str) -> DataFrame:
    return month_store.stored_day_sales(spark, load_shop(spark, root), fresh_dir(spark, "stored_day_sales"))
