"""Nesting ticket lines under their products.

A product's sales are its lines (one per line id) joined to each distinct non-null date of
their ticket, ordered by date then line id and numbered from 1.  Lines without a dated
ticket are left out; only products of a known category are nested.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.model import Shop
from shoplens.operators.lines import dated_tickets, shop_lines
from shoplens.operators.numbering import number_rows

SALE_TYPE = "array<struct<seq:int,ticket:bigint,date:date,quantity:int>>"


def catalogued_products(shop: Shop) -> DataFrame:
    """Products whose category exists, with the category name."""
    categories = shop.categories.select(F.col("id").alias("category_id"),
                                        F.col("name").alias("category"))
    return (shop.products.select(F.col("id").alias("product_id"), "name", "description",
                                 "price", "category_id")
            .join(categories, "category_id"))


def dated_sales(shop: Shop) -> DataFrame:
    """Line-level sales: product_id, line_id, ticket, date, quantity (one row per line
    and ticket date)."""
    lines = shop_lines(shop, "sale_id", "product_id", "quantity")
    return (lines.join(dated_tickets(shop.tickets), "sale_id")
            .select("product_id", F.col("id").alias("line_id"),
                    F.col("sale_id").alias("ticket"), "date", "quantity"))


def _numbered_array(items: Column) -> Column:
    """Sort (date, line_id, ticket, quantity) structs and number them seq 1..n."""
    ordered = F.array_sort(items)
    return F.transform(ordered, lambda s, i: F.struct(
        (i + 1).cast("int").alias("seq"), s["ticket"].alias("ticket"),
        s["date"].alias("date"), s["quantity"].alias("quantity")))


def product_sales_arrays(shop: Shop) -> DataFrame:
    """Per product id: ``sales``, the numbered array of all its dated sales.

    The array of a product is built in one task: this suits products whose sales fit in
    a row; ``month_sales`` bounds a row to one calendar month.
    """
    sale = F.struct("date", "line_id", "ticket", "quantity")
    return (dated_sales(shop).groupBy("product_id")
            .agg(_numbered_array(F.collect_list(sale)).alias("sales")))


def orphan_counts(shop: Shop) -> dict[str, int]:
    """How many distinct lines name a ticket that does not exist, or whose ticket has no
    date, and how many products name a category that does not exist (one small
    aggregate each; anti joins on the distinct referenced values)."""
    lines = shop_lines(shop, "sale_id")
    tickets = shop.tickets.select(F.col("id").alias("sale_id"), "date")
    dated = tickets.where(F.col("date").isNotNull()).select("sale_id").distinct()
    undated = (lines.select("sale_id").where(F.col("sale_id").isNotNull()).distinct()
               .join(dated, "sale_id", "left_anti"))
    categories = shop.categories.select(F.col("id").alias("category_id"))
    return {
        "lines_without_dated_ticket": lines.where(F.col("sale_id").isNull())
        .unionByName(lines.join(undated, "sale_id", "left_semi")).count(),
        "products_without_category": shop.products.where(F.col("category_id").isNotNull())
        .join(categories, "category_id", "left_anti").count(),
    }


def product_documents(shop: Shop, exact_price: bool = False,
                      on_orphan: str = "drop") -> DataFrame:
    """One row per product of a known category with its numbered sales (empty when
    unsold), plus a placeholder row (NULL product fields, no sales) per category without
    products.  ``price`` is DOUBLE unless ``exact_price``.

    ``on_orphan="drop"`` leaves out lines without a dated ticket and products without a
    category; ``"error"`` raises ``ValueError`` when there are any, for loads that must
    not lose data silently.  The check is an explicit job, not a ``raise_error`` inside
    the plan, which column pruning could remove.
    """
    if on_orphan not in ("drop", "error"):
        raise ValueError("on_orphan must be 'drop' or 'error'")
    if on_orphan == "error":
        found = {k: v for k, v in orphan_counts(shop).items() if v}
        if found:
            raise ValueError(f"orphan rows: {found}")
    products = catalogued_products(shop)
    docs = (products.join(product_sales_arrays(shop), "product_id", "left")
            .withColumn("sales", F.coalesce("sales", F.array().cast(SALE_TYPE))))
    empty = (shop.categories.select(F.col("id").alias("category_id"),
                                    F.col("name").alias("category"))
             .join(products.select("category_id"), "category_id", "left_anti")
             .select("category_id", "category",
                     F.lit(None).cast("bigint").alias("product_id"),
                     F.lit(None).cast("string").alias("name"),
                     F.lit(None).cast("string").alias("description"),
                     F.lit(None).cast("decimal(12,2)").alias("price"),
                     F.array().cast(SALE_TYPE).alias("sales")))
    cols = ["category_id", "category", "product_id", "name", "description", "price", "sales"]
    out = docs.select(*cols).unionByName(empty.select(*cols))
    if not exact_price:
        out = out.withColumn("price", F.col("price").cast("double"))
    return out


def month_sales(shop: Shop) -> DataFrame:
    """One row per product and calendar month holding sales, with that month's sales.

    ``seq`` still numbers a product's sales over all months (date, then line id).  The
    numbering is distributed (range partitions over product and date), so even the best
    seller never sits in one task; a row holds at most one month of one product.
    """
    products = catalogued_products(shop).select("product_id", "category_id")
    sales = dated_sales(shop).join(products, "product_id")
    numbered = number_rows(sales, ["date", "line_id"], ["product_id"], output="_seq")
    sale = F.struct(F.col("_seq").cast("int").alias("seq"), "ticket", "date", "quantity")
    return (numbered.withColumn("month", F.trunc("date", "month"))
            .groupBy("category_id", "product_id", "month")
            .agg(F.array_sort(F.collect_list(sale)).alias("sales")))
