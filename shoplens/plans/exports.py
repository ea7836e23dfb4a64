"""Conversions from the relational tables to documents, and their JSON exports.

* ``nest_product_sales``: one stored document row per product with its numbered sales.
* ``product_month_sales``: the same documents cut into one row per product and month.
* ``export_hierarchy_json``: the catalogue as nested JSON, one line per category name,
  products keyed by name and sales keyed "1".."n".
* ``export_collections_json``: each table as a flat JSON collection of id and record.

Each write publishes a new version folder under the given path, superseding earlier output
without deleting it, so a rebuild never accumulates.  JSON keeps NULL fields.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import iso_text
from shoplens.model import Shop
from shoplens.operators.nesting import SALE_TYPE, month_sales, product_documents
from shoplens.operators.numbering import number_rows
from shoplens.sources.tables import publish

JSON_KEEP_NULLS = {"ignoreNullFields": "false"}

PRODUCT_DOCS_DDL = ("category_id BIGINT, category STRING, product_id BIGINT, name STRING, "
                    f"description STRING, price DOUBLE, sales {SALE_TYPE}")
MONTH_DOCS_DDL = f"category_id BIGINT, product_id BIGINT, month DATE, sales {SALE_TYPE}"


def nest_product_sales(spark: SparkSession, shop: Shop, store: str) -> DataFrame:
    """Build and store one document row per catalogued product (see ``product_documents``)
    as a new version under ``store``; return the stored documents."""
    version = publish(product_documents(shop), store)
    return spark.read.schema(PRODUCT_DOCS_DDL).parquet(version)


def product_month_sales(spark: SparkSession, shop: Shop, store: str | None = None) -> DataFrame:
    """Bounded product documents: one row per product and month with that month's sales,
    numbered product-wide.  Stored as a new version under ``store`` when given."""
    docs = month_sales(shop)
    if store is None:
        return docs
    version = publish(docs, store)
    return spark.read.schema(MONTH_DOCS_DDL).parquet(version)


def hierarchy_lines(shop: Shop) -> DataFrame:
    """One row per distinct category name: position (lowest category id with that name),
    category and body, the JSON object {position, category, products}.

    Within a category name a product name given twice keeps the product with the highest
    id, with its own sales.  A whole category sits in one row, so this suits exports whose
    categories fit in a row.
    """
    docs = product_documents(shop, exact_price=True).where(F.col("product_id").isNotNull())
    winners = (docs.groupBy("category", "name")
               .agg(F.max_by(F.struct("description", "price", "sales"), "product_id")
                    .alias("w")))
    sale_map = F.map_from_entries(F.transform(
        F.col("w.sales"),
        lambda s: F.struct(s["seq"].cast("string"),
                           F.struct(s["ticket"].alias("ticket"),
                                    iso_text(s["date"]).alias("date"),
                                    s["quantity"].alias("quantity")))))
    entry = F.struct(F.col("name"),
                     F.struct(F.col("w.description").alias("description"),
                              F.col("w.price").alias("price"),
                              sale_map.alias("sales")))
    products = winners.groupBy("category").agg(
        F.map_from_entries(F.collect_list(entry)).alias("products"))
    names = shop.categories.groupBy(F.col("name").alias("category")).agg(
        F.min("id").alias("position"))
    tree = names.join(products, "category", "left").withColumn(
        "products", F.coalesce("products", F.create_map().cast(
            "map<string,struct<description:string,price:decimal(12,2),sales:map<string,"
            "struct<ticket:bigint,date:string,quantity:int>>>>")))
    body = F.to_json(F.struct("position", "category", "products"), JSON_KEEP_NULLS)
    return tree.select("position", "category", body.alias("body"))


def export_hierarchy_json(spark: SparkSession, shop: Shop, path: str) -> DataFrame:
    """Write the nested catalogue as JSON Lines (one line per category) as a new version
    under ``path``; return position, category and body read back."""
    version = publish(hierarchy_lines(shop).select("body"), path, fmt="text")
    back = spark.read.text(version)
    return back.select(F.get_json_object("value", "$.position").cast("bigint").alias("position"),
                       F.get_json_object("value", "$.category").alias("category"),
                       F.col("value").alias("body"))


# The flat collections: collection name, source table, exported record fields.
COLLECTIONS = (
    ("Categories", "categories", ("name", "description")),
    ("Products", "products", ("name", "description", "price", "category_id")),
    ("Sales", "tickets", ("date",)),
    ("SaleDetails", "ticket_lines", ("sale_id", "product_id", "quantity")),
)


def collection_records(shop: Shop, renumber: bool = False) -> dict[str, DataFrame]:
    """Per collection: one row per distinct (id, record) with the record as a struct;
    dates become yyyy-MM-dd text.  ``renumber`` adds ``doc_id``, 1..n in id order, as a
    document store numbering its records would, beside the real id."""
    out = {}
    for collection, table, fields in COLLECTIONS:
        df = getattr(shop, table)
        cols = [iso_text(f).alias(f) if f == "date" else F.col(f) for f in fields]
        records = (df.select("id", *cols).distinct()
                   .select("id", F.struct(*fields).alias("record")))
        if renumber:
            records = number_rows(records, [F.col("id").asc_nulls_last(),
                                            F.to_json("record")], output="doc_id")
        out[collection] = records
    return out


def export_collections_json(spark: SparkSession, shop: Shop, root: str,
                            renumber: bool = False) -> DataFrame:
    """Write each table as a JSON collection, a new version under ``<root>/<collection>``,
    and return collection, id and the record as JSON text, read back (with ``doc_id``
    too when ``renumber``)."""
    parts = []
    for collection, df in collection_records(shop, renumber).items():
        path = f"{root.rstrip('/')}/{collection}"
        version = publish(df, path, fmt="json", **JSON_KEEP_NULLS)
        back = spark.read.schema(df.schema).json(version)
        extra = ["doc_id"] if renumber else []
        parts.append(back.select(F.lit(collection).alias("collection"), "id",
                                 F.to_json("record", JSON_KEEP_NULLS).alias("record"),
                                 *extra))
    return reduce(DataFrame.unionByName, parts)


_DATED_SALES_SQL = """
WITH l AS (SELECT DISTINCT id, sale_id, product_id, quantity FROM ticket_lines),
t AS (SELECT DISTINCT id, date FROM tickets WHERE date IS NOT NULL),
p AS (SELECT p.id AS product_id, p.name, p.description, p.price, p.category_id, c.name AS category
      FROM products p JOIN categories c ON p.category_id = c.id),
s AS (SELECT l.product_id, l.sale_id AS ticket, t.date, l.quantity,
             ROW_NUMBER() OVER (PARTITION BY l.product_id ORDER BY t.date, l.id) AS seq
      FROM l JOIN t ON l.sale_id = t.id WHERE l.product_id IN (SELECT product_id FROM p))
"""

NEST_PRODUCT_SALES_SQL = _DATED_SALES_SQL + """,
a AS (SELECT product_id, list({'seq': CAST(seq AS INTEGER), 'ticket': ticket, 'date': date,
                               'quantity': quantity} ORDER BY seq) AS sales
      FROM s GROUP BY product_id)
SELECT p.category_id, p.category, p.product_id, p.name, p.description,
       CAST(p.price AS DOUBLE) AS price, COALESCE(a.sales, []) AS sales
FROM p LEFT JOIN a ON a.product_id = p.product_id
UNION ALL
SELECT c.id, c.name, NULL, NULL, NULL, NULL, []
FROM categories c WHERE c.id NOT IN (SELECT category_id FROM p)
"""

PRODUCT_MONTH_SALES_SQL = _DATED_SALES_SQL + """
SELECT p.category_id, s.product_id, date_trunc('month', s.date)::DATE AS month,
       list({'seq': CAST(s.seq AS INTEGER), 'ticket': s.ticket, 'date': s.date,
             'quantity': s.quantity} ORDER BY s.seq) AS sales
FROM s JOIN p ON p.product_id = s.product_id
GROUP BY 1, 2, 3
"""
