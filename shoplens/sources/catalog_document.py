"""Reading a whole catalogue that was stored as one JSON document, with many tasks.

Such a file may be one endless line, so Spark cuts it at every opening brace instead.  Whether a
brace is structure or text, and how deep it nests, depends on all that comes before it.  That is
worked out from running totals of quotes and braces: per byte range of the file first, and then
within each range.  The pieces of each product are then put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.session import fresh_dir

ORDER = ["block", "at"]
#: Depths of the text just before the object of categories: in a plain document, or in one that a
#: document store keeps under a table name and a document id.  The start of the file has depth 1.
PLAIN, WRAPPED = 2, 4


def _place(block: int | None = None, at: int | None = None) -> Column:
    """A piece's place in the file, or the given one."""
    return F.struct(*ORDER) if block is None else F.struct(F.lit(block).alias("block"), F.lit(at).alias("at"))


def _with_total(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """``pieces`` with the sum of ``value`` over all earlier ones, in file order."""
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (pieces.groupBy("block").agg(F.sum(value).alias("_n"))         # one row per byte range
              .select("block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    within = Window.partitionBy("block").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.join(F.broadcast(blocks), "block")
            .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0))).drop("_before"))


def _nested_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text after each opening brace: block, at (its place), value, opens (whether the brace is
    structure), depth (within it) and after (at the end of the text)."""
    pieces = (spark.read.option("lineSep", "{").text(path)
              .select("value", F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("at")))
    bare = F.regexp_replace("value", r"(?s)\\.", "")            # an escape never reaches past a brace
    pieces = _with_total(pieces, F.length(bare) - F.length(F.replace(bare, F.lit('"'))), "quotes")
    inside = F.col("quotes") % 2 == 1
    structure = F.regexp_replace(F.concat(F.when(inside, '"').otherwise(""), bare), '"[^"]*(?:"|$)', "")
    closes = F.length(structure) - F.length(F.replace(structure, F.lit("}")))
    pieces = pieces.select(*ORDER, "value", (~inside).alias("opens"), closes.alias("closes"))
    opened = F.col("opens").cast("int")
    return (_with_total(pieces, opened - F.col("closes"), "depth")
            .select(*ORDER, "value", "opens", (F.col("depth") + opened).alias("depth"),
                    (F.col("depth") + opened - F.col("closes")).alias("after")))


def _members(text: Column) -> Column:
    """Members of the object that ``text`` starts with; the JSON reader ignores what follows it."""
    return F.map_entries(F.from_json(text, "MAP<STRING, STRING>", {"mode": "FAILFAST"}))


def read_hierarchy_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a single-document catalogue file into export lines (line_no, body).

    Accepts ``{"Categories": {...}}`` and the same document wrapped by a document store as
    ``{"<table>": {"<doc id>": {"Categories": ...}}}`` (the first such document is used).
    ``path`` is one uncompressed file.

    There is one line for each category, without products, and one for each product, so no task
    holds more than a byte range or a product.  Lines of a category share its position, which
    follows document order.  Of categories with the same name the last counts.  Members that
    should be objects and are not get lines of their own, which the reader of export lines sets
    aside.  A document without a ``Categories`` object, or one that is no valid JSON down to its
    products, is an error.
    """
    stored = fresh_dir(spark, "catalog_document")
    _nested_pieces(spark, path).write.parquet(f"{stored}/pieces")
    pieces = spark.read.parquet(f"{stored}/pieces")

    named = F.col("value").rlike(r'(?<!\\)"Categories"\s*:\s*$') & F.col("after").isin(PLAIN, WRAPPED)
    start = pieces.where(named).agg(F.min(F.struct("after", *ORDER)).alias("s")).select("s.*").first()
    if start.after is None:
        raise ValueError(f"{path} holds no Categories object")
    base = start.after + 1                                      # depth within the object of categories
    pieces = pieces.where(_place() > _place(start.block, start["at"]))
    end = pieces.where(F.col("after") < base).agg(F.min(_place()).alias("e")).select("e.*").first()
    if end.block is None:
        raise ValueError(f"{path} ends within its Categories object")
    pieces = pieces.where(_place() <= _place(end.block, end["at"]))

    # A part starts with the object of categories, a category or a product.
    starts = F.col("opens") & (F.col("depth") <= base + 2)
    category = F.col("opens") & (F.col("depth") == base + 1)
    pieces = _with_total(pieces, starts.cast("int"), "part").withColumn("part", F.col("part") + starts.cast("int"))
    pieces = _with_total(pieces, category.cast("int"), "position")
    parts = (pieces.groupBy("part")
             .agg(F.min(F.when(starts, F.col("depth") - base)).alias("level"),
                  F.max(F.col("position") + category.cast("int")).alias("position"),
                  F.max_by("after", _place()).alias("after"),
                  F.array_sort(F.collect_list(F.struct(*ORDER, "value"))).alias("pieces")))
    # Each part is read as if the objects around it began with it; the next part's name, which
    # ends the text, gets a null, and surplus braces do no harm.
    text = F.concat(F.element_at(F.array(F.lit("{"), F.lit('{"":{'), F.lit('{"":{"":{')), (F.col("level") + 1).cast("int")),
                    F.array_join("pieces.value", "{"), F.when(F.col("after") >= base, "null").otherwise(""), F.lit("}}}"))
    none = F.array().cast("array<struct<key:string,value:string>>")
    parts = (parts.select("part", "level", "position", "after", _members(text).alias("outer"))
             .withColumn("inner", F.when(F.col("level") > 0, _members(F.get("outer", F.lit(0))["value"])).otherwise(none)))
    parts.write.parquet(f"{stored}/parts")
    return _export_lines(spark.read.parquet(f"{stored}/parts"), base)


def _export_lines(parts: DataFrame, base: int) -> DataFrame:
    """Export lines from parts: part, level (0 the object of categories, 1 a category, 2 a
    product), position, after, outer and inner (members among categories and among products,
    each starting with the part itself and ending with the next one's name)."""
    last = lambda members: F.try_element_at(F.col(members), F.lit(-1))["key"]
    follows = F.when(F.col("after") == base, last("outer")).when(F.col("after") == base + 1, last("inner"))
    names = parts.select((F.col("part") + 1).alias("part"), follows.alias("name"))
    parts = parts.join(names, "part", "left")
    categories = (parts.where(F.col("level") == 1).groupBy(F.col("name").alias("category"))
                  .agg(F.max("position").alias("position")))

    def between(members: str, own: Column, open_depth: int) -> Column:
        """Members that are no objects: neither the part itself nor the next part's name."""
        rest = F.size(members) - own.cast("int") - (F.col("after") == open_depth).cast("int")
        return F.slice(members, own.cast("int") + 1, F.greatest(rest, F.lit(0)))

    quoted = lambda name: F.regexp_extract(F.to_json(F.struct(name.alias("n"))), r'(?s)^\{"n":(.*)\}$', 1)
    body = lambda name, products: F.concat(F.lit('{"position":'), F.col("position").cast("string"), F.lit(',"category":'),
                                           quoted(name), F.lit(',"products":'), products, F.lit("}"))
    product = F.concat(F.lit("{"), quoted(F.col("name")), F.lit(":"), F.get("inner", F.lit(0))["value"], F.lit("}"))
    line = lambda place: (3 * F.col("part") + place).cast("bigint").alias("line_no")
    parts = parts.withColumn("odd", between("inner", F.col("level") == 2, base + 1))
    within = parts.where(F.col("level") > 0).join(categories, "position")
    own = within.select(line(0), body(F.col("category"), F.when(F.col("level") == 2, product).otherwise("{}")).alias("body"))
    odd = within.where(F.size("odd") > 0).select(line(1), body(F.col("category"), F.to_json("odd")).alias("body"))
    loose = parts.withColumn("odd", between("outer", F.col("level") > 0, base)).where(F.size("odd") > 0)
    return own.unionByName(odd).unionByName(
        loose.select(line(2), body(F.get("odd", F.lit(0))["key"], F.to_json("odd")).alias("body")))
