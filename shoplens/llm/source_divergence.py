"""Which words set the sources of a language apart, and how far the sources differ.

Words are counted by 64-bit digests, so that a word's text does not travel with its counts.
A table of all digests with the least and the greatest word of each shows where two words share
one; such words are counted again under their own text.  Words are joined back to their digests
only for the rows that are returned.

Shares of a word are whole numbers of billionths, with one occurrence added to every word, and
the divergence of a share p from a share q is (p - q)^2 / q, rounded down.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import fresh_dir

BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_DOCUMENTS = 3         # documents of a language that a word must occur in
SHARES = 1_000_000_000
TOP_WORDS = 200
CELLS = 1 << 20             # (word, source) shares compared at a time in one task


def word_digest(word: Column) -> Column:
    return F.xxhash64(word)


def _texts(docs: DataFrame) -> DataFrame:
    """Each document's language, source and words, in lower case for ASCII letters."""
    low = F.translate(F.coalesce("text", F.lit("")), CAPITALS, SMALL)
    return docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
                       F.array_remove(F.split(low, BETWEEN_WORDS), "").alias("words"))


def _marks(texts: DataFrame) -> DataFrame:
    """One row for each occurrence of a word, then one for each of a document's different words."""
    return (texts.select("lang", "source", F.size("words").alias("n"),
                         F.posexplode(F.concat("words", F.array_distinct("words"))).alias("at", "word"))
            .select("lang", "source", "word", (F.col("at") < F.col("n")).alias("occurs")))


def _counted(marks: DataFrame, *key: str) -> DataFrame:
    return marks.groupBy("lang", "source", *key).agg(F.count_if("occurs").alias("count"),
                                                     F.count_if(~F.col("occurs")).alias("docs"))


def count_words(docs: DataFrame, digest=word_digest) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, source, digest, spelled, count, docs) and names (digest, word).

    ``spelled`` is the word itself where its digest belongs to several words, else null.
    """
    spark = docs.sparkSession
    texts = _texts(docs)
    path = fresh_dir(spark, "word_names")
    (texts.select(F.explode(F.array_distinct("words")).alias("word")).select(digest(F.col("word")).alias("digest"), "word")
     .distinct().groupBy("digest").agg(F.min("word").alias("word"), F.max("word").alias("last")).write.parquet(path))
    names = spark.read.parquet(path)
    shared = names.where("word <> last").select("digest")

    marks = _marks(texts).withColumn("digest", digest(F.col("word")))
    counts = _counted(marks, "digest").withColumn("spelled", F.lit(None).cast("string"))
    if not shared.isEmpty():
        again = _counted(marks.join(shared, "digest", "left_semi").withColumnRenamed("word", "spelled"), "digest", "spelled")
        counts = counts.join(shared, "digest", "left_anti").unionByName(again)
    return counts, names.select("digest", "word")


def share(count: np.ndarray, total: int) -> np.ndarray:
    """1 + floor(SHARES * (count + 1) / total), exact for totals up to 9 * 10**15.  The product
    may not fit into 64 bits, so the quotient is worked out three digits at a time."""
    value, rest = np.divmod(count + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        value = value * 1000 + more
    return value + 1


def _distances(totals: dict[str, dict[str, int]]):
    """Sums of divergences between all sources of a language, over each batch of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                words = batch.filter(pc.equal(batch.column("lang"), lang)).column("sources")
                total = totals[lang]
                names = pa.array(total)
                sums = np.array(list(total.values()))
                step = max(1, CELLS // len(sums))
                for first in range(0, len(words), step):
                    part = words.slice(first, step)
                    cell = part.flatten()
                    counts = np.zeros((len(part), len(sums)), np.int64)
                    at = pc.index_in(cell.field("source"), names).to_numpy()
                    counts[pc.list_parent_indices(part).to_numpy(), at] = cell.field("count").to_numpy()
                    q = np.stack([share(counts[:, i], int(n)) for i, n in enumerate(sums)], axis=1)
                    for i in range(len(sums)):
                        away = q[:, i:i + 1] - q
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(sums)), pa.array([names[i].as_py()] * len(sums)), names,
                             pa.array((away * away // q).sum(axis=0))], ["lang", "source", "item", "value"])
    return run


def source_divergence(docs: DataFrame, top: int = TOP_WORDS, digest=word_digest) -> DataFrame:
    """(lang, source, part, item, value, rank) for ``docs`` (text, lang, source).

    Part ``pair`` holds each other source of the language, the most different first; part
    ``term`` the ``top`` words that a source uses more than its language does.  Only words in
    ``LEAST_DOCUMENTS`` documents of the language count.  Missing texts, languages and sources
    count as empty, repeated rows as further documents.  Sources without words have rows in
    part ``pair`` as well, with value 0 if their language keeps no word.  Ties are in order of
    ``item``.

    Totals of the sources are sent to all tasks.  As the result lists every two sources of a
    language, they are never more than the square root of its rows.
    """
    spark = docs.sparkSession
    counts, names = count_words(docs, digest)
    path = fresh_dir(spark, "kept_words")
    (counts.groupBy("lang", "digest", "spelled")
     .agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"),
          F.collect_list(F.struct("source", "count")).alias("sources"))
     .where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs").write.parquet(path))
    kept = spark.read.parquet(path)

    each = kept.select("lang", "digest", "spelled", F.col("count").alias("lang_count"), F.inline("sources"))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("words"), F.sum("count").alias("lang_total"))
    groups = (docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source")).distinct()
              .join(each.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(vocabulary, "lang", "left").na.fill(0)
              .select("lang", "source", (F.col("total") + F.col("words")).alias("total"),
                      (F.col("lang_total") + F.col("words")).alias("lang_total")))
    path = fresh_dir(spark, "source_totals")
    groups.write.parquet(path)
    groups = spark.read.parquet(path)
    totals: dict[str, dict[str, int]] = {}
    for lang, source, total, _ in groups.toLocalIterator():
        totals.setdefault(lang, {})[source] = total

    summed = (kept.select("lang", "sources")
              .mapInArrow(_distances(totals), "lang string, source string, item string, value bigint")
              .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
             .where("source <> item").join(summed, ["lang", "source", "item"], "left").na.fill(0, ["value"]))
    order = [F.col("value").desc(), "item"]
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                         F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)).alias("rank"))

    def part_of(count: str, total: str) -> Column:
        return F.expr(f"1 + cast({count} + 1 as decimal(19, 0)) * {SHARES} div {total}")

    own = (each.join(F.broadcast(groups), ["lang", "source"])
           .withColumns({"p": part_of("count", "total"), "q": part_of("lang_count", "lang_total")}).where("p > q")
           .select("lang", "source", "digest", "spelled", F.expr("(p - q) * (p - q) div q").alias("value")))
    best = Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
    # With all that tie for the last place, as only their texts can tell them apart.
    close = own.withColumn("place", F.rank().over(best)).where(F.col("place") <= top)
    terms = close.join(names, "digest").select("lang", "source", F.lit("term").alias("part"),
                                               F.coalesce("spelled", "word").alias("item"), "value")
    terms = (terms.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
             .where(F.col("rank") <= top))
    return pairs.unionByName(terms)
