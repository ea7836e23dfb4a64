"""What each filter of a corpus removes, in every order in which the filters could run.

A document is removed by the first filter that it fails, so a filter's yield depends on what
runs before it.  Documents are first counted by the set of filters that they fail: the orders are
then worked out on a few rows, whatever the size of the corpus.

All orders are ranked as words in a dictionary.  The orders that begin with the same filters have
consecutive ranks (the first one's follows from its Lehmer code).  A set of failed filters is
removed at step k by exactly those orders whose first k - 1 filters it passes and whose k-th it
fails, which makes a few such intervals.  Its count is added where an interval begins and taken
off where it ends, and running sums over the ranks give the number removed at each step of each
order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_BREAK = r"[ \t-\r]+"
SPREAD = 16         # tasks that the documents of one often repeated text are dealt to


def failures(text: Column, repeated: Column) -> dict[str, Column]:
    """The corpus's filters by letter: A too few words, B too many repeated ones, C too many
    capitals, D markup signs, E a text that ``repeated`` says was seen before."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * capitals.cast("bigint") > 3 * F.length(text),
            "D": text.rlike("[#$%&*|]"),
            "E": repeated}


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the language) and ``fails``, the letters of the filters that a
    document fails, for every row of ``docs`` (doc_id, text, lang).

    Texts count as repeated if an equal one has a smaller doc_id.  Only digests of the texts are
    shuffled to find out.  A null text or language counts as empty, and a row without doc_id
    never as repeated.
    """
    text = F.coalesce("text", F.lit(""))
    own = failures(F.col("text"), F.lit(False))
    facts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                        F.unhex(F.sha2(text, 256)).alias("digest"),
                        F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in own.items())).alias("fails"))
    first = (docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest")).groupBy("digest")
             .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows"))
    first = first.withColumn("deal", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    facts = facts.withColumn("deal", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
    repeated = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False))
    return facts.join(first, ["digest", "deal"], "left").select(
        "doc_id", "part", F.concat("fails", F.when(repeated, "E").otherwise("")).alias("fails"))


def removal_intervals(filters: Sequence[str]) -> Iterator[tuple[str, int, str, int, int]]:
    """(fails, step, filter, first, end): orders ranked from ``first`` up to ``end`` remove
    documents that fail ``fails`` at ``step``, by ``filter``."""
    n = len(filters)
    for chosen in range(1, 1 << n):
        fails = {f for i, f in enumerate(filters) if chosen >> i & 1}
        for step in range(1, n - len(fails) + 2):
            for begin in permutations(filters, step):
                if begin[-1] in fails and not fails & set(begin[:-1]):
                    left, first = list(filters), 0
                    for f in begin:
                        first += left.index(f) * factorial(len(left) - 1)
                        left.remove(f)
                    yield "".join(sorted(fails)), step, begin[-1], first, first + factorial(len(left))


def audit_orders(failed: DataFrame, filters: str, counts: Mapping[str, Column]) -> DataFrame:
    """One row per part, order of ``filters`` (a string of letters) and step.

    ``failed`` holds ``part`` and ``fails`` (letters in alphabetical order) for every document.
    ``kept``, ``removed``, ``redundant`` (failing the step's filter but removed before) and
    ``unique_fails`` (failing no other filter) count documents; ``counts`` names further columns,
    which count the removed documents that meet a condition.  ``shapley`` is what the filter
    removes in all orders together.  Steps that remove nothing are listed as well.
    """
    spark = failed.sparkSession
    letters = sorted(filters)
    n = len(letters)
    by_set = failed.groupBy("part", "fails").agg(
        F.count("*").alias("removed"), *(F.count_if(test).alias(name) for name, test in counts.items()))
    names = ["removed", *counts]

    # The tables of intervals and orders depend on the number of filters alone.
    spans = spark.createDataFrame(list(removal_intervals(letters)),
                                  "fails string, step int, filter string, first int, end int")
    orders = spark.createDataFrame(
        [(rank, "".join(order), step, f) for rank, order in enumerate(permutations(letters))
         for step, f in enumerate(order, 1)], "rank int, filter_order string, step int, filter string")

    ends = by_set.join(F.broadcast(spans), "fails").select(
        "part", "step", F.explode(F.array(
            *(F.struct(F.col(at).alias("rank"), *((F.col(x) * sign).alias(x) for x in names))
              for at, sign in (("first", 1), ("end", -1))))).alias("change"))
    changes = ends.groupBy("part", "step", "change.rank").agg(*(F.sum(f"change.{x}").alias(x) for x in names))

    alone = [F.sum(F.when(F.col("fails") == f, F.col("removed")).otherwise(0)).alias(f"only_{f}") for f in letters]
    failing = [F.sum(F.when(F.contains("fails", F.lit(f)), F.col("removed")).otherwise(0)).alias(f"all_{f}")
               for f in letters]
    parts = by_set.groupBy("part").agg(F.sum("removed").alias("total"), *alone, *failing)

    def of_filter(prefix: str) -> Column:
        return reduce(lambda rest, f: F.when(F.col("filter") == f, F.col(f"{prefix}_{f}")).otherwise(rest),
                      letters, F.lit(None).cast("bigint"))

    so_far = Window.partitionBy("part", "step").orderBy("rank")
    steps = Window.partitionBy("part", "rank").orderBy("step")
    ranks = F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank")
    grid = (parts.select("*", ranks).join(F.broadcast(orders), "rank")
            .join(changes, ["part", "step", "rank"], "left"))
    return (grid.withColumns({x: F.coalesce(F.sum(x).over(so_far), F.lit(0)) for x in names})
            .withColumns({"kept": F.col("total") - F.sum("removed").over(steps),
                          "redundant": of_filter("all") - F.col("removed"),
                          "unique_fails": of_filter("only"),
                          "shapley": F.sum("removed").over(Window.partitionBy("part", "filter"))})
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *counts, "shapley"))
