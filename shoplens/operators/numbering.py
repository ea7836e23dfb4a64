"""Gapless row numbering at scale.

``row_number()`` over a window with no ``PARTITION BY`` sends every row to one task, and a
window partitioned by a hot group puts that whole group in one task.  Here rows are
range-partitioned on ``(group, order)`` instead, so a large group spreads over many
partitions; each partition numbers its rows locally, and a small table of per-partition
counts gives every (partition, group) the number of rows that precede it.

Partition ids and in-partition positions depend on how the range exchange split the
rows, and its bounds are sampled from the input, whose order after a shuffle is not
fixed.  The tagged rows are therefore checkpointed to the shared checkpoint folder once:
counts and the join back then read the same positions, and a lost executor cannot make
them disagree.  The numbering is reproducible when the order keys are unique within a
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(df: DataFrame, order_by: Sequence[str | Column],
                partition_by: Sequence[str] = (), start: int = 1,
                output: str = "row_number", num_partitions: int | None = None,
                size: str | None = None) -> DataFrame:
    """Add ``output`` = start, start+1, ... in ``order_by`` order within each group, and the
    group's row count as ``size`` if a name is given.  NULL keys form a group of their own.

    ``order_by`` may hold sort expressions such as ``F.col("date").asc_nulls_last()``.
    Cost: one range exchange of ``df`` written once to the checkpoint folder, one tiny
    aggregate and a join with a table of
    (partition, group) offsets; that table has one row per partition when there are no
    groups, so it is broadcast, and otherwise about one row per group plus one per
    partition, left to the adaptive planner.
    """
    groups = list(partition_by)
    sort_keys = [_as_col(g) for g in groups] + [_as_col(o) for o in order_by]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(n, *sort_keys)
              .sortWithinPartitions(*sort_keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"),
                                                  F.min("_pos").alias("_first"))
    before = (Window.partitionBy(*groups).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    keys = {g: f"_of_{g}" for g in groups}
    offsets = counts.select(
        F.col("_part").alias("_in"), *[F.col(g).alias(k) for g, k in keys.items()], "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(Window.partitionBy(*groups)).alias("_size"))
    if not groups:
        offsets = F.broadcast(offsets)
    same = F.col("_part") == F.col("_in")
    for g, k in keys.items():
        same = same & F.col(g).eqNullSafe(F.col(k))
    place = (F.col("_pos") - F.col("_first") + F.col("_offset") + F.lit(start)).cast("bigint")
    added = [place.alias(output)] + ([F.col("_size").alias(size)] if size else [])
    return ranged.join(offsets, same).select(*df.columns, *added)


def exact_medians(df: DataFrame, value: str, groups: Sequence[str],
                  output: str = "median") -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    Non-null values only.  Unlike ``percentile``/``median`` aggregates, no group's values
    are ever held in one task (see ``exact_quantiles``).
    """
    return exact_quantiles(df, value, groups, {}, median=output)


def exact_quantiles(df: DataFrame, value: str, groups: Sequence[str],
                    quantiles: dict[str, float], median: str | None = None,
                    size: str | None = None) -> DataFrame:
    """Nearest-rank quantiles of ``value`` per group: for each ``name: q`` the value at
    rank ``max(1, ceil(q * n))`` in ascending order (non-null values only).  ``median`` and
    ``size`` name columns for the exact median and the number of values.

    Equal values are counted first, and ranks follow from running sums of the counts, so a
    value costs one row however often it occurs.  The different values are dealt to tasks by
    ranges, so no group is gathered in one task either.
    """
    groups = list(groups)
    ensure_checkpoint_dir(df.sparkSession)
    # Which task holds a value must stay fixed between the sums and the rows they are added to.
    counted = (df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_value"))
               .agg(F.count(F.lit(1)).alias("_n")).repartitionByRange(*groups, "_value")
               .withColumn("_part", F.spark_partition_id()).checkpoint())
    keys = {g: f"_of_{g}" for g in groups}
    of_group = Window.partitionBy(*groups)
    sums = (counted.groupBy("_part", *groups).agg(F.sum("_n").alias("_n")).select(
        F.col("_part").alias("_in"), *[F.col(g).alias(k) for g, k in keys.items()],
        (F.sum("_n").over(of_group.orderBy("_part")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(of_group).alias("_size")))
    same = F.col("_part") == F.col("_in")
    for g, k in keys.items():
        same = same & F.col(g).eqNullSafe(F.col(k))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy("_part", *groups).orderBy("_value"))
    ranked = counted.join(sums, same).withColumn("_upto", upto)

    def at(rank: Column) -> Column:
        holds = (rank <= F.col("_upto")) & (rank > F.col("_upto") - F.col("_n"))
        return F.max(F.when(holds, F.col("_value")))

    columns = [at(F.greatest(F.ceil(F.lit(float(q)) * F.col("_size")), F.lit(1))).alias(name)
               for name, q in quantiles.items()]
    if median:
        middle = (F.col("_size") + 1) / 2
        columns.append(((at(F.floor(middle)) + at(F.ceil(middle))) / 2).alias(median))
    if size:
        columns.append(F.max("_size").alias(size))
    return ranked.groupBy(*groups).agg(*columns)
