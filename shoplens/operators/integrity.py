"""Constraint checks that return the violating rows.

Parquet tables cannot enforce keys, so each declared constraint of the shop schema is a
job: primary keys (present and unique), required names, and references to a parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """One row per key value that is NULL or carried by more than one row."""
    return (df.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("id").isNull() | (F.col("rows") > 1))
            .select(F.lit(table_name).alias("table_name"), "id", "rows"))


def not_null_violations(df: DataFrame, table_name: str, column: str = "name",
                        key: str = "id") -> DataFrame:
    """One row per row whose required ``column`` is NULL (empty text is a value)."""
    return (df.where(F.col(column).isNull())
            .select(F.lit(table_name).alias("table_name"), F.col(key).alias("id")))


def rows_of_values(rows: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` is among ``values``, which are usually few.

    The values are shuffled on their own (evenly, as Spark drops a repartitioning by a column that
    they are dealt by already), so that their number is known before the rows are joined.  When
    they are few, the rows need not be sorted by a column of which one value may hold a large
    share of them.
    """
    return rows.join(values.hint("rebalance"), column, "left_semi")


def foreign_key_violations(child: DataFrame, table_name: str, column: str,
                           parent: DataFrame, parent_key: str = "id",
                           key: str = "id") -> DataFrame:
    """Child rows whose non-null ``column`` matches no parent key (one row per child
    key and value).

    The distinct referenced values are checked against the parent first, so the anti
    join runs on values, not rows, and a hot value costs one row.  The child rows are
    then picked by a semi join with the (usually tiny) set of missing values.
    """
    values = child.where(F.col(column).isNotNull()).select(column).distinct()
    parents = parent.select(F.col(parent_key).alias(column))
    missing = values.join(parents, column, "left_anti")
    return (rows_of_values(child.select(F.col(key).alias("id"), column), missing, column)
            .distinct()
            .select(F.lit(table_name).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    "id", F.col(column).alias("missing")))
