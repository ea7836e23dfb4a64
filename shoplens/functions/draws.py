"""Seeded pseudo-random draws that do not depend on partitioning.

A draw is a pure function of ``(seed, salt, row key)``: the first 60 bits of an MD5 digest.
The same rows come out however the data is split, retried or re-run, which Spark's
``rand`` and ``sample`` cannot promise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DRAW_RANGE = 1 << 60


def draw(seed: int, salt: str, key: str | Column) -> Column:
    """An integer in [0, 2**60) determined by seed, salt and key."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def uniform(seed: int, salt: str, key: str | Column) -> Column:
    """A DOUBLE in [0, 1) determined by seed, salt and key."""
    return draw(seed, salt, key) / F.lit(float(DRAW_RANGE))


def weighted_choice(seed: int, salt: str, key: str | Column, values, weights) -> Column:
    """Pick one of ``values`` with integer ``weights`` (a cumulative ``when`` chain)."""
    total = sum(weights)
    ticket = draw(seed, salt, key) % F.lit(total)
    expr = None
    bound = 0
    for value, weight in zip(values, weights):
        bound += weight
        cond = ticket < F.lit(bound)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr
