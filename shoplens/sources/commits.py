"""A store's commit log: which loads count, in which order they took effect.

A load first writes its rows to a folder of its own and then enters itself in the log under the
next free number.  A number can be taken once, so of several loads that finish together one goes
first and the others look at what it stored before they try the next number.  Readers open only
the folders that the log names: a load shows all of its rows at once, and one that broke off
leaves nothing visible.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import _fs, path_exists

RANGES = 64         # most key ranges that narrow the scan of earlier loads


def _create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file and say so, or leave everything as it is if ``path`` exists.

    The text is written under another name first, so the file is never seen half written.  It
    gets its name by a link on local disks and by renaming elsewhere, both of which fail where
    the name is taken; the file system must rename atomically, as HDFS does.
    """
    fs, target = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if fs.getUri().getScheme() != "file":
        if fs.rename(draft, target):
            return True
        fs.delete(draft, False)
        return False
    new, old = (jvm.java.io.File(p.toUri().getPath()).toPath() for p in (target, draft))
    try:
        jvm.java.nio.file.Files.createLink(new, old)
        return True
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" not in str(e.java_exception):
            raise
        return False
    finally:
        fs.delete(draft, False)


def enter(spark: SparkSession, log: str, version: int, entry: dict[str, Any]) -> bool:
    """Take number ``version`` of ``log`` for a load, unless another load has it."""
    return _create_once(spark, f"{log}/{version:012d}.json", json.dumps({"version": version, **entry}))


def entries(spark: SparkSession, log: str) -> list[dict[str, Any]]:
    """All entries in order: one small record per load, whatever the loads hold."""
    if not path_exists(spark, log):
        return []
    return sorted((json.loads(r.value) for r in spark.read.text(log, wholetext=True).collect()),
                  key=lambda e: e["version"])


def near_keys(keys: DataFrame, column: str) -> Column:
    """A test on ``column`` that holds for all of the ``keys``' values and for few far from them.

    It is a list of at most ``RANGES`` + 1 ranges, which reaches the scan: a store whose files
    are sorted by the column is read only where the keys can be.
    """
    key = F.col(column)
    span = keys.agg(F.min(key).alias("least"), F.max(key).alias("greatest")).first()
    if span.least is None:
        return F.lit(False)
    width = (span.greatest - span.least) // RANGES + 1
    ranges = (keys.where(key.isNotNull()).groupBy(F.floor((key - F.lit(span.least)) / F.lit(width)))
              .agg(F.min(key).alias("least"), F.max(key).alias("greatest")).collect())
    test = F.lit(False)
    for r in ranges:
        test = test | key.between(r.least, r.greatest)
    return test
