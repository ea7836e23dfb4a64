"""Training rows and calibration shared by the document classifiers."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
TRAINING_ROWS = 20_000


def training_texts(docs: DataFrame, labels: DataFrame, label: str, path: str,
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """(text, label, part) of at most ``rows`` labelled documents, chosen by a hash of their
    id, stored under ``path``.

    ``part`` is 0 to 3, for splitting the rows.  Labels that are null or whose document is
    missing are left out; a document with several labels counts with the smallest.
    """
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
              .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)).cast("int")))
    # At most ``rows`` ids and labels are broadcast.
    docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", "part") \
        .write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fit_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """A rising step function from (score, label) rows to the share of label 1.  None if
    there are no rows."""
    if scored.isEmpty():
        return None
    rows = scored.select(F.col("label").cast("double").alias("label"), array_to_vector(F.array("score")).alias("features"))
    return IsotonicRegression().fit(rows.coalesce(1))        # bounded by the training rows


def calibrated(model: IsotonicRegressionModel | None, score: Column) -> Column:
    """The calibrated value of a raw score, linear between the function's steps."""
    if model is None:
        return F.lit(0.5)
    points = sorted(zip(model.boundaries.toArray().tolist(), model.predictions.toArray().tolist(), strict=True))
    xs, ys = (F.lit([float(p[i]) for p in points]) for i in (0, 1))
    above = F.size(F.filter(xs, lambda x: x <= score))
    last = len(points)
    x0, x1 = F.get(xs, above - 1), F.get(xs, above)
    y0, y1 = F.get(ys, above - 1), F.get(ys, above)
    inside = y0 + (y1 - y0) * (score - x0) / (x1 - x0)
    value = F.when(above == 0, F.lit(points[0][1])).when(above == last, F.lit(points[-1][1])).otherwise(inside)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), value))
