"""Quality scores of documents from their statistics.

Statistics of a text (the mix of characters, word lengths, repetition) are mapped to random
Fourier features, whose inner products approximate a Gaussian kernel.  A ridge regression on
them is solved from its normal equations, which every partition sums up for itself, and an
isotonic function turns its output into the probability of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.labelled import calibrated, fit_calibration
from shoplens.llm.near_copies import shingles
from shoplens.llm.texts import map_texts
from shoplens.llm.words import Block, find_words, text_blocks

FEATURES = 256
RIDGE = 1e-3
WIDTH = 3.0            # of the kernel, in standard deviations of a statistic


def _bytes(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(chars.encode(), np.uint8))


KINDS = np.stack([_bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789"), _bytes("#$%&*@^~=+<>{}[]\\_`/"),
                  _bytes("|"), _bytes("!?"), _bytes(".,;:"), _bytes(" \t\r"), _bytes("\n")], axis=1).astype(np.int64)


def repetition(rows: np.ndarray, items: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of different items and the count of the most frequent one, for each row."""
    order = np.lexsort((items, rows))
    rows, items = rows[order], items[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (items[1:] != items[:-1])
    at = np.flatnonzero(new)
    most = np.zeros(n_rows, np.int64)
    np.maximum.at(most, rows[at], np.diff(np.append(at, len(rows))))
    return np.bincount(rows[at], minlength=n_rows), most


def statistics(block: Block) -> np.ndarray:
    """One row of statistics per text; all are finite, also for an empty text."""
    n = len(block.offsets) - 1
    size = np.maximum(np.diff(block.offsets), 1)
    kinds = np.stack([np.bincount(block.data[a:b], minlength=256) for a, b in
                      zip(block.offsets[:-1], block.offsets[1:], strict=True)]) @ KINDS
    words = find_words(block)
    count = np.bincount(words.row, minlength=n)
    some = np.maximum(count, 1)
    length = words.end - words.start
    different, most = repetition(words.row, words.hash, n)
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1]))
    runs, run = shingles(words.hash, words.row, n)
    return np.column_stack([
        np.log1p(count), np.sqrt(kinds / size[:, None]),
        np.bincount(words.row, length, n) / some / 5, np.bincount(words.row, length <= 3, n) / some * 2,
        different / some, np.sqrt(most / some), np.sqrt(np.bincount(words.row[again], minlength=n) / some),
        repetition(runs, run, n)[0] / np.maximum(np.bincount(runs, minlength=n), 1)])


class QualityModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray      # of the random features
    shift: np.ndarray
    solution: np.ndarray     # ridge coefficients, the intercept last
    calibration: IsotonicRegressionModel | None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Random Fourier features of statistics, and a constant."""
        angle = np.clip((stats - self.mean) / self.scale, -8, 8) @ self.weights + self.shift
        return np.column_stack([np.cos(angle) * np.sqrt(2 / len(self.shift)), np.ones(len(stats))])


def _sums(rows: DataFrame, values) -> np.ndarray:
    """Sum over all ``rows`` of the matrices that ``values(statistics, labels)`` gives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            stats = np.array(batch.column("stats").to_pylist(), float)
            if len(stats):
                own = values(stats, batch.column("label").to_numpy().astype(float))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = [np.frombuffer(r.sums) for r in rows.mapInArrow(run, "sums binary").collect()]
    return np.sum(parts, axis=0)


def fit_quality(training: DataFrame, seed: int = 7, features: int = FEATURES, ridge: float = RIDGE) -> QualityModel:
    """Fit on ``training`` (text, label 0/1, part 0 to 3), a bounded sample.  Rows of part 0
    are kept for the calibration.  Without any rows every text scores 0.5."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                stats = statistics(block)
                part = batch.slice(block.first, len(stats))
                yield pa.RecordBatch.from_arrays([pa.array(list(stats)), part.column("label"), part.column("part")],
                                                 ["stats", "label", "part"])

    rows = training.mapInArrow(measure, "stats array<double>, label int, part int").coalesce(16).persist()
    width = statistics(Block(0, np.zeros(0, np.uint8), np.zeros(2, np.int64))).shape[1]
    moments = _sums(rows, lambda x, _: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
    draw = np.random.default_rng(seed)
    weights = draw.normal(0, 1 / WIDTH, (width, features))
    shift = draw.uniform(0, 2 * np.pi, features)
    if not np.ndim(moments):
        return QualityModel(np.zeros(width), np.ones(width), weights, shift, np.zeros(features + 1), None)
    n, mean, square = moments[0], moments[1:width + 1], moments[width + 1:]
    mean, square = mean / n, square / n
    model = QualityModel(mean, np.sqrt(np.maximum(square - mean**2, 1e-6)), weights, shift, np.zeros(features + 1), None)

    def equations(stats: np.ndarray, label: np.ndarray) -> np.ndarray:
        z = model.features(stats)
        return np.column_stack([z.T @ z, z.T @ label]).ravel()

    fitted = rows.where("part <> 0")
    sums = _sums(fitted if not fitted.isEmpty() else rows, equations).reshape(features + 1, features + 2)
    penalty = ridge * n * np.eye(features + 1) / features
    penalty[-1, -1] = 1e-9
    model = model._replace(solution=np.linalg.solve(sums[:, :-1] + penalty, sums[:, -1]))
    kept = rows.where("part = 0").select("stats", "label").toPandas()       # a quarter of the sample
    raw = model.features(np.array(kept["stats"].tolist()).reshape(-1, width)) @ model.solution
    scored = training.sparkSession.createDataFrame(list(zip(raw.tolist(), kept["label"].tolist(), strict=True)),
                                                   "score double, label int")
    model = model._replace(calibration=fit_calibration(scored))
    rows.unpersist()
    return model


def score_quality(docs: DataFrame, model: QualityModel, whole_rows: bool = False) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text; other columns are ignored):
    the probability of label 1.  A null text counts as empty, and both get a score.  Texts are
    measured whole, equal ones score the same, and an empty table gives an empty result.  With
    ``whole_rows`` a struct ``row`` of all columns stands in place of doc_id."""
    plain = model._replace(calibration=None)          # what tasks need
    raw = map_texts(docs, lambda: lambda block, _: [pa.array(plain.features(statistics(block)) @ plain.solution)],
                    "raw double", whole_rows)
    return raw.select(raw.columns[0], calibrated(model.calibration, F.col("raw")).alias("score"))
