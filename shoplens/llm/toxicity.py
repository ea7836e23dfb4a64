"""Toxicity scores of documents from gradient-boosted trees over a few dense features.

The features are the density of abusive terms, how close they stand to words that address
the reader, capitals, punctuation and obfuscated spellings.  The lexicon of abusive terms is
learnt from the training rows: whole words, and word beginnings for languages that build
them by composition, that are many times as frequent in documents marked toxic.  An isotonic
function turns the trees' output into the probability of label 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.labelled import calibrated, fit_calibration
from shoplens.llm.texts import map_texts
from shoplens.llm.words import LOWER, Block, Words, find_words, text_blocks

PREFIXES = (5, 6, 7, 8, 10)      # bytes
SUPPORT = 0.005                  # least share of toxic training texts that hold a term
STRONG, WEAK = 3.5, 2.0          # log of how many times as frequent a term is there
NEAR_WORDS = 5
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "tú", "ti", "tus", "usted", "vosotros")


def _hashes(words: tuple[str, ...]) -> np.ndarray:
    return np.sort(np.concatenate([find_words(b).hash for b in text_blocks(pa.array(words))]))


class Lexicon:
    """Terms with their weights, looked up by hash."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(terms)
        self.terms, self.weights = terms[order], weights[order]
        self.maybe = np.zeros(1 << 20, bool)          # spares most words the search
        self.maybe[terms >> np.uint64(44)] = True

    def __call__(self, words: Words) -> np.ndarray:
        """The highest weight among each word's terms, 0 for most words."""
        best = np.zeros(len(words.row))
        for term in (words.hash, *words.prefix.T):
            at = np.flatnonzero(self.maybe[term >> np.uint64(44)])
            found = np.searchsorted(self.terms, term[at])
            found[found == len(self.terms)] = 0
            hit = self.terms[found] == term[at] if len(self.terms) else np.zeros(len(at), bool)
            best[at[hit]] = np.maximum(best[at[hit]], self.weights[found[hit]])
        return best


def features(block: Block, lexicon: Lexicon, addressed: np.ndarray) -> np.ndarray:
    """One row of dense features per text; all are finite, also for an empty text."""
    n = len(block.offsets) - 1
    words = find_words(block, PREFIXES)
    count = np.maximum(np.bincount(words.row, minlength=n), 1)
    weight = lexicon(words)
    strong, weak = weight >= STRONG, weight >= WEAK
    you = np.flatnonzero(np.isin(words.hash, addressed))
    at = np.flatnonzero(strong)
    near = np.zeros(len(at), bool)
    if len(you) and len(at):
        right = np.searchsorted(you, at)
        for other in (you[np.minimum(right, len(you) - 1)], you[np.maximum(right - 1, 0)]):
            near |= (abs(other - at) <= NEAR_WORDS) & (words.row[other] == words.row[at])
    highest = np.zeros(n)
    np.maximum.at(highest, words.row, weight)
    low = LOWER[block.data]
    letter = (low >= 97) & (low <= 122)
    sign = np.isin(low, np.frombuffer(b"0134578@$!*", np.uint8))
    row = lambda at: np.bincount(np.searchsorted(block.offsets, at, "right") - 1, minlength=n)
    size = np.maximum(np.diff(block.offsets), 1)
    return np.column_stack([
        np.bincount(words.row[strong], minlength=n), np.bincount(words.row[strong], minlength=n) / count,
        np.bincount(words.row[weak], minlength=n) / count, np.bincount(words.row, weight, n) / count, highest,
        np.bincount(words.row[at[near]], minlength=n) / count,
        row(np.flatnonzero(low != block.data)) / size, row(np.flatnonzero((low == 33) | (low == 63))) / size,
        row(np.flatnonzero(letter[:-2] & sign[1:-1] & letter[2:]) + 1) / count, np.log1p(count)])


class ToxicityModel(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None


def learn_lexicon(training: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(terms, weights) from (text, label) rows, a bounded sample.  A term's weight is the
    logarithm of how many times as many toxic texts hold it."""
    def holds(known: np.ndarray | None):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                seen = []
                for block in text_blocks(batch.column("text")):
                    words = find_words(block, PREFIXES)
                    cut = np.searchsorted(words.row, np.arange(len(block.offsets)))
                    terms = np.column_stack([words.hash, words.prefix])
                    seen += [np.unique(terms[a:b]) for a, b in zip(cut[:-1], cut[1:], strict=True)]
                term, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *seen]), return_counts=True)
                keep = term != 0 if known is None else np.isin(term, known)
                yield pa.RecordBatch.from_arrays([pa.array(term[keep].view(np.int64)), pa.array(n[keep])], ["term", "n"])
        return run

    totals = {r.label: r.n for r in training.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    count = lambda label, known: (training.where(F.col("label") == label).select("text")
                                  .mapInArrow(holds(known), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")))
    # A text holds each term once, so at most (terms in a text) / SUPPORT terms are frequent.
    common = count(1, None).where(F.col("n") >= max(4, SUPPORT * toxic)).toPandas()
    terms = np.sort(common["term"].to_numpy(np.int64).view(np.uint64))
    within = dict(zip(common["term"], common["n"], strict=True))
    beyond = {r.term: r.n for r in count(0, terms).collect()}
    weights = np.array([np.log(within[t] / (toxic + 1)) - np.log((beyond.get(t, 0) + 2) / (other + 2))
                        for t in terms.view(np.int64).tolist()])
    keep = weights >= WEAK
    return terms[keep], weights[keep]


def _measure(rows: DataFrame, terms: np.ndarray, weights: np.ndarray, whole_rows: bool = False) -> DataFrame:
    """``features`` of each text, beside doc_id or the whole row."""
    def start():
        lexicon, addressed = Lexicon(terms, weights), _hashes(SECOND_PERSON)
        return lambda block, _: [pa.array(list(features(block, lexicon, addressed)))]

    found = map_texts(rows, start, "dense array<double>", whole_rows)
    return found.select(found.columns[0], array_to_vector("dense").alias("features"))


def fit_toxicity(training: DataFrame, trees: int = 15, depth: int = 3) -> ToxicityModel:
    """Fit on ``training`` (text, label 0/1, part 0 to 3), a bounded sample.  The lexicon is
    learnt from parts 2 and 3, the trees from all but part 0, and the calibration from it.
    Without rows of both labels every text scores their one label, or 0 without any."""
    labels = {r.label for r in training.where("part <> 0").select("label").distinct().collect()}
    terms, weights = learn_lexicon(training.where("part >= 2"))
    if len(labels) < 2:
        only = float(max(labels, default=0))
        return ToxicityModel(terms, weights, None, fit_calibration(
            training.sparkSession.createDataFrame([(0.0, int(only))], "score double, label int")))
    rows = (_measure(training, terms, weights, whole_rows=True).select("row.label", "row.part", "features")
            .coalesce(8).persist())
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=trees, maxDepth=depth, seed=5,
                          stepSize=0.3).fit(rows.where("part <> 0"))
    scored = model.transform(rows.where("part = 0")).select(vector_to_array("probability")[1].alias("score"), "label")
    fitted = ToxicityModel(terms, weights, model, fit_calibration(scored))
    rows.unpersist()
    return fitted


def score_toxicity(docs: DataFrame, model: ToxicityModel, whole_rows: bool = False) -> DataFrame:
    """(doc_id, score) for every row of ``docs`` (doc_id, text; other columns are ignored):
    the probability that the text is toxic.  A null text counts as empty; both get a score.
    Texts are measured whole, equal ones score the same, and an empty table gives an empty result.
    With ``whole_rows`` a struct ``row`` of all columns stands in place of doc_id."""
    measured = _measure(docs, model.terms, model.weights, whole_rows)
    first = measured.columns[0]
    if model.trees is None:
        return measured.select(first, calibrated(model.calibration, F.lit(0.0)).alias("score"))
    raw = model.trees.transform(measured).select(first, vector_to_array("probability")[1].alias("raw"))
    return raw.select(first, calibrated(model.calibration, F.col("raw")).alias("score"))
