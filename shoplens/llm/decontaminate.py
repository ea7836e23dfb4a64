"""Passages of benchmark items in documents, by Wu-Manber multi-pattern search.

The patterns are all runs of 13 consecutive words of an item, or all words of a shorter one.
The search looks at the last two words of the place where a pattern could stand: a table says
how many words can be skipped because no pattern holds that pair further on, and a pair that
ends some pattern leads to the patterns in its bucket, which are compared word by word.
Words are those of ``words.py``.

Spark cuts the items into patterns, one row for each different one, and stores them in files
of a fixed number of patterns.  Executors fetch these files from the shared folder, and a task
searches its texts for the patterns of one file after the other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.texts import Results, map_batches
from shoplens.llm.words import LOWER, Block, Words, find_words, mix, text_blocks
from shoplens.session import fresh_dir

WINDOW = 13
TABLE_BITS = 20
RUN = 256                       # places that one cursor walks over
PATTERNS_AT_ONCE = 200_000      # patterns that a task holds in memory
PAIR = np.uint64(0x9E3779B97F4A7C15)


class Patterns:
    """Patterns of one length with their shift table and suffix buckets."""

    def __init__(self, hashes: np.ndarray, texts: list[bytes], items: list[list[str]]) -> None:
        self.length = hashes.shape[1]
        self.block = min(2, self.length)
        self.most = self.length - self.block + 1
        self.shift = np.full(1 << TABLE_BITS, self.most, np.int64)
        for at in range(self.most):
            np.minimum.at(self.shift, self.slot(self.pair(hashes, at)), self.most - 1 - at)
        suffix = self.pair(hashes, self.length - self.block)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.hashes = suffix[order], hashes[order]
        self.texts, self.items = [texts[i] for i in order], [items[i] for i in order]

    def pair(self, hashes: np.ndarray, at: int) -> np.ndarray:
        first = hashes[..., at]
        return mix(first * PAIR + hashes[..., at + 1]) if self.block == 2 else mix(first)

    @staticmethod
    def slot(pair: np.ndarray) -> np.ndarray:
        return (pair >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def search(self, words: Words, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, pattern) of every occurrence.  ``low`` holds the lower-cased bytes."""
        last = len(words.hash) - self.length + 1
        none = np.zeros(0, np.int64)
        if last <= 0:
            return none, none
        at = np.arange(0, last, RUN)
        stop = np.minimum(at + RUN, last)
        places = []
        back = self.length - self.block
        while len(at):
            here = words.hash[at + back]
            pair = mix(here * PAIR + words.hash[at + back + 1]) if self.block == 2 else mix(here)
            skip = self.shift[self.slot(pair)]
            hit = skip == 0
            if hit.any():
                places.append(np.stack([at[hit].view(np.uint64), pair[hit]]))
            at = at + np.maximum(skip, 1)
            on = at < stop
            at, stop = at[on], stop[on]
        if not places:
            return none, none
        place, pair = np.concatenate(places, axis=1)
        place = place.view(np.int64)
        first, end = np.searchsorted(self.suffix, pair, "left"), np.searchsorted(self.suffix, pair, "right")
        n = end - first
        place, pattern = np.repeat(place, n), np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        for i in range(self.length):
            same = words.hash[place + i] == self.hashes[pattern, i]
            place, pattern = place[same], pattern[same]
        same = words.row[place] == words.row[place + self.length - 1]
        found = [(p, q) for p, q in zip(place[same], pattern[same], strict=True)
                 if _joined(words, low, p, self.length) == self.texts[q]]
        return tuple(np.array(x, np.int64) for x in zip(*found, strict=True)) if found else (none, none)


def _joined(words: Words, low: np.ndarray, first: int, n: int) -> bytes:
    return b" ".join(low[a:b].tobytes() for a, b in zip(words.start[first:first + n], words.end[first:first + n],
                                                        strict=True))


def cut_patterns(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """(text, hashes, items) of each different pattern of ``benchmark`` (item_id, text): its
    words joined by blanks, their 64-bit hashes end to end, and the ids of its items."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                words, low = find_words(block), LOWER[block.data]
                cut = np.searchsorted(words.row, np.arange(len(block.offsets)))
                n = np.minimum(np.diff(cut), window)
                at = [(row, i) for row in np.flatnonzero(n) for i in range(cut[row], cut[row + 1] - n[row] + 1)]
                rows = np.array([row for row, _ in at], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_joined(words, low, i, n[row]) for row, i in at], pa.binary()),
                     pa.array([words.hash[i:i + n[row]].tobytes() for row, i in at], pa.binary()),
                     batch.column("item_id").take(pa.array(rows + block.first))], ["text", "hashes", "item"])

    items = benchmark.selectExpr("coalesce(cast(item_id as string), '') as item_id", "cast(text as string) as text")
    return (items.mapInArrow(run, "text binary, hashes binary, item string").groupBy("text")
            .agg(F.first("hashes").alias("hashes"), F.collect_set("item").alias("items")))


def share_patterns(benchmark: DataFrame, window: int, at_once: int) -> list[str]:
    """Store the patterns in files of about ``at_once`` and name the files, which every
    executor then has."""
    spark = benchmark.sparkSession
    folder = fresh_dir(spark, "patterns")
    cut_patterns(benchmark, window).write.parquet(f"{folder}/all")
    patterns = spark.read.parquet(f"{folder}/all")
    patterns.repartition(max(1, -(-patterns.count() // at_once))).write.parquet(f"{folder}/groups")
    files = spark.read.schema(patterns.schema).parquet(f"{folder}/groups").inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return [os.path.basename(file) for file in files]


def load_patterns(path: str) -> list[Patterns]:
    """The patterns of one file, one set for each length that occurs."""
    table = pq.read_table(path)
    size = np.array([len(x) for x in table["hashes"].to_pylist()], np.int64) // 8
    sets = []
    for length in np.unique(size):
        part = table.filter(pa.array(size == length))
        hashes = np.frombuffer(b"".join(part["hashes"].to_pylist()), np.uint64).reshape(-1, length)
        sets.append(Patterns(hashes, part["text"].to_pylist(), part["items"].to_pylist()))
    return sets


def find_passages(block: Block, sets: list[Patterns]) -> tuple[Words, np.ndarray, list[set[str]]]:
    """The block's words, which of them stand inside an occurrence, and each row's items."""
    words, low = find_words(block), LOWER[block.data]
    edge = np.zeros(len(words.row) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(len(block.offsets) - 1)]
    for patterns in sets:
        place, pattern = patterns.search(words, low)
        np.add.at(edge, place, 1)
        np.add.at(edge, place + patterns.length, -1)
        for row, q in zip(words.row[place], pattern, strict=True):
            items[row].update(patterns.items[q])
    return words, np.cumsum(edge)[:-1] > 0, items


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                            patterns_at_once: int = PATTERNS_AT_ONCE, whole_rows: bool = False) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``docs`` (doc_id, text; other columns
    are ignored): its number of words, how many of them stand inside a passage of a benchmark
    item, and the ids of those items in text order.

    Null and empty texts have no words, and an empty table gives an empty result.  Repeated rows
    each get their own result.  A text of any length is searched as a whole.  Items without words
    never occur; a null ``item_id`` is reported as an empty string.  A task holds
    ``patterns_at_once`` patterns at a time, so a benchmark of any size can be searched for.
    With ``whole_rows`` a struct ``row`` of all columns stands in place of doc_id.
    """
    files = share_patterns(benchmark, window, patterns_at_once)

    def start():
        patterns = lru_cache(maxsize=1)(lambda file: load_patterns(SparkFiles.get(file)))

        def search(texts: pa.Array) -> Iterator[Results]:
            blocks = list(text_blocks(texts))
            before = [None] * len(blocks)                       # hits and items of earlier files
            for file in files:
                for i, block in enumerate(blocks):
                    words, hit, items = find_passages(block, patterns(file))
                    if before[i]:
                        hit |= before[i][0]
                        items = [a | b for a, b in zip(items, before[i][1], strict=True)]
                    if file != files[-1]:
                        before[i] = hit, items
                        continue
                    n = len(block.offsets) - 1
                    yield block.first, n, [pa.array(np.bincount(words.row, minlength=n)),
                                           pa.array(np.bincount(words.row[hit], minlength=n)),
                                           pa.array([sorted(x) for x in items], pa.list_(pa.string()))]
        return search

    return map_batches(docs, start, "n_words bigint, n_hit bigint, items array<string>", whole_rows)


#: A document is contaminated if at least this share of its words is part of benchmark passages.
CONTAMINATED = "n_hit > 0 and 20 * n_hit >= n_words"
