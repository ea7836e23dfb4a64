"""Token ids of a corpus as ORC files, ready for training jobs to read in parallel.

The rows lie in ascending document order over all files.  Ids are stored as integer lists,
which ORC run-length encodes; every file keeps row indexes and a Bloom filter on
``doc_id``, so a reader that asks for some documents skips the other stripes, and a reader
that asks for everything takes the stripes in parallel.

Columns: ``doc_id``, ``ids``, ``part`` (the writing task) and ``before`` (the number of
tokens that the part holds before this row).
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.llm.bpe import byte_names, id_lists
from shoplens.llm.words import text_blocks

REMEMBERED = 400_000     # words that start a new generation of those kept per worker
LONGEST = 64             # characters of a word that is worth keeping
LATIN = "\u024f"          # last character of the Latin blocks
ORC = {"compression": "zstd", "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01",
       "orc.create.index": "true", "orc.row.index.stride": "1000"}


def is_latin(word: str) -> bool:
    """Whether a word is made of Latin letters that have one lower-case form."""
    return word.isalpha() and (word.isascii() or max(word) <= LATIN and "\u0130" not in word)


class WordEncoder(dict):
    """Encodes texts word by word with a tokenizer that lower-cases and drops white space.

    Such a tokenizer treats the stretches between blanks independently, so each distinct one
    needs encoding only once.  Latin words share their ids across letter case, and a full stop
    or comma that ends one adds its own.  A word of Latin letters is a single unit to the
    tokenizer, so it goes straight to its byte-level model.  The dictionary holds ids as
    little-endian 32-bit integers; the words of the generation before stay at hand."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize
        self.names = dict(enumerate(byte_names()))
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            mark = word[-1:] if word[-1:] in (".", ",") else ""
            letters = word[:-1] if mark else word
            if not is_latin(letters):
                ids = array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
            elif mark or letters != letters.lower():
                ids = self[letters.lower()] + (self[mark] if mark else b"")
            else:
                name = word if word.isascii() else word.encode().decode("latin-1").translate(self.names)
                ids = array("i", [t.id for t in self.tokenize(name)]).tobytes()
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, texts: list[str], end: bytes) -> list[bytes]:
        """Ids of each text, followed by ``end``."""
        return [b"".join([*map(self.__getitem__, t.replace("\n", " ").split(" ")), end]) for t in texts]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                 partitions: int | None = None) -> None:
    """Encode ``docs`` (doc_id, text; other columns are ignored) into ORC files under ``path``.

    Every document ends with ``end_id``; a null or empty text has only that.  Rows without a
    doc_id come first, and rows that share one are ordered by a hash of their text.
    """
    spark = docs.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = int(end_id).to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import os
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # a task has one core
        encoder, part, before = _encoder(definition.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                rows = batch.slice(block.first, len(block.offsets) - 1)
                ids = id_lists(encoder.encode([t or "" for t in rows.column("text").to_pylist()], end))
                ends = ids.offsets.to_numpy().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), ids, pa.array(np.full(len(rows), part, np.int32)),
                     pa.array(ends[:-1] + before)], ["doc_id", "ids", "part", "before"])
                before += int(ends[-1])

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(n, *order).sortWithinPartitions(*order)
     .mapInArrow(run, "doc_id bigint, ids array<int>, part int, before bigint")
     .write.options(**ORC).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows.  Filters on ``doc_id`` reach the files' indexes and Bloom filters."""
    return spark.read.schema("doc_id bigint, ids array<int>, part int, before bigint").orc(path)


def token_spans(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document: the number of tokens
    in all documents before it, its own, and the checksum of its ids as little-endian
    unsigned 32-bit integers."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            raw = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), batch.column("before"),
                 pa.array(np.diff(ends).astype(np.int64)), pa.array(crc, pa.int64())],
                ["doc_id", "part", "before", "n_tokens", "ids_crc32"])

    stored = read_tokens(spark, path)
    sizes = stored.groupBy("part").agg(F.max(F.col("before") + F.size("ids")).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    rows = stored.mapInArrow(sums, "doc_id bigint, part int, before bigint, n_tokens bigint, ids_crc32 bigint")
    return (rows.join(F.broadcast(starts), "part")               # one row per written part
            .select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
