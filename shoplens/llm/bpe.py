"""Byte-pair encoding and decoding of whole text columns.

The vocabulary is a byte-level tokenizer file (JSON with ``vocab`` and ``merges``).  Texts
are cut into words by the vocabulary's split pattern, and each word's bytes are merged pair
by pair, always the pair of lowest rank, the leftmost first.  Words repeat, so each task
remembers the ids of those that it has met, up to a fixed number.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from copy import copy
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shoplens.llm.texts import map_texts

#: How byte-level vocabularies of this family cut a text into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED = 250_000     # words kept by a task
SHORT = 48               # longest word, in bytes, that is scanned and remembered
NEVER = 1 << 60


def byte_names() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class _Known(dict):
    """Word -> its ids as little-endian 32-bit integers, encoded when first asked for."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        raw = word.encode()
        ids = np.array(self.encode(raw), "<i4").tobytes()
        if len(raw) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class BytePairs:
    """Encoder and decoder for one byte-level vocabulary."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        names = byte_names()
        self.first = [vocab[c] for c in names]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self.rank = {(vocab[a], vocab[b]): i for i, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                           or r"(?!)")
        value = {c: b for b, c in enumerate(names)}
        self.bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.bytes[i] = bytes(value[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.length = np.array([len(x) for x in self.bytes])
        self.known = _Known(self.merge)

    def for_task(self) -> BytePairs:
        """The same encoder with words of its own, which go when the task ends."""
        own = copy(self)
        own.known = _Known(own.merge)
        return own

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        parts = [self.first[b] for b in word]
        if len(parts) > SHORT:
            return self._merge_long(parts)
        rank = self.rank.get
        ranks = [rank(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NEVER:
            i = ranks.index(least)
            parts[i] = self.merged[least]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), NEVER)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), NEVER)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same for long words: a heap finds the next pair, so time stays near linear."""
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self.rank.get
        heap = [(r, i) for i in range(n - 1) if (r := rank((parts[i], parts[i + 1]), NEVER)) < NEVER]
        heapq.heapify(heap)
        while heap:
            least, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= n or rank((parts[i], parts[j]), NEVER) != least:
                continue
            parts[i], parts[j] = self.merged[least], -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < n and (r := rank((parts[a], parts[after[a]]), NEVER)) < NEVER:
                    heapq.heappush(heap, (r, a))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian 32-bit integers; the strings of special
        tokens become those tokens."""
        known = self.known.__getitem__
        if not self.special or not self.special_split.search(text):
            return b"".join(map(known, SPLIT.findall(text)))
        out, at = [], 0
        for m in self.special_split.finditer(text):
            out += [*map(known, SPLIT.findall(text[at:m.start()])), self.special[m[0]].to_bytes(4, "little")]
            at = m.end()
        return b"".join([*out, *map(known, SPLIT.findall(text[at:]))])

    def decode(self, ids: list[int]) -> str:
        """Text of token ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_pairs(definition: str) -> BytePairs:
    """The encoder of a vocabulary file's content, built once per worker."""
    return BytePairs(definition)


def id_lists(encoded: list[bytes]) -> pa.ListArray:
    """Encoded texts as an Arrow column of integer lists."""
    ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in encoded])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def encode(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """(doc_id, ids ARRAY<INT>) for every row of ``docs`` (doc_id, text; other columns are
    ignored).  A null or empty text has no ids, a text of any length is encoded as a whole,
    repeated rows stay repeated, and an empty table gives an empty result.  ``vocabulary`` is
    the path of the file on the driver; its content travels with the job.  ``decoded`` adds ``text``, decoded from the
    ids in the same pass, to check a vocabulary against a corpus."""
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        pairs = byte_pairs(definition.value).for_task()

        def run(_, texts: pa.Array) -> list[pa.Array]:
            ids = [pairs.encode(t or "") for t in texts.to_pylist()]
            back = [pa.array([pairs.decode(np.frombuffer(x, "<i4").tolist()) for x in ids])] if decoded else []
            return [id_lists(ids), *back]
        return run

    return map_texts(docs, start, "ids array<int>" + ", text string" * decoded)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``text``, decoded from ``ids``, to (doc_id, ids).  Null ids give an empty text."""
    with open(vocabulary, encoding="utf-8") as f:
        definition = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [pairs.decode(x or []) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")
