"""Token counts of the sections of documents.

Each document is encoded once, as a whole, so its sections' counts add up to the count that
training sees.  A token covers a span of the text; the spans are joined with the sections'
spans.  A token that crosses a boundary goes to one section by a named rule:

- ``most`` (default): the section that holds most of its bytes, the earlier one in a tie;
- ``first``: the section that holds its first byte;
- ``last``: the section that holds its last byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.bpe import byte_pairs

RULES = ("most", "first", "last")
SECTIONS = "array<struct<start:int,end:int,n_tokens:int>>"


def line_ends(data: np.ndarray) -> np.ndarray:
    """Sections of a text's bytes, as ends: its lines, each with its line break."""
    ends = np.flatnonzero(data == 10) + 1
    return ends if len(data) == 0 or (len(ends) and ends[-1] == len(data)) else np.append(ends, len(data))


def attribute(tokens: np.ndarray, sections: np.ndarray, rule: str = "most") -> np.ndarray:
    """Number of tokens in each section.  ``tokens`` and ``sections`` hold the ends of
    adjoining spans over the same bytes; a section may be empty."""
    starts = np.concatenate([[0], tokens[:-1]])
    first = np.searchsorted(sections, starts, "right")
    last = np.searchsorted(sections, tokens, "left")
    owner = last if rule == "last" else first.copy()
    if rule == "most":
        edges = np.concatenate([[0], sections])
        for i in np.flatnonzero(first != last):
            held = range(first[i], last[i] + 1)
            owner[i] = max(held, key=lambda s: (min(tokens[i], edges[s + 1]) - max(starts[i], edges[s]), -s))
    return np.bincount(owner, minlength=len(sections))


def section_tokens(docs: DataFrame, vocabulary: str, rule: str = "most") -> DataFrame:
    """(doc_id, n_tokens, sections) for every row of ``docs`` (doc_id, text; other columns
    are ignored).  ``sections`` lists the text's lines as (start, end, n_tokens), in
    characters from the start of the text.  A null or empty text has no sections, a text of any
    length is encoded as a whole, repeated rows stay repeated, and an empty table gives an empty
    result."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(text: str, pairs) -> tuple[int, list[dict]]:
        data = np.frombuffer(text.encode(), np.uint8)
        if not len(data):
            return 0, []
        ends = np.cumsum(pairs.length[np.frombuffer(pairs.encode(text), "<i4")])
        sections = line_ends(data)
        owned = attribute(ends, sections, rule)
        chars = np.cumsum((data & 0xC0) != 0x80)[sections - 1].tolist()
        return len(ends), [{"start": a, "end": b, "n_tokens": n}
                           for a, b, n in zip([0, *chars], chars, owned.tolist(), strict=False)]

    kind = pa.list_(pa.struct([(x, pa.int32()) for x in ("start", "end", "n_tokens")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(definition.value).for_task()
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                total, sections = zip(*(count(t.as_py() or "", pairs) for t in part.column("text")), strict=True)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(total, pa.int64()),
                                                  pa.array(sections, kind)], ["doc_id", "n_tokens", "sections"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, n_tokens bigint, sections {SECTIONS}")
