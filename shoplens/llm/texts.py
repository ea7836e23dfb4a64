"""Array functions over the texts of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.words import Block, text_blocks

Results = tuple[int, int, Sequence[pa.Array]]      # first row, rows, one array per new column


def map_texts(docs: DataFrame, start: Callable[[], Callable[[Block, pa.Array], Sequence[pa.Array]]],
              columns: str, whole_rows: bool = False) -> DataFrame:
    """Compute ``columns`` (a DDL list) from ``docs.text``, a block of rows at a time.

    Each task calls ``start`` once and then its result for every block, with the block's bytes
    and its text column; that returns one array for each of ``columns``.  They follow
    ``doc_id``, or with ``whole_rows`` a struct ``row`` of all of the table's columns, whose
    names can then not clash with the new ones.
    """
    def by_block() -> Callable[[pa.Array], Iterator[Results]]:
        compute = start()

        def run(texts: pa.Array) -> Iterator[Results]:
            for block in text_blocks(texts):
                n = len(block.offsets) - 1
                yield block.first, n, compute(block, texts.slice(block.first, n))
        return run

    return map_batches(docs, by_block, columns, whole_rows)


def map_batches(docs: DataFrame, start: Callable[[], Callable[[pa.Array], Iterator[Results]]],
                columns: str, whole_rows: bool = False) -> DataFrame:
    """As ``map_texts``, for functions that see a whole Arrow batch of texts at once and give
    results for one stretch of its rows after the other."""
    new = StructType.fromDDL(columns)
    if whole_rows:
        docs = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    else:
        docs = docs.select("doc_id", "text")
    names = [docs.columns[0], *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            texts = pc.struct_field(batch.column(0), "text") if whole_rows else batch.column(1)
            for first, n, found in compute(texts):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), *found], names)

    return docs.mapInArrow(run, StructType([docs.schema[0], *new]))
