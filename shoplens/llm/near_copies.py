"""Near-duplicate documents by weighted min-hashing.

Documents are compared as sets of five-word shingles; two texts are linked if their sets
have a Jaccard similarity of at least 0.8, and linked texts form a class.

1. *Sketch*: every shingle of a text sends out random arrivals, a Poisson process whose
   rate is the shingle's weight (1 + the logarithm of its count).  Each arrival falls into
   one of the registers, and a register keeps the shingle that arrived first.  A shingle
   stops as soon as its next arrival is later than every register's first one.  Two texts
   agree in a register with the probability Jaccard similarity of their weights.  Texts that
   repeat a shingle are also sketched with all weights 1, as the others are anyway: links are
   verified on plain sets, and how often a passage repeats must not hide one.
2. *Banding*: registers are cut into bands; texts that agree in a whole band share a bucket.
   With 25 bands of 5 registers, one link in 20,000 at similarity 0.8 shares no bucket, and
   far fewer above.
3. *Verification*: each bucket's members are first compared with one of them.  Only buckets
   that this leaves in several pieces are searched in full, by growing each piece along
   verified links, so that no list of all pairs is ever made.  A bucket too large for one
   task is cut into blocks, and every two blocks meet in one task.
4. *Classes*: connected components over the verified links.

Equal texts are told apart from others by a 64-bit hash and take part once, however many
copies there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.words import find_words, mix, text_blocks
from shoplens.session import fresh_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 25, 5
GROUP_BYTES = 16 << 20      # shingle sets compared in one task at a time
FILTER_WORDS = 1 << 18      # 64-bit words of the table that tells copies from most other rows
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(hashes: np.ndarray, rows: np.ndarray, n_rows: int,
             width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(row, shingle hash) of every run of ``width`` words; a row with fewer words has one
    shingle of all its words, and one without words has none."""
    n = np.bincount(rows, minlength=n_rows)
    first = np.concatenate([[0], np.cumsum(n)[:-1]])
    last = max(len(hashes) - width + 1, 0)
    at = np.flatnonzero(rows[:last] == rows[width - 1:]) if last else np.zeros(0, np.int64)
    value = np.zeros(len(at), np.uint64)
    for i in range(width):
        value = mix(value + hashes[at + i] + STEP)
    few = np.flatnonzero((n > 0) & (n < width))
    short = np.zeros(len(few), np.uint64)
    for i in range(width - 1):
        more = n[few] > i
        short[more] = mix(short[more] + hashes[first[few[more]] + i] + STEP)
    return np.concatenate([rows[at], few]), np.concatenate([value, short])


def first_arrivals(rows: np.ndarray, items: np.ndarray, weights: np.ndarray, n_rows: int,
                   registers: int) -> np.ndarray:
    """For each row and register the item whose weighted arrivals reach it first."""
    best = np.full(n_rows * registers, np.inf)
    winner = np.zeros(n_rows * registers, np.uint64)
    time = np.zeros(len(items))
    state = items.copy()
    while len(items):
        state += STEP
        draw = mix(state)
        time = time - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / 2.0**52) / weights
        slot = rows * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(best, slot, time)
        won = best[slot] == time
        winner[slot[won]] = items[won]
        on = time < best.reshape(n_rows, registers).max(axis=1)[rows]
        rows, items, weights, time, state = (x[on] for x in (rows, items, weights, time, state))
    return winner.reshape(n_rows, registers)


def band_keys(rows: np.ndarray, items: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that have items, and the bucket of each of their bands."""
    has = np.unique(rows)
    winner = first_arrivals(np.searchsorted(has, rows), items, weights, len(has),
                            BANDS * BAND_REGISTERS).reshape(len(has), BANDS, BAND_REGISTERS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(has), BANDS)).copy()
    for i in range(BAND_REGISTERS):
        keys = mix(keys * STEP + winner[:, :, i])
    return has, keys.view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column("text")
        for block in text_blocks(text):
            n = len(block.offsets) - 1
            words = find_words(block)
            rows, items = shingles(words.hash, words.row, n)
            order = np.lexsort((items, rows))
            rows, items = rows[order], items[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (items[1:] != items[:-1])
            at = np.flatnonzero(new)
            count = np.diff(np.append(at, len(rows)))
            rows, items = rows[at], items[at]
            bands = [None] * n
            for row, key in zip(*band_keys(rows, items, np.ones(len(rows))), strict=True):
                bands[row] = key
            repeats = np.zeros(n, bool)
            repeats[rows[count > 1]] = True
            some = repeats[rows]
            for row, key in zip(*band_keys(rows[some], items[some], 1 + np.log(count[some])), strict=True):
                bands[row] = np.union1d(bands[row], key)
            cut = np.searchsorted(rows, np.arange(n + 1))
            small = (items >> np.uint64(32)).astype("<u4")
            node = [int.from_bytes(hashlib.blake2b(block.data[a:b], digest_size=8).digest(),
                                   "little", signed=True)
                    for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
            part = batch.slice(block.first, n)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("key"), pa.array(node, pa.int64(), mask=part.column("text").is_null().to_numpy(False)),
                 pa.array(bands, pa.list_(pa.int64())),
                 pa.array([np.unique(small[a:b]).tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)],
                          pa.binary())],
                ["doc_id", "key", "node", "bands", "shingles"])


def linked(sets: list[np.ndarray], piece: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links that join the pieces of one group: (i, j) for sets of at least ``similarity``.

    ``piece`` numbers the members that are known to belong together.  A piece grows along
    its links until none is left, so members of one piece are never compared.
    """
    size = np.array([len(x) for x in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    start = np.concatenate([[0], np.cumsum(size)])
    marks = np.zeros(flat.max(initial=0) + 1, np.int32)
    left = np.ones(len(sets), bool)
    kept, kept_flat, kept_start = np.arange(len(sets)), flat, start[:-1]
    for seed in range(len(sets)):
        if not left[seed]:
            continue
        front = list(np.flatnonzero(left & (piece == piece[seed])))
        left[front] = False
        while front and left.any():
            if left.sum() < 0.7 * len(kept):
                kept = np.flatnonzero(left)
                kept_flat = np.concatenate([flat[start[i]:start[i + 1]] for i in kept])
                kept_start = np.concatenate([[0], np.cumsum(size[kept])[:-1]])
            i = front.pop()
            own = flat[start[i]:start[i + 1]]
            marks[own] = 1
            common = np.add.reduceat(marks[kept_flat], kept_start)
            marks[own] = 0
            near = kept[(common >= similarity * (size[i] + size[kept] - common) - 1e-9) & left[kept]]
            for j in near:
                if left[j]:
                    yield i, j
                    more = np.flatnonzero(left & (piece == piece[j]))
                    left[more] = False
                    front.extend(more)


def _links(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, bytes]] = []
        group, found = None, []

        def search() -> None:
            if len(held) > 1:
                node, piece, blobs = zip(*held, strict=True)
                sets = [np.frombuffer(x, "<u4") for x in blobs]
                found.extend((node[i], node[j]) for i, j in linked(sets, np.array(piece), similarity))

        for batch in batches:
            columns = (batch.column(x).to_pylist() for x in ("group", "node", "piece", "shingles"))
            for g, *member in zip(*columns, strict=True):
                if g != group:
                    search()
                    group, held = g, []
                held.append(tuple(member))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)],
                                                 ["a", "b"])
                found = []
        search()
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)],
                                             ["a", "b"])
    return run


def _compare(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Verified links (a, b) within each ``group`` of (group, node, piece)."""
    return (groups.join(sets, "node").repartition("group").sortWithinPartitions("group")
            .select("group", "node", "piece", "shingles")
            .mapInArrow(_links(similarity), "a bigint, b bigint"))


def _row_key(docs: DataFrame) -> Column:
    """Tells rows apart that differ in doc_id or text."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _classify(docs: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, key, component, class_id, class_size) for every row of ``docs``.  ``component``
    tells classes apart, also when they share a name, and is null for a null text."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near_copies")
    docs.select("doc_id", "text", _row_key(docs).alias("key")).mapInArrow(
        _sketch, "doc_id bigint, key bigint, node bigint, bands array<bigint>, shingles binary"
    ).write.parquet(f"{folder}/sketch")
    sketch = spark.read.parquet(f"{folder}/sketch")

    keyed = sketch.select("node", F.explode("bands").alias("bucket"))
    shared = (keyed.groupBy("bucket").agg(F.min("node").alias("pivot"), F.max("node").alias("_last"))
              .where("pivot <> _last").drop("_last"))
    keyed.join(shared, "bucket").distinct().write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # One set per text, however many copies it has, before anything is joined.
    nodes = members.select("node").distinct()
    sketch.groupBy("node").agg(F.max("shingles").alias("shingles")).join(nodes, "node") \
        .write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    pairs = members.where("node <> pivot").select("pivot", "node").distinct()
    pairs = pairs.withColumn("group", F.xxhash64("pivot", "node"))
    both = pairs.select("group", "node").union(pairs.select("group", "pivot"))
    _compare(both.withColumn("piece", F.col("node")), sets, similarity).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")

    to_pivot = (first.union(first.select("b", "a")).toDF("pivot", "node").distinct()
                .withColumn("near", F.lit(True)))
    tried = (members.join(to_pivot, ["pivot", "node"], "left")
             .withColumn("piece", F.when(F.col("near"), F.col("pivot")).otherwise(F.col("node"))))
    volume = sets.select("node", F.length("shingles").alias("bytes"))
    tried = tried.join(volume, "node")
    open_groups = (tried.groupBy("bucket").agg(
        F.count("*").alias("n"), F.count_if(F.col("piece") != F.col("pivot")).alias("apart"),
        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who"), F.sum("bytes").alias("bytes"))
        .where("n > 2 and apart > 0")
        .groupBy("n", "who").agg(F.min("bucket").alias("bucket"), F.max("bytes").alias("bytes"))
        .select("bucket", F.ceil(F.col("bytes") / GROUP_BYTES).cast("int").alias("blocks")))
    dealt = (tried.join(open_groups, "bucket")
             .withColumn("own", F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("group", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))))
    rest = _compare(dealt.select("group", "node", "piece"), sets, similarity)

    parts = connected_components(first.union(rest))
    named = (sketch.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"),
                                                                  F.count("*").alias("copies"))
             .join(parts, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    classes = named.groupBy("component").agg(F.min("least").alias("class_id"),
                                             F.sum("copies").alias("class_size"))
    by_node = named.join(classes, "component").select("node", "component", "class_id", "class_size")
    return (sketch.select("doc_id", "key", "node").join(by_node, "node", "left")
            .select("doc_id", "key", "component", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size")))


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id, class_size) for every row of ``docs`` (doc_id, text; other columns
    are ignored): rows with linked or equal texts share a class, named by its smallest
    ``doc_id``.

    A null text is a class of its own (``class_id`` is then the row's doc_id), rows whose
    texts are equal are always together, also when the text is empty, and repeated rows
    stay repeated.
    """
    return _classify(docs, similarity).select("doc_id", "class_id", "class_size")


def _marked(keys: DataFrame) -> Callable[[Column], Column]:
    """A test that holds for all of ``keys`` (key: BIGINT) and for few others.

    The keys' hashes set bits of a table of ``FILTER_WORDS`` 64-bit words, whose size does not
    depend on their number; every task gets the whole table.
    """
    def place(key: Column) -> tuple[Column, Column]:
        at = F.xxhash64(key, F.lit(3))
        return F.pmod(at, F.lit(FILTER_WORDS)).cast("int"), F.shiftrightunsigned(at, 58).cast("int")

    word, bit = place(keys["key"])
    bits = keys.select(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("bits"))
    spark = keys.sparkSession
    path = fresh_dir(spark, "near_copy_filter")
    every = spark.range(FILTER_WORDS).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("bigint").alias("bits"))
    (bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).union(every)
     .groupBy("word").agg(F.bit_or("bits").alias("bits"))
     .agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("words"))
     .write.parquet(path))
    words = spark.read.parquet(path).scalar()

    def test(key: Column) -> Column:
        word, bit = place(key)
        return F.getbit(F.get(words, word), bit) == 1

    return test


def drop_near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class: one with the smallest doc_id, or one without a
    doc_id if the class has no other.

    Rows without a text are copies only if they repeat a doc_id; those without either all stay.

    Rows whose key is surely not that of a copy pass on where they are.  Only the others, copies
    and a few more, are joined with the rows to keep, so most texts are never shuffled.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near_copy_leaders")
    bare = F.col("component").isNull()
    (_classify(docs, similarity).withColumn("textless", F.when(bare, F.col("key")))
     .groupBy("component", "textless", "doc_id", "key").agg(F.count("*").alias("n")).write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    least = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "key", "n")).alias("least")
    (rows.groupBy("component", "textless").agg(least)
     .select("least.key", ((F.col("least.n") > 1) & ~(bare & F.col("least.last"))).alias("repeated"))
     .write.parquet(f"{folder}/leaders"))
    leaders = spark.read.parquet(f"{folder}/leaders")
    single, repeated = leaders.where("not repeated"), leaders.where("repeated")
    perhaps = _marked(rows.select("key").join(single, "key", "left_anti"))(_row_key(docs))

    def rows_of(some: DataFrame) -> DataFrame:
        return docs.where(perhaps).join(some, _row_key(docs) == some["key"], "left_semi")

    kept = docs.where(~perhaps).union(rows_of(single))
    if repeated.isEmpty():
        return kept
    again = rows_of(repeated)
    again = again.select(_row_key(again).alias("key"), F.struct(*(again[c] for c in again.columns)).alias("row"))
    return kept.unionByName(again.dropDuplicates(["key"]).select("row.*"))
