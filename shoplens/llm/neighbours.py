"""Approximate nearest neighbours by cosine, with a pruned proximity graph per shard.

Different vectors are dealt to shards of bounded size.  In each shard every vector gets a few
directed edges: a greedy search over the graph so far proposes neighbours, and relaxed pruning
keeps one only if no neighbour kept earlier is much closer to it, which leaves edges in many
directions.  A query walks each shard's graph with a beam of candidates; those that it ends
with are scored exactly, and the shards' results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import fresh_dir

DEGREE, BEAM, RELAXED = 32, 64, 1.2
SHARD_VECTORS = 8_000
QUERY_BLOCK = 20_000        # queries that one task answers
EXPANDED = 4                # candidates whose edges are followed in one step
BATCH = 500                 # searches that run side by side


def beam_search(units: np.ndarray, edges: np.ndarray, entry: int, queries: np.ndarray,
                beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """(nodes, distances) of the ``beam`` nearest nodes that a walk from ``entry`` finds for
    each query, nearest first; missing ones are -1.  ``edges`` is padded with -1."""
    n = len(queries)
    seen = np.zeros((n, len(units) + 1), bool)        # the last column stands for node -1
    seen[:, -1] = True
    nodes = np.full((n, beam), -1)
    away = np.full((n, beam), np.inf, np.float32)
    done = np.ones((n, beam), bool)
    nodes[:, 0], away[:, 0], done[:, 0] = entry, 1 - queries @ units[entry], False
    seen[:, entry] = True
    live = np.arange(n)
    while len(live):
        first = np.argsort(done[live], axis=1, kind="stable")[:, :EXPANDED]
        row = live[:, None]
        at = np.where(done[row, first], -1, nodes[row, first])
        done[row, first] = True
        new = np.where(at[:, :, None] >= 0, edges[at], -1).reshape(len(live), -1)
        new[seen[row, new]] = -1
        new = np.sort(new, axis=1)
        new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
        seen[row, new] = True
        far = 1 - np.einsum("qrd,qd->qr", units[new], queries[live])
        far[new < 0] = np.inf
        every = np.concatenate([away[live], far], axis=1)
        order = np.argsort(every, axis=1, kind="stable")[:, :beam]
        side = np.arange(len(live))[:, None]
        nodes[live] = np.concatenate([nodes[live], new], axis=1)[side, order]
        away[live] = every[side, order]
        done[live] = np.concatenate([done[live], new < 0], axis=1)[side, order]
        live = live[~done[live].all(axis=1)]
    return nodes, away


def prune(units: np.ndarray, owners: np.ndarray, nodes: np.ndarray, degree: int = DEGREE,
          relaxed: float = RELAXED) -> np.ndarray:
    """Edges of ``owners``, chosen from the candidates ``nodes`` (padded with -1): the nearest
    candidate stays and drops those that are ``relaxed`` times closer to it than to the owner."""
    away = 1 - np.einsum("ncd,nd->nc", units[nodes], units[owners])
    away[(nodes < 0) | (nodes == owners[:, None])] = np.inf
    order = np.argsort(away, axis=1, kind="stable")
    side = np.arange(len(owners))
    nodes, away = nodes[side[:, None], order], away[side[:, None], order]
    alive = np.isfinite(away)
    alive[:, 1:] &= nodes[:, 1:] != nodes[:, :-1]
    between = 1 - units[nodes] @ units[nodes].transpose(0, 2, 1)
    out = np.full((len(owners), degree), -1)
    for i in range(degree):
        pick = alive.argmax(axis=1)
        some = alive[side, pick]
        if not some.any():
            break
        out[some, i] = nodes[some, pick[some]]
        alive[side, pick] = False
        alive[some] &= relaxed**2 * between[side[some], pick[some]] > away[some]
    return out


def build_graph(units: np.ndarray, seed: int = 3) -> tuple[np.ndarray, int]:
    """(edges, entry) of a proximity graph over unit vectors."""
    n = len(units)
    draw = np.random.default_rng(seed)
    entry = int(np.argmax(units @ units.mean(axis=0)))
    edges = np.full((n, DEGREE), -1)
    edges[:, :8] = draw.integers(0, n, (n, 8))
    for at in np.array_split(draw.permutation(n), -(-n // BATCH)):
        found, _ = beam_search(units, edges, entry, units[at])
        edges[at] = prune(units, at, np.concatenate([found, edges[at]], axis=1))
        # The reverse edges; a node that gets many is pruned again.
        source, target = np.repeat(at, DEGREE), edges[at].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((1 - np.einsum("ij,ij->i", units[source], units[target]), target))
        source, target = source[order], target[order]
        node, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        near = place < BEAM
        more = np.full((len(node), min(count.max(initial=0), BEAM)), -1)
        more[np.repeat(np.arange(len(node)), count)[near], place[near]] = source[near]
        for some in np.array_split(np.arange(len(node)), -(-len(node) // BATCH) or 1):
            edges[node[some]] = prune(units, node[some], np.concatenate([edges[node[some]], more[some]], axis=1))
    return edges, entry


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1).astype(kind)


def _units(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))).astype(np.float32)


def build_index(vectors: DataFrame, path: str, copies: int) -> int:
    """Write the graphs of all usable ``vectors`` (vec_id, embedding) under ``path`` and return
    the number of shards.

    Equal vectors are one node, which lists its ``copies`` smallest ids: no search for fewer
    neighbours can need more.
    """
    same = Window.partitionBy("hash", "embedding").orderBy("vec_id")
    nodes = (vectors.withColumn("hash", F.xxhash64("embedding")).withColumn("copy", F.dense_rank().over(same))
             .where(F.col("copy") <= copies)
             .groupBy("hash", "embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    nodes.write.parquet(f"{path}/nodes")
    nodes = vectors.sparkSession.read.parquet(f"{path}/nodes")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))

    def build(table: pa.Table) -> pa.Table:
        edges, entry = build_graph(_units(_matrix(table["embedding"], np.float64)))
        return (table.append_column("edges", pa.array(list(edges.astype(np.int32))))
                .append_column("entry", pa.array(np.full(len(table), entry, np.int32)))
                .append_column("node", pa.array(np.arange(len(table), dtype=np.int32))))

    (nodes.withColumn("width", F.size("embedding")).withColumn("shard", F.pmod("hash", F.lit(shards)).cast("int"))
     .select("width", "shard", "embedding", "ids").groupBy("width", "shard")
     .applyInArrow(build, "width int, shard int, embedding array<double>, ids array<bigint>, edges array<int>, "
                          "entry int, node int").write.parquet(f"{path}/graph"))
    return shards


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows of ``vectors`` found for every
    row of ``queries`` (both vec_id, embedding; other columns are ignored), without the query's
    own id.  ``score`` is the cosine in double precision; ties go to the smaller id.

    Vectors that are null, zero or hold a null, NaN or infinite component take no part, and
    neither do rows without an id.  Only vectors of the same length are compared.  A repeated
    row counts once.
    """
    spark = vectors.sparkSession
    path = fresh_dir(spark, "neighbours")

    def usable(rows: DataFrame) -> DataFrame:
        good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                .where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False))
                       & F.exists("embedding", lambda x: x != 0)))

    shards = build_index(usable(vectors), path, k + 1)
    asked = usable(queries)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    index = (spark.read.parquet(f"{path}/graph")
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (asked.withColumn("width", F.size("embedding"))
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    kind = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def search(graph: pa.Table, wanted: pa.Table) -> pa.Table:
        if not len(graph) or not len(wanted):
            return kind.empty_table()
        graph = graph.sort_by("node")
        exact, ask = _matrix(graph["embedding"], np.float64), _matrix(wanted["embedding"], np.float64)
        units, edges = _units(exact), _matrix(graph["edges"], np.int64)
        ids, query_ids = graph["ids"].to_pylist(), wanted["vec_id"].to_pylist()
        norm, out = np.sqrt((exact * exact).sum(axis=1)), []
        for at in range(0, len(ask), BATCH):
            some = ask[at:at + BATCH]
            if len(graph) <= 2 * BEAM:          # as few as a walk would visit
                found = np.broadcast_to(np.arange(len(graph)), (len(some), len(graph)))
            else:
                found, _ = beam_search(units, edges, graph["entry"][0].as_py(), _units(some))
            for query, own, near in zip(some, query_ids[at:at + BATCH], found, strict=True):
                near = near[near >= 0]
                score = (exact[near] * query).sum(axis=1) / (norm[near] * np.sqrt((query * query).sum()))
                best = sorted((-s, i) for s, node in zip(score.tolist(), near, strict=True)
                              for i in ids[node] if i != own)[:k]
                out += [(own, i, -s) for s, i in best]
        return pa.Table.from_arrays([pa.array(x) for x in zip(*out, strict=True)], schema=kind) if out \
            else kind.empty_table()

    found = (index.groupBy("width", "shard", "block").cogroup(asked.groupBy("width", "shard", "block"))
             .applyInArrow(search, "query_id bigint, vec_id bigint, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
