"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts form a group, which moves as a whole.  Two groups are linked if their
texts have the same lowest or the same highest sentence hash, which near copies mostly have.

1. A group larger than a shard takes as many neighbouring shards as it needs, from the first on.
2. All other groups of several documents or with links start in random shards.  In each round a
   group asks for the shard that holds the largest share of its links' documents, and moves as
   far as that shard has room.
3. Groups that still do not fit into their shard are laid out in a row over the room that the
   others leave.
4. Documents without links fill each shard up.

A last numbering makes the shards' row counts equal to within one.  Every group stands in one
piece there, so at most one group is cut at each border between two shards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.numbering import number_rows
from shoplens.session import ensure_checkpoint_dir

ROUNDS = 6
SENTENCE = 20           # characters of the shortest sentence that links documents


def _fraction(*columns: str | Column) -> Column:
    """A number from 0 to below 1 drawn from a hash."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def _by_shard(rows: DataFrame, column: str, shards: int) -> list[int]:
    """Sum of ``n`` per value of ``column``, 0 to ``shards`` - 1."""
    found = {r[column]: r["n"] for r in rows.groupBy(column).agg(F.sum("n").alias("n")).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _shard_at(place: Column, room: list[int]) -> Column:
    """The shard that holds ``place`` when the shards' rooms are laid out in a row."""
    ends = F.lit([float(x) for x in accumulate(room)])
    return F.least(F.size(F.filter(ends, lambda end: end <= place)), F.lit(len(room) - 1)).cast("int")


def _left(room: list[int], rows: DataFrame) -> list[int]:
    return [max(r - n, 0) for r, n in zip(room, _by_shard(rows, "shard", len(room)), strict=True)]


def reserve(large: list[tuple[int, int]], sizes: list[int]) -> tuple[list[tuple[int, int]], list[int]]:
    """The first shard of each of the ``large`` groups (hub, rows), and the room left per shard.

    Each group begins with a new shard if there are enough of them, and otherwise where the one
    before ends.
    """
    for apart in (True, False):
        room, first, s = list(sizes), [], 0
        for hub, n in large:
            while s < len(room) and (not room[s] or (apart and room[s] < sizes[s])):
                s += 1
            first.append((hub, s))
            while n and s < len(room):
                taken = min(n, room[s])
                room[s] -= taken
                n -= taken
                s += n > 0
            if n:
                break
        else:
            break
    return first, room


def sentence_links(text: Column) -> Column:
    """The lowest and the highest hash of a text's sentences; nulls if it has none."""
    sentences = F.filter(F.split(text, r"[.!?\n]+"), lambda part: F.length(part) >= SENTENCE)
    hashes = F.transform(sentences, lambda part: F.xxhash64(part))
    return F.transform(F.array(hashes), lambda h: F.struct(F.array_min(h).alias("low"), F.array_max(h).alias("high")))[0]


def find_links(groups: DataFrame) -> DataFrame:
    """(hub, link) for every link that several of the ``groups`` (hub, low, high) have."""
    pairs = groups.select("hub", F.explode(F.array("low", "high")).alias("link")).where("link is not null")
    shared = pairs.groupBy("link").agg(F.min("hub").alias("a"), F.max("hub").alias("b")).where("a <> b")
    return pairs.join(shared.select("link"), "link")


def propagate(groups: DataFrame, links: DataFrame, capacity: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move ``groups`` (hub, n, shard) towards the shards of those that they have ``links`` with.

    A link's votes are its documents in each shard as shares of all its documents, so it has at
    most one row per shard however many groups it joins, and a link of few counts more.  No
    shard is filled beyond about its ``capacity``.
    """
    shards = len(capacity)
    for turn in range(rounds):
        room = _left(capacity, groups)
        has_room = F.get(F.lit([r > 0 for r in room]), F.col("shard"))
        held = links.join(groups, "hub").groupBy("link", "shard").agg(F.sum("n").alias("n"))
        votes = held.groupBy("link").agg(F.collect_list(F.struct("shard", "n")).alias("held"), F.sum("n").alias("all"))
        wishes = (links.join(votes, "link").select("hub", "link", "all", F.inline("held"))
                  .groupBy("hub", "shard").agg(F.sum(F.col("n") / F.col("all")).alias("share"),
                                               F.max(F.xxhash64("link", "shard")).alias("tie"))
                  .withColumn("vote", F.struct(F.round("share", 6).alias("share"), "tie", "shard"))
                  .groupBy("hub").agg(F.max("vote")["shard"].alias("home"),
                                      F.max(F.when(has_room, F.col("vote")))["shard"].alias("open")))
        asked = (groups.join(wishes, "hub", "left")
                 .withColumn("goal", F.when(~F.col("shard").isin(F.col("home"), F.col("open")), F.col("open")))
                 .drop("home", "open").checkpoint())
        demand = _by_shard(asked.where("goal is not null"), "goal", shards)
        if not sum(demand):
            return asked.drop("goal")
        share = F.lit([min(1.0, r / d) if d else 0.0 for r, d in zip(room, demand, strict=True)])
        moves = F.col("goal").isNotNull() & (_fraction("hub", F.lit(-1 - turn)) < F.get(share, F.col("goal")))
        groups = asked.withColumn("shard", F.when(moves, F.col("goal")).otherwise(F.col("shard"))).drop("goal")
    return groups


def settle(rows: DataFrame, capacity: list[int]) -> DataFrame:
    """Give the groups that go beyond their shard's ``capacity`` other shards with room."""
    placed = number_rows(rows, ["hub", "key"], ["shard"], start=0, output="place")
    limit = F.get(F.lit(capacity), F.col("shard"))
    beyond = placed.groupBy("hub").agg(F.max(F.col("place") >= limit).alias("beyond")).where("beyond").select("hub")
    settled = placed.join(beyond, "hub", "left_anti").drop("place")
    room = _left(capacity, settled.withColumn("n", F.lit(1)))
    moving = number_rows(placed.drop("place").join(beyond, "hub"), ["hub", "key"], start=0, output="place")
    stretch = sum(room) / max(moving.count(), 1)
    target = moving.groupBy("hub").agg(_shard_at(F.min("place") * stretch, room).alias("shard"))
    return settled.unionByName(moving.drop("shard", "place").join(target, "hub"))


def balanced_shards(docs: DataFrame, shards: int = 24, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text; other
    columns are ignored).

    Shards are numbered from 0, and their row counts differ by at most one.  ``slot`` numbers
    a shard's rows from 0.  ``size`` is the text's UTF-8 bytes plus 8, and ``text_crc32`` its
    checksum; a null text has no bytes and no links.  Repeated rows each get a slot of their own,
    texts of any length are read as a whole, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select(
        "doc_id", (F.length(raw) + 8).cast("bigint").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("hub"),
        F.xxhash64("doc_id", "text").alias("key"), sentence_links(F.col("text")).alias("links"))
    rows = rows.select("*", "links.*").drop("links").checkpoint()
    total = rows.count()
    borders = [-(-s * total // shards) for s in range(shards + 1)]
    groups = (rows.where("hub is not null").groupBy("hub")
              .agg(F.count("*").alias("n"), F.min("low").alias("low"), F.min("high").alias("high")).checkpoint())
    rows = rows.drop("low", "high")
    is_large = F.col("n") > total / shards                                      # fewer groups than shards
    large, room = reserve([tuple(r) for r in groups.where(is_large).select("hub", "n").orderBy("hub").collect()],
                          [b - a for a, b in zip(borders[:-1], borders[1:], strict=True)])
    whole = F.broadcast(docs.sparkSession.createDataFrame(large, "hub bigint, shard int"))
    links = find_links(groups.where(~is_large)).checkpoint()
    start = _shard_at(_fraction("hub", F.lit(0)) * sum(room), room)
    small = (groups.where(~is_large).join(links.select("hub", F.lit(True).alias("linked")).distinct(), "hub", "left")
             .where("n > 1 or linked").select("hub", "n", start.alias("shard")).checkpoint())
    moved = propagate(small, links, room, rounds).select("hub", "shard")
    linked = settle(rows.join(moved, "hub"), room).checkpoint()
    apart = rows.join(whole.select("hub"), "hub", "left_anti").join(small, "hub", "left_anti")
    alone = number_rows(apart, ["key"], start=0, output="place")
    alone = alone.withColumn("shard", _shard_at(F.col("place"), _left(room, linked.withColumn("n", F.lit(1))))).drop("place")
    placed = (rows.join(whole, "hub").withColumn("zone", F.lit(0)).unionByName(linked.withColumn("zone", F.lit(1)))
              .unionByName(alone.withColumn("zone", F.lit(2))))
    numbered = number_rows(placed, ["shard", "zone", "hub", "doc_id"], start=0, output="place")
    return (numbered.withColumn("shard", F.expr(f"cast((place * {shards}) div {max(total, 1)} as int)"))
            .withColumn("slot", F.expr(f"place - (shard * {total}L + {shards - 1}) div {shards}"))
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
