"""Trie of conversation prefixes: how many conversations begin alike, and what sharing would save.

Every distinct sequence of first turns is a node.  A node is named by the smallest conv_id among the
conversations that begin with it and by its depth, and so is its parent.  A parent's conv_id is never
greater than its child's.  In descending order of conv_id and depth every node therefore comes before
its parent, and one pass in that order can carry the totals of all subtrees upwards.

The pass is time-forward processing.  Spark sorts the nodes externally and cuts them into shards.  In a
shard each node sends its total to its parent through a priority queue.  Totals for parents in other
shards stay in the queue at the end; they are sorted in among the nodes and passed on in the next
round, until none is left.  A queue that grows too long hands over its farthest totals in the same way.

Prefixes are told apart by two 64-bit hashes, each the exclusive or of hashes of a turn and its place.
Long conversations are numbered and hashed in blocks, so no task has to hold one.  Texts are read once
and never moved.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from solarlens.session import stored

#: Turn numbers of one conversation that one task puts in order.
BLOCK = 4096
#: Conversation ids that are joined into one piece of text before they are hashed.
IDS_TOGETHER = 4096
MOST_WAITING = 500_000

NODE = ["depth", "h1", "h2"]
PASSED = "conv_id long, depth long, parent_conv_id long, message boolean, n_children long, n_leaves long, saved_tokens long, sent long, new_leaves long, new_saved long"


def running(turns: DataFrame, order: Sequence[str], values: dict[str, Column], total: Callable[[str], Column]) -> DataFrame:
    """Add to every turn the aggregates ``values`` over its conversation's turns up to it.

    ``turns`` has a column ``block`` that does not fall as ``order`` goes on.  Aggregates are taken
    within blocks, and by ``total`` (``sum`` or ``bit_xor``) over the blocks before them in the few
    conversations that have several.
    """
    add = Column.bitwiseXOR if total is F.bit_xor else Column.__add__
    within = Window.partitionBy("conv_id", "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv_id", "block").agg(*[value.alias(name) for name, value in values.items()])
    before = blocks.select("conv_id", "block", *[total(name).over(earlier).alias(f"{name}_before") for name in values])
    before = before.where(F.col(f"{next(iter(values))}_before").isNotNull())
    inside = turns.withColumns({name: value.over(within) for name, value in values.items()})
    joined = inside.join(before, ["conv_id", "block"], "left")
    return joined.withColumns({name: add(F.col(name), F.coalesce(f"{name}_before", F.lit(0).cast("long"))) for name in values}).drop(*[f"{name}_before" for name in values])


def number_turns(turns: DataFrame, ties: Sequence[str] = ("role", "text")) -> DataFrame:
    """Add ``place``, counted from 1, of every turn in its conversation, and its ``block``.

    Turns are ordered by ``turn``, null first, then by ``ties``.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-(2**62)))
    return running(turns.withColumn("block", block), ["turn", *ties], {"place": F.count(F.lit(1))}, F.sum)


def hashed_prefixes(turns: DataFrame) -> DataFrame:
    """For every turn: conv_id, depth, the hashes of the prefix that ends with it and of the one before, and its length."""
    said = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    narrow = said.select("conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
                         F.length("text").cast("long").alias("chars"))
    placed = number_turns(narrow, ["a", "b"])
    own = stored(placed.select("conv_id", "block", F.col("place").alias("depth"), F.xxhash64("place", "a", "b").alias("x"),
                               F.xxhash64("b", "place", "a").alias("y"), "chars"))
    summed = running(own, ["depth"], {"h1": F.bit_xor("x"), "h2": F.bit_xor("y")}, F.bit_xor)
    return summed.select("conv_id", *NODE, F.col("h1").bitwiseXOR(F.col("x")).alias("p1"), F.col("h2").bitwiseXOR(F.col("y")).alias("p2"), "x", "y", "chars")


def digest_ends(ends: DataFrame) -> DataFrame:
    """For every node at which conversations end: their number, and a digest of their ids in ascending order.

    Ids are joined to pieces of text first, so that the task that hashes those of one node reads few rows.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")).agg(ids.alias("ids"), F.count(F.lit(1)).alias("n"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = found = None
        count, rows = 0, []
        for batch in batches:
            for *key, ids, n in zip(*(batch[x].to_pylist() for x in (*NODE, "ids", "n"))):
                if key == node:
                    found.update(b"," + ids.encode())
                    count += n
                else:
                    if node:
                        rows.append((*node, count, found.hexdigest()))
                    node, found, count = key, hashlib.sha256(ids.encode()), n
            yield table_of(rows, (*NODE, "n_ends", "ends_sha256"))
            rows = []
        if node:
            yield table_of([(*node, count, found.hexdigest())], (*NODE, "n_ends", "ends_sha256"))

    ordered = pieces.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids", "n")
    return ordered.mapInArrow(digest, "depth long, h1 long, h2 long, n_ends long, ends_sha256 string")


def table_of(rows: list[tuple], names: Sequence[str]) -> pa.RecordBatch:
    """A batch of rows of whole numbers, truth values and digests."""
    types = {"ends_sha256": pa.string(), "message": pa.bool_()}
    columns = zip(*rows) if rows else ((),) * len(names)
    return pa.RecordBatch.from_arrays([pa.array(x, types.get(name, pa.int64())) for x, name in zip(columns, names)], names=list(names))


def pass_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry totals upwards through one shard: rows come in descending order, totals for a node before the node.

    What a node has received since it last sent something is ``new_leaves`` and ``new_saved``; ``sent`` is
    0 until its parent knows of it.
    """
    names = [x.split(" ")[0] for x in PASSED.split(", ")]
    waiting: dict[tuple[int, int], list[int]] = {}
    queue: list[tuple[int, int]] = []

    def message(target: tuple[int, int]) -> tuple:
        children, leaves, saved = waiting.pop(target)
        return -target[0], -target[1], None, True, children, 0, 0, 0, leaves, saved

    for batch in batches:
        rows = []
        for conv, depth, parent, is_message, children, leaves, saved, sent, new_leaves, new_saved in zip(*(x.to_pylist() for x in batch.columns)):
            target = (-conv, -depth)
            if not is_message:
                if queue and queue[0] == target:
                    heapq.heappop(queue)
                    more_children, more_leaves, more_saved = waiting.pop(target)
                    children, new_leaves, new_saved = children + more_children, new_leaves + more_leaves, new_saved + more_saved
                rows.append((conv, depth, parent, False, children, leaves + new_leaves, saved + new_saved, 1, 0, 0))
                if parent is None or (sent and not new_leaves and not new_saved):
                    continue
                target, children = (-parent, 1 - depth), 1 - sent
            if target in waiting:
                held = waiting[target]
                held[0] += children
                held[1] += new_leaves
                held[2] += new_saved
            else:
                waiting[target] = [children, new_leaves, new_saved]
                heapq.heappush(queue, target)
        if len(queue) > MOST_WAITING:
            queue.sort()
            rows += map(message, queue[MOST_WAITING // 2 :])
            del queue[MOST_WAITING // 2 :]
        yield table_of(rows, names)
    yield table_of([message(x) for x in queue], names)


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Nodes with ``n_children``, and ``n_leaves`` and ``saved_tokens`` summed over their subtrees.

    ``nodes`` has conv_id, depth, parent_conv_id, and each node's own share as ``own_leaves`` and ``own_saved``.
    """
    none = F.lit(0).cast("long")
    rows = nodes.select("conv_id", "depth", "parent_conv_id", F.lit(False).alias("message"), none.alias("n_children"), none.alias("n_leaves"),
                        none.alias("saved_tokens"), none.alias("sent"), F.col("own_leaves").alias("new_leaves"), F.col("own_saved").alias("new_saved"))
    while True:
        order = [F.desc("conv_id"), F.desc("depth")]
        rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order, F.desc("message")).mapInArrow(pass_up, PASSED))
        if rows.where("message").isEmpty():
            return rows.select("conv_id", "depth", "n_children", "n_leaves", "saved_tokens")


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of all conversations.

    ``turns`` has conv_id, turn, role and text; ``conv_ids`` may name further conversations, without any
    turn.  Null roles and texts are empty, and turns without conv_id are left out.  Turns of the same
    number are ordered by their hashes, and repeated ones all count.  Without any conversation there is
    no row.  Other columns are ignored.

    conv_id is the smallest of a node's ``n_convs`` conversations, ``parent_conv_id`` that of its parent
    (null at the root, depth 0).  ``n_leaves`` counts the childless nodes of the subtree, top included.
    ``saved_tokens`` is how much of the subtree's text is repeated, in code points: for each node its last
    turn's length times the conversations beyond the first.  ``ends_sha256`` is the digest of the ids, joined
    by commas, of conversations that end at the node.
    """
    prefixes = stored(hashed_prefixes(turns))
    members = prefixes.select("conv_id")
    if conv_ids is not None:
        members = members.union(conv_ids.select(F.col("conv_id").cast("long")).where(F.col("conv_id").isNotNull()))
    whole = prefixes.groupBy("conv_id").agg(F.count(F.lit(1)).alias("depth"), F.bit_xor("x").alias("h1"), F.bit_xor("y").alias("h2"))
    ends = members.distinct().join(whole, "conv_id", "left").select("conv_id", *[F.coalesce(x, F.lit(0).cast("long")).alias(x) for x in NODE])

    node = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    root = members.distinct().agg(*node).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(x) for x in NODE], "conv_id", "n_convs", *[F.lit(None).cast("long").alias(x) for x in ("p1", "p2")], F.lit(0).cast("long").alias("chars"))
    below = prefixes.groupBy(*NODE).agg(*node, *[F.max(x).alias(x) for x in ("p1", "p2", "chars")])
    nodes = stored(root.unionByName(below).join(digest_ends(ends), NODE, "left"))

    # Every first turn has the root as parent, so only deeper nodes look theirs up.
    smallest = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.where("depth > 0").select((F.col("depth") + 1).alias("depth"), F.col("h1").alias("p1"), F.col("h2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    shallow = nodes.where("depth < 2").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest and smallest[0])).cast("long"))
    linked = stored(nodes.where("depth > 1").join(parents, ["depth", "p1", "p2"]).unionByName(shallow).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        F.when(F.col("n_ends") == F.col("n_convs"), 1).otherwise(0).cast("long").alias("own_leaves"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("own_saved")))
    return linked.drop("own_leaves", "own_saved").join(subtree_totals(linked), ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
