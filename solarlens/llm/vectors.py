"""Near-duplicate vectors by cosine similarity, over graphs built on overlapping clusters.

Centroids come from a bounded sample, thinned out so that a group of near copies has one at most;
every vector joins the shards of its nearest centroids.  Within a shard each vector gets a pruned
adjacency list (a candidate is left out when a closer neighbour leads to it) of near vectors and of
some drawn at random, which lead out of large groups.  The lists of all shards are united, so a
vector's list also knows the neighbours that another shard found.  Every vector is then searched
for: a greedy search starts at the vector itself, at the shard's medoid and in every part of the
graph that is not connected with it, and once inside the wanted range goes on through all
neighbours in range.  Whatever it finds is verified in double precision.

Shards hold a bounded number of vectors.  A cluster with more is cut into blocks, and every
block is searched against every other, so large groups of near copies are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solarlens.llm.components import connected_components
from solarlens.session import stored

MIN_COSINE = 0.95
#: Vectors for each centroid, and the most centroids; they are as many vectors of the table.
SHARD_VECTORS, MOST_CENTROIDS = 250, 4096
#: A centroid with a greater cosine to an earlier one is left out, or a large group would be scattered.
CENTROID_COSINE = 0.8
#: Shards that a vector joins.
OVERLAP = 3
#: Most vectors in a block of a shard.
BLOCK_VECTORS = 1000
#: Adjacency list: candidates looked at, entries kept, and how much closer a detour must be.
CANDIDATES, DEGREE, DETOUR = 48, 16, 1.2
#: The same for candidates drawn at random.
FAR_CANDIDATES, FAR_DEGREE = 16, 4
#: Beam of the greedy search.
BEAM = 24
#: About so many neighbours are looked at together, to bound memory however long the lists are.
MOST_NEIGHBOURS = 50_000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def thinned(centroids: np.ndarray) -> np.ndarray:
    """Unit vectors without those that lie close to an earlier one that stays."""
    kept = np.zeros(len(centroids), bool)
    for i, x in enumerate(centroids):
        kept[i] = not (centroids[:i][kept[:i]] @ x > CENTROID_COSINE).any()
    return centroids[kept]


def pruned(vectors: np.ndarray, rows: np.ndarray, found: np.ndarray, degree: int) -> np.ndarray:
    """At most ``degree`` of the candidates ``found`` for each of ``rows``, robust-pruned; -1 fills up short lists."""
    score = np.einsum("nd,nid->ni", vectors[rows], vectors[found])
    order = np.argsort(-score, axis=1, kind="stable")
    found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
    near = vectors[found]
    between = near @ near.transpose(0, 2, 1)
    away = np.sqrt(np.maximum(2 - 2 * score, 0))
    apart = np.sqrt(np.maximum(2 - 2 * between, 0))
    lists = np.full((len(rows), degree), -1)
    open_ = np.ones(found.shape, bool)
    count = np.zeros(len(rows), np.int64)
    for i in range(found.shape[1]):
        take = open_[:, i] & (count < degree)
        lists[take, count[take]] = found[take, i]
        count += take
        open_ &= ~(take[:, None] & (DETOUR * apart[:, i] <= away))
    return lists


def pruned_lists(vectors: np.ndarray) -> np.ndarray:
    """Adjacency lists of unit vectors: near neighbours, then some from anywhere; -1 fills up short lists."""
    n = len(vectors)
    width = min(CANDIDATES, n - 1)
    lists = np.full((n, DEGREE + FAR_DEGREE), -1)
    if width < 1:
        return lists
    draw = np.random.RandomState(0)
    for first in range(0, n, 512):
        rows = np.arange(first, min(first + 512, n))
        near = vectors[rows] @ vectors.T
        near[np.arange(len(rows)), rows] = -np.inf
        lists[rows, :DEGREE] = pruned(vectors, rows, np.argpartition(-near, width - 1, axis=1)[:, :width], DEGREE)
        anywhere = (rows[:, None] + draw.randint(1, n, (len(rows), FAR_CANDIDATES))) % n
        lists[rows, DEGREE:] = pruned(vectors, rows, anywhere, FAR_DEGREE)
    return lists


def range_search(vectors: np.ndarray, lists: np.ndarray, least: float) -> np.ndarray:
    """Which other vectors each vector finds with a cosine of at least ``least``: a matrix of flags.

    ``lists`` holds the neighbours of each vector; they are followed both ways.  All searches walk at
    once.  Each opens the best vectors of its beam that it has not opened, and every vector in range.
    """
    n = len(vectors)
    joined = np.zeros((n, n), bool)
    row, column = np.nonzero(lists >= 0)
    joined[row, lists[row, column]] = True
    joined |= joined.T
    row, neighbours = np.nonzero(joined)
    begins = np.searchsorted(row, np.arange(n + 1))
    # The first vector of every connected part, so that no part is out of reach.
    starts = np.union1d(np.unique(local_roots(joined)), np.argmax(vectors @ vectors.mean(axis=0)))
    score = np.full((n, n), -np.inf)
    opened = np.zeros((n, n), bool)
    score[:, starts] = vectors @ vectors[starts].T
    np.fill_diagonal(score, 1)
    beam = min(BEAM, n)
    active = np.arange(n)
    while len(active):
        bar = np.minimum(np.partition(score[active], n - beam, axis=1)[:, n - beam], least)
        row, column = np.nonzero((score[active] >= bar[:, None]) & (score[active] > -np.inf) & ~opened[active])
        opened[active[row], column] = True
        part = np.cumsum(begins[column + 1] - begins[column]) // MOST_NEIGHBOURS
        ends = [*np.flatnonzero(np.diff(part)) + 1, len(row)]
        for first, end in zip([0, *ends], ends):
            at = column[first:end]
            sizes = begins[at + 1] - begins[at]
            who = np.repeat(active[row[first:end]], sizes)
            what = neighbours[np.arange(len(who)) + np.repeat(begins[at] - np.cumsum(sizes) + sizes, sizes)]
            new = score[who, what] == -np.inf
            who, what = np.divmod(np.unique(who[new] * n + what[new]), n)
            score[who, what] = np.einsum("nd,nd->n", vectors[who], vectors[what])
        active = active[np.unique(row)]
    np.fill_diagonal(score, -np.inf)
    found = score >= least
    return found | found.T


def local_roots(linked: np.ndarray) -> np.ndarray:
    """The first vector that each vector of a symmetric link matrix can reach."""
    roots = np.arange(len(linked))
    row, column = np.nonzero(linked)
    while True:
        least = roots.copy()
        np.minimum.at(least, row, roots[column])
        least = least[least]
        if (least == roots).all():
            return roots
        roots = least


def _shards(nodes: DataFrame) -> DataFrame:
    """Deal nodes to overlapping shards and their blocks.

    Adds ``shards`` (all of a node's), ``shard``, and ``one`` and ``two``, the pair of blocks that are
    looked at together.
    """
    n = nodes.count()
    wanted = min(max(n // SHARD_VECTORS, 1), MOST_CENTROIDS)
    drawn = nodes.orderBy(F.xxhash64("node")).select("vector").limit(wanted).collect()
    centroids = thinned(unit_rows(np.array([x.vector for x in drawn], float))) if drawn else np.zeros((0, 1))

    def nearest(vectors: pd.Series) -> pd.Series:
        score = unit_rows(np.stack(vectors.to_numpy()).astype(float)) @ centroids.T
        return pd.Series(list(np.argsort(-score, axis=1, kind="stable")[:, :OVERLAP]))

    placed = nodes.withColumn("shards", F.pandas_udf(nearest, "array<long>")("vector")).withColumn("shard", F.explode("shards")).transform(stored)
    sizes = placed.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    paired = placed.join(sizes, "shard").withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return paired.withColumn("one", F.least("block", "other")).withColumn("two", F.greatest("block", "other")).drop("blocks", "other")


def link_vectors(table: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row of ``table`` (``vec_id``, ``embedding``).

    Rows are linked when a search finds them with a cosine of at least ``MIN_COSINE``.  Equal vectors
    are searched for once and always linked.  Null and zero vectors, and those with null or
    non-finite components, link with nothing.  The component id is the smallest vec_id that links
    reach.  Other columns are ignored.  All vectors must have one length.
    """
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    nodes = rows.where("vector is not null").groupBy("vector").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).transform(stored)
    dealt = _shards(nodes.select("node", "vector", "copies")).transform(stored)

    def build(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        ids = group["node"].to_numpy()
        lists = pruned_lists(unit_rows(np.stack(group["vector"].to_numpy())))
        return pd.DataFrame({"node": ids, "neighbours": [ids[x[x >= 0]] for x in lists]})

    together = ["shard", "one", "two"]
    lists = dealt.groupBy(*together).applyInPandas(build, "node long, neighbours array<long>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        ids, n = group["node"].to_numpy(), len(group)
        sizes = group["neighbours"].str.len().to_numpy()
        known = np.concatenate(group["neighbours"].to_numpy()).astype(np.int64)
        place = np.minimum(np.searchsorted(ids, known), n - 1)
        lists = np.full((n, max(sizes.max(), 1)), -1)
        lists[np.repeat(np.arange(n), sizes), np.arange(len(known)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = np.where(ids[place] == known, place, -1)
        linked = range_search(unit_rows(np.stack(group["vector"].to_numpy())), lists, MIN_COSINE)
        roots = local_roots(linked)
        # A pair met in several shards or pairs of blocks counts in the first shard, and there once.
        shards, block, copies = np.stack(group["shards"].to_numpy()), group["block"].to_numpy(), group["copies"].to_numpy()
        links = np.zeros(n, np.int64)
        for begin in range(0, n, 100):
            row, column = np.nonzero(linked[begin : begin + 100])
            row += begin
            shared = (shards[row][:, :, None] == shards[column][:, None, :]).any(axis=2)
            first = np.where(shared, shards[row], np.iinfo(np.int64).max).min(axis=1) == group["shard"].iloc[0]
            counted = first & ((block[row] != block[column]) | (group["one"].iloc[0] == group["two"].iloc[0]))
            links += np.bincount(row[counted], copies[column[counted]], n).astype(np.int64)
        found = linked.any(axis=1)
        return pd.DataFrame({"node": ids[found], "links": links[found], "root": ids[roots[found]]})

    found = dealt.join(united, "node").groupBy(*together).applyInPandas(search, "node long, links long, root long").transform(stored)
    roots = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).transform(stored)
    least = known.groupBy("root").agg(F.min("least").alias("component_id"))
    linked = known.join(least, "root").select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    out = rows.join(linked, "vector", "left")
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def measured_recall(table: DataFrame, linked: DataFrame, every: int = 50) -> float:
    """Share of true links found, for the sound vectors whose vec_id ``every`` divides, against all rows.

    The queries are compared with every row in blocks.  ``linked`` is the result of ``link_vectors``.
    """
    sound = table.where("embedding is not null").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    queries = sound.where(F.col("vec_id") % every == 0)
    asked = queries.select("vec_id", "vector").toPandas()
    matrix = np.stack(asked["vector"].to_numpy())
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            other = np.stack(batch["vector"].to_numpy())
            near = matrix @ (other / np.linalg.norm(other, axis=1, keepdims=True)).T >= MIN_COSINE
            yield pd.DataFrame({"vec_id": asked["vec_id"], "n": near.sum(axis=1)})

    true = sound.mapInPandas(count, "vec_id long, n long").groupBy("vec_id").agg((F.sum("n") - 1).alias("n"))
    sums = true.join(linked, "vec_id").agg(F.sum("n_links"), F.sum("n")).first()
    return sums[0] / sums[1] if sums[1] else 1.0
