"""Link embeddings that point in nearly the same direction, by a forest of random-projection trees.

Every tree cuts the vectors in two by their projection on a random direction, then cuts each part again,
until parts are small. Vectors near a cut go to both sides (spill), so that close ones are seldom parted;
in another tree they are parted elsewhere or not at all. Only vectors that share a leaf are compared, in
double precision. All nodes of a level use the same direction, so one matrix product routes a vector
through all trees. A cut is laid where few vectors lie, and left out where a dense group would be torn.

Equal vectors are one class and go through the trees once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.llm.components import connected_components
from flowpulse.llm.tables import pick, read_corpus, share_of
from flowpulse.session import work_dir

TREES = 6
#: Levels are added until leaves would have about so many vectors.
LEAF = 512
#: The cuts are chosen with a sample of so many numbers (so many vectors times their length) at most.
SAMPLE_NUMBERS = 4_000_000
#: A node with fewer sampled vectors is cut where the whole sample would be.
FEWEST = 32
#: The largest share of a node's vectors that may go to both sides; if no cut keeps to it, the node isn't cut.
MOST_SPILL = 0.25
#: A leaf with more vectors is compared in blocks of this size, every block with every other.
BLOCK = 2048
#: Classes with over one in so many rows are spread over several tasks; there are no more than this of them.
HOT = 1000


class Forest(NamedTuple):
    """The cut of node ``node[k]`` is ``cut[k]``; nodes without one are cut at their level's ``usual`` place."""

    directions: np.ndarray  # vector length x (trees x levels)
    spill: float
    node: np.ndarray
    cut: np.ndarray
    usual: np.ndarray  # trees x levels

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vector, leaf) for every leaf that each unit vector comes to. A node's children are 2n and 2n + 1."""
        trees, levels = self.usual.shape
        along = (vectors @ self.directions).reshape(len(vectors), trees, levels)
        owners, nodes = [], []
        for tree in range(trees):
            owner, node = np.arange(len(vectors)), np.full(len(vectors), root(tree))
            for level in range(levels):
                place, cut = along[owner, tree, level], self.cuts(node, self.usual[tree, level])
                left, right = place <= cut + self.spill, place > cut - self.spill
                owner, node = np.concatenate([owner[left], owner[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
            owners.append(owner)
            nodes.append(node)
        return np.concatenate(owners), np.concatenate(nodes)

    def cuts(self, node: np.ndarray, usual: float) -> np.ndarray:
        if not len(self.node):
            return np.full(len(node), usual)
        at = np.minimum(np.searchsorted(self.node, node), len(self.node) - 1)
        return np.where(self.node[at] == node, self.cut[at], usual)


def root(tree: int) -> int:
    """Trees have roots of the same length in bits, so no two nodes of a level have the same number."""
    return 64 + tree


def best_cut(places: np.ndarray, spill: float) -> float:
    """A place near the middle with few others around; infinite (no cut) if too many would go to both sides."""
    places = np.sort(places)
    tried = places[np.unique((np.linspace(0.3, 0.7, 17) * (len(places) - 1)).astype(int))]
    both = np.searchsorted(places, tried + spill, "right") - np.searchsorted(places, tried - spill)
    return float(tried[both.argmin()]) if both.min() <= MOST_SPILL * len(places) else math.inf


def fit_forest(sample: np.ndarray, levels: int, cosine: float, trees: int = TREES) -> Forest:
    """Cuts for ``levels`` levels, chosen with a ``sample`` of unit vectors. The directions are always the same ones."""
    length = sample.shape[1]
    directions = np.random.default_rng(0).standard_normal((length, trees * levels))
    directions /= np.maximum(np.linalg.norm(directions, axis=0), 1e-12)
    # Two vectors at the limit are so far apart on a usual direction; half of it to each side keeps most of them together.
    spill = math.sqrt(2 * (1 - cosine) / length) / 2
    along = (sample @ directions).reshape(len(sample), trees, levels)
    node, cut, usual = [], [], np.zeros((trees, levels))
    for tree in range(trees):
        at = np.full(len(sample), root(tree))
        for level in range(levels):
            usual[tree, level] = best_cut(along[:, tree, level], spill)
            cuts = np.full(len(sample), usual[tree, level])
            order = np.argsort(at, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(at[order])) + 1):
                if len(rows) >= FEWEST:
                    cuts[rows] = best_cut(along[rows, tree, level], spill)
                    node.append(at[rows[0]])
                    cut.append(cuts[rows[0]])
            at = 2 * at + (along[:, tree, level] > cuts)
    order = np.argsort(np.array(node, np.int64), kind="stable")
    return Forest(directions, spill, np.array(node, np.int64)[order], np.array(cut)[order], usual)


def unit_vectors(column: pa.Array, length: int) -> np.ndarray:
    """The vectors scaled to length one, in double precision; a shorter one counts as if zeros followed."""
    sizes = column.value_lengths().to_numpy()
    vectors = np.zeros((len(column), length))
    vectors[np.arange(length) < sizes[:, None]] = column.flatten().to_numpy(False)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def has_direction(vector: str) -> Column:
    """Whether all numbers are finite and one isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def place_in_leaves(classes: DataFrame, forest: Forest, length: int) -> DataFrame:
    """A row for each class and leaf, with all its ``leaves``. A leaf with many vectors has rows for each two of its blocks."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                owner, leaf = forest.leaves(unit_vectors(batch.column("vector"), length))
                order = np.lexsort([leaf, owner])
                ends = np.searchsorted(owner[order], np.arange(len(batch) + 1))
                leaves = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(leaf[order]))
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "leaves"])

    names = classes.select("class", "copies", "vector")
    rows = names.mapInArrow(placed, f"class long, copies long, vector {classes.schema['vector'].dataType.simpleString()}, leaves array<long>")
    rows = rows.checkpoint()
    sizes = rows.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(F.count("*").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    return (rows.withColumn("leaf", F.explode("leaves")).join(sizes, "leaf")
            .withColumn("own", F.pmod(F.xxhash64("class"), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("size", "other"))


def groups_of(one: np.ndarray, two: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes the smallest that it is connected with by the links (one, two)."""
    group = np.arange(count)
    while True:
        least = np.minimum(group[one], group[two])
        new = group.copy()
        np.minimum.at(new, one, least)
        np.minimum.at(new, two, least)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def link_in_leaves(placed: DataFrame, length: int, cosine: float) -> DataFrame:
    """``class``, ``links`` and a smaller connected class (``least``) for each leaf in which a class has links.

    Each link is counted in the first leaf that both classes share, so all counts of a class add up.
    """
    def linked(leaf: pa.Table) -> pa.Table:
        leaf = leaf.combine_chunks()
        name, copies, own = (leaf.column(c).to_numpy() for c in ("class", "copies", "own"))
        vectors = unit_vectors(leaf.column("vector").chunk(0), length)
        here, one, two = (leaf.column(c)[0].as_py() for c in ("leaf", "one", "two"))
        a, b = np.flatnonzero(own == one), np.flatnonzero(own == two)
        i, j = np.nonzero(vectors[a] @ vectors[b].T >= cosine)
        i, j = a[i], b[j]
        i, j = (i[i < j], j[i < j]) if one == two else (i, j)

        lists = leaf.column("leaves").chunk(0)
        width = lists.value_lengths().to_numpy()
        leaves = np.full((len(leaf), int(width.max())), -1)
        leaves[np.arange(leaves.shape[1]) < width[:, None]] = lists.flatten().to_numpy()
        earlier = np.where(leaves < here, leaves, -1)
        first = np.ones(len(i), bool)
        for k in range(earlier.shape[1]):
            wanted = earlier[i, k]
            if (wanted >= 0).any():
                first &= (wanted < 0) | (leaves[j] != wanted[:, None]).all(axis=1)
        links = np.bincount(i[first], copies[j[first]], len(leaf)) + np.bincount(j[first], copies[i[first]], len(leaf))

        order = np.argsort(name, kind="stable")
        rank = np.empty(len(name), np.int64)
        rank[order] = np.arange(len(name))
        least = name[order][groups_of(rank[i], rank[j], len(name))[rank]]
        some = np.unique(np.concatenate([i, j]))
        return pa.table({"class": name[some], "links": links[some].astype(np.int64), "least": least[some]})

    return placed.groupBy("leaf", "one", "two").applyInArrow(linked, "class long, links long, least long")


def near_embeddings(rows: DataFrame, key: str, vector: str, cosine: float = 0.95) -> DataFrame:
    """``key``, ``n_links`` and ``component`` of every row: how many others are linked with it, and their smallest key.

    Two rows are linked if the cosine of their vectors is ``cosine`` or more; pairs that share no leaf of
    any tree are missed. A vector that is null, empty, all zeros, or has a null or infinite number is linked
    with none. A shorter vector counts as if zeros followed. Rows that repeat a key are rows of their own;
    rows without a key are linked too, and ``component`` passes over them.
    """
    work_dir(rows.sparkSession)
    rows = pick(rows, key, vector).toDF("id", "vector").withColumn("same", F.when(has_direction("vector"), F.struct(
        F.xxhash64(F.lit(1), "vector").alias("a"), F.xxhash64(F.lit(2), "vector").alias("b"))))
    classes = rows.filter("same is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    ).withColumn("class", F.monotonically_increasing_id()).checkpoint()

    count, length, total = classes.agg(F.count("*"), F.max(F.size("vector")), F.sum("copies")).first()
    if count:
        sample = classes.filter(share_of("same", SAMPLE_NUMBERS // length, count)).select("vector").toArrow().column(0).combine_chunks()
        levels = max(1, math.ceil(math.log2(count / LEAF)))
        forest = fit_forest(unit_vectors(sample, length), levels, cosine)
        found = link_in_leaves(place_in_leaves(classes, forest, length), length, cosine).checkpoint()
        links = found.groupBy("class").agg(F.sum("links").alias("links"))
        connected = connected_components(found.select(F.col("class").alias("a"), F.col("least").alias("b")))
        named = classes.join(connected, F.col("class") == F.col("node"), "left").join(links, "class", "left").select(
            "same", "id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "class").alias("component"))
        least = named.groupBy("component").agg(F.min("id").alias("component_id"))
        named = named.join(least, "component").drop("component", "id")
    else:
        named = classes.select("same", "copies", F.lit(0).alias("links"), F.col("id").alias("component_id"))

    # Rows of a class with very many copies are dealt to several tasks; each gets the class's row.
    parts = F.ceil(F.col("copies") * HOT / F.lit(total or 1)).cast("int")
    named = named.withColumn("parts", parts).checkpoint()
    hot = named.filter("parts > 1").select("same", "parts")
    dealt = rows.join(F.broadcast(hot), "same", "left").withColumn("part", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int"))
    named = named.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return dealt.join(named, ["same", "part"], "left").select(
        F.col("id").alias(key), F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's group of near duplicates; the one with the smallest number is kept."""
    found = near_embeddings(read_corpus(spark, folder, "embeddings"), "vec_id", "embedding")
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"),
                        (F.col("vec_id") == F.col("component")).alias("kept"))
