"""Near duplicates among embeddings by a forest of random projection trees.

A tree splits the vectors again and again, each time at the median along a random direction.
Vectors close to a split go to both sides, so that near ones seldom part, and several trees with
other directions find most of those that do.  The first splits are fitted on a bounded sample
and deal all vectors to tasks; each task goes on splitting its own until few are left in a leaf,
which are all compared.

This search works on short sketches, one byte for each component, and only has to find out which
vectors belong together.  Groups of candidates are then compared exactly, in double precision,
every member with every other, so a link is kept only if the cosine says so, and a pair that no
tree has put together still counts if others connect it.  Equal vectors enter the search once,
and large groups are compared block by block.

Vectors that are null or zero, hold null or non-finite components, or differ in length from most
others link with nothing.  Repeated rows are copies of one another, rows that share a key share its
fate, and no rows give no rows.  Only the key and the vector are read, so other columns may have
any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log2, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.near_duplicates import mix
from starloom.llm.tables import bounded_share
from starloom.operators.components import connected_components
from starloom.sources.workspace import discard, stage_parquet

COSINE = 0.95
TREES = 4
#: Bytes of sketches that the first splits are fitted on, and the least of them for each part.
SAMPLE_BYTES, LEAST_A_PART = 1 << 24, 16
#: Vectors meant for one task, for one leaf, and for one block of a large group.
PART, LEAF, BLOCK = 1 << 15, 1024, 1024
#: Width of the strip that goes to both sides of a split, as a share of how far vectors at the
#: bound usually part along a direction, and the largest share of vectors in half of it.
STRIP, MOST_SHARED = 0.35, 0.05
#: How far the cosine of two sketches may lie below that of their vectors.
SKETCH_ERROR = 0.02


def unit_vectors(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with a usable vector of ``size`` components, and these vectors at length 1."""
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(vectors), size), False).to_numpy(zero_copy_only=False))
    found = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    # dividing by the largest component first keeps squares in range
    largest = np.abs(found).max(axis=1, initial=0)
    usable = np.isfinite(largest) & (largest > 0)
    found = found[usable] / largest[usable, None]
    return rows[usable], found / np.linalg.norm(found, axis=1, keepdims=True)


def sketch(units: np.ndarray) -> np.ndarray:
    """One signed byte for each component."""
    return np.rint(units * (127 / np.abs(units).max(axis=1, initial=1e-9, keepdims=True))).astype(np.int8)


def from_sketches(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of length 1, nearly, from their sketches."""
    found = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(-1, size).astype(np.float32)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _directions(seed: int, count: int, size: int) -> np.ndarray:
    """Random directions, as columns."""
    return (np.random.default_rng(seed).standard_normal((size, count)) / sqrt(size)).astype(np.float32)


def _strip(least: float, size: int) -> float:
    return STRIP * sqrt((2 - 2 * least) / size)


def _shaken(along: np.ndarray, nodes: np.ndarray, strip: float) -> np.ndarray:
    """Positions moved by a little noise of each node, which parts even vectors with equal sketches."""
    noise = (mix(nodes.astype(np.uint64)[:, None] + np.arange(along.shape[1], dtype=np.uint64)) >> np.uint64(40)) * 2.0**-24
    return along + (0.2 * strip * noise).astype(np.float32)


def _bounds(ordered: np.ndarray, strip: float) -> tuple[int, int]:
    """Where, among ordered positions, the right side begins and the left side ends."""
    count = len(ordered)
    middle, most = count // 2, max(1, int(count * MOST_SHARED))
    start, end = np.searchsorted(ordered, [ordered[middle] - strip, ordered[middle] + strip])
    return max(start, middle - most), min(max(end, middle + 1), middle + most)


class FirstSplits:
    """The upper levels of all trees, which deal vectors to parts."""

    def __init__(self, units: np.ndarray, nodes: np.ndarray, levels: int, least: float):
        self.size, self.levels, self.strip = units.shape[1], levels, _strip(least, units.shape[1])
        # each split of a level: its strip, from the lower to the upper end
        self.strips = np.zeros((TREES, 2, (1 << levels) - 1), np.float32)
        for tree in range(TREES):
            along = self._along(tree, units, nodes)
            members = {0: np.arange(len(units))}
            for split in range((1 << levels) - 1):
                own, level = members.pop(split), (split + 1).bit_length() - 1
                own = own[np.argsort(along[own, level])]
                start, end = _bounds(along[own, level], self.strip)
                self.strips[tree, :, split] = along[own[[start, end - 1]], level]
                members[2 * split + 1], members[2 * split + 2] = own[:end], own[start:]

    def _along(self, tree: int, units: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _shaken(units @ _directions(tree, self.levels, self.size), nodes, self.strip)

    def parts(self, units: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``units`` and the part each goes to; a row may go to several."""
        rows, parts = [], []
        for tree in range(TREES):
            along = self._along(tree, units, nodes)
            at, split = np.arange(len(units)), np.zeros(len(units), np.int64)
            for level in range(self.levels):
                low, high = self.strips[tree][:, split]
                left, right = along[at, level] <= high, along[at, level] >= low
                at, split = np.concatenate([at[left], at[right]]), np.concatenate([2 * split[left] + 1, 2 * split[right] + 2])
            rows.append(at)
            parts.append(split + (tree << (self.levels + 1)))
        return np.concatenate(rows), np.concatenate(parts)


def leaves(units: np.ndarray, least: float, seed: int) -> Iterator[np.ndarray]:
    """The leaves below a part, as rows of ``units``; neighbouring leaves share some."""
    strip = _strip(least, units.shape[1])
    directions = _directions(seed, 64, units.shape[1])
    waiting = [(np.arange(len(units)), 0)]
    while waiting:
        rows, level = waiting.pop()
        if len(rows) <= LEAF:
            yield rows
            continue
        along = units[rows] @ directions[:, level]
        order = np.argsort(along)
        start, end = _bounds(along[order], strip)
        waiting += [(rows[order[:end]], level + 1), (rows[order[start:]], level + 1)]


def linked_to(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows that a symmetric table of links connects with others, and the first row of their group."""
    busy = np.flatnonzero(near.sum(axis=1) > near.diagonal())
    near, first = near[np.ix_(busy, busy)], np.full(len(busy), -1)
    for at in range(len(busy)):
        if first[at] < 0:
            reached = fresh = np.arange(len(busy)) == at
            while fresh.any():
                fresh = near[fresh].any(axis=0) & ~reached
                reached = reached | fresh
            first[reached] = at
    return busy, busy[first]


def _candidate_links(distinct: DataFrame, size: int, least: float) -> DataFrame:
    """Links (src, dst) that connect vectors (node, sketch) whose sketches are near in a leaf."""
    count = distinct.count()
    sample = bounded_share(distinct.select("node", "sketch"), "node", SAMPLE_BYTES // size).toArrow()
    levels = max(0, min(ceil(log2(max(count, 1) / PART)), int(log2(max(len(sample), LEAST_A_PART) / LEAST_A_PART))))
    first = FirstSplits(from_sketches(sample["sketch"], size), sample["node"].to_numpy(), levels, least)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, parts = first.parts(from_sketches(batch.column("sketch"), size), batch.column("node").to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(parts), *batch.take(pa.array(rows)).columns], names=["part", "node", "sketch"])

    def link(table: pa.Table) -> pa.Table:
        nodes, units = table["node"].to_numpy(), from_sketches(table["sketch"], size)
        found = []
        for rows in leaves(units, least, int(table["part"][0].as_py()) + TREES):
            one, two = linked_to(units[rows] @ units[rows].T >= least - SKETCH_ERROR)
            found.append(np.stack([nodes[rows[one]], nodes[rows[two]]])[:, one != two])
        src, dst = np.concatenate(found, axis=1)
        return pa.table({"src": src, "dst": dst})

    dealt = distinct.select("node", "sketch").mapInArrow(deal, "part bigint, node bigint, sketch binary")
    return dealt.groupBy("part").applyInArrow(link, "src bigint, dst bigint").distinct()


def _exact_links(members: DataFrame, size: int, least: float) -> DataFrame:
    """(node, links, first) from the comparison of all members (component, node, copies, vector).

    A node has several rows if its group is large: ``links`` add up, and ``first`` is a node that
    it is connected with.
    """
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    bins = max(1, members.count() // (4 * BLOCK))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = members.join(sizes, "component").select(
        "component", "node", "copies", "vector", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("met"),
        # small groups share a task; a large one has a number of its own
        F.when(blocks == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(-1 - F.col("component")).alias("bin"),
    ).withColumns({"low": F.least("own", "met"), "high": F.greatest("own", "met")})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("component").combine_chunks()
        nodes, copies, own, groups = (table[name].to_numpy() for name in ("node", "copies", "own", "component"))
        units = unit_vectors(table["vector"].combine_chunks(), size)[1]
        across = table["low"][0] != table["high"][0]
        links, first = np.zeros(len(nodes), np.int64), nodes.copy()
        starts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        for start, end in zip(starts, [*starts[1:], len(groups)]):
            near = units[start:end] @ units[start:end].T >= least
            if across:
                near &= own[start:end, None] != own[None, start:end]
            np.fill_diagonal(near, False)
            links[start:end] = near @ copies[start:end]
            one, two = linked_to(near)
            first[start + one] = nodes[start + two]
        return pa.table({"node": nodes, "links": links, "first": first})

    return dealt.groupBy("bin", "low", "high").applyInArrow(compare, "node bigint, links bigint, first bigint")


def link_embeddings(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = COSINE) -> DataFrame:
    """One row for each row of ``vectors``: its key, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows with a cosine of ``least`` or more.  ``component_id`` is the
    smallest key that links lead to, the own one included, and ``kept`` marks the rows that have it.
    """
    lengths = vectors.where(F.size(f"`{vector}`") > 0).groupBy(F.size(f"`{vector}`").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    named = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))
    # the row number is fixed once the table is written
    rows = stage_parquet(named.withColumn("node", F.monotonically_increasing_id()), "numbered-vectors")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, units = unit_vectors(batch.column("vector"), size)
            digests, sketches = np.full((2, len(batch)), None, object)
            digests[usable] = [blake2b(unit.tobytes(), digest_size=16).digest() for unit in units]
            sketches[usable] = [row.tobytes() for row in sketch(units)]
            added = [pa.array(column, pa.binary()) for column in (digests, sketches)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("key"), *added], names=["node", "key", "digest", "sketch"])

    key_type = rows.schema["key"].dataType.simpleString()
    signed = rows.mapInArrow(sign, f"node bigint, key {key_type}, digest binary, sketch binary")
    distinct = stage_parquet(
        signed.where("digest is not null").groupBy("digest", "sketch").agg(
            F.min("node").alias("node"), F.min("key").alias("key"), F.count(F.lit(1)).alias("copies")
        ), "distinct-vectors",
    )
    groups = connected_components(_candidate_links(distinct, size, least))
    members = groups.join(distinct.select("node", "copies"), "node").join(rows.select("node", "vector").hint("merge"), "node")
    links = stage_parquet(_exact_links(members, size, least), "vector-links")
    found = connected_components(links.select(F.col("node").alias("src"), F.col("first").alias("dst")))

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.select("digest", "node", "key", "copies").join(counts, "node", "left").join(found, "node", "left")
    known = stage_parquet(known.select(
        "digest", "key", F.coalesce("component", "node").alias("component"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    ), "linked-vectors")
    names = known.groupBy("component").agg(F.min("key").alias("component_id"))
    known = known.join(names, "component").select("digest", "n_links", "component_id")
    result = signed.select("key", "digest").join(known, "digest", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("n_links").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"),
    )
    discard(distinct)
    return result.withColumn("kept", F.col(f"`{key}`").eqNullSafe(F.col("component_id")))
