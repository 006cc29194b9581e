"""Near-duplicate documents by DartMinHash signatures over word shingles.

Every shingle owns a region as wide as its weight, and darts fall into it at random places and
times that a hash of the shingle fixes, so equal shingles of two documents catch equal darts.
A dart also names a coordinate of the signature, and the earliest dart of each coordinate is
kept.  Two signatures agree in a coordinate with the probability of the documents' weighted
Jaccard similarity.  Time is thrown in slabs until every coordinate is filled, which takes few
darts whatever the length of a text.

Documents whose signatures agree in a whole band meet in a bucket.  Its members are first
compared with the one that meets most others, which for edited copies is the text they come
from, and linked documents form groups.  Only buckets that still hold several groups need more:
small ones compare their members pair by pair, large ones block by block, where shared shingles
are counted for a whole block at once.  Pairs are compared exactly, after short sketches of the
signatures have ruled out the clearly different ones, so no link between different texts is
lost, and a bucket of thousands of near copies never becomes a table of all its pairs.

Shingles are ``WORDS_A_SHINGLE`` consecutive words (A-Z in lower case, ASCII signs left out);
a shorter text is one shingle.  Equal texts are copies even without a word, null counts as an
empty text, repeated rows are copies of one another, and no rows give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from starloom.llm.arrow_text import WORDS, crc_array, slices, text_bytes, with_text_columns
from starloom.operators.components import connected_components
from starloom.sources.workspace import discard, stage_parquet

WORDS_A_SHINGLE = 5
SIMILARITY = 0.8
#: A pair at the similarity bound shares no band with a chance of 7 in 100,000.
BANDS, ROWS_A_BAND = 24, 5

#: Sketches that agree in a smaller share of coordinates stand for pairs below the similarity
#: bound; at the bound itself this share is missed with a chance of about 1 in 10 million.
LEAST_SKETCH = 0.6
#: Members of a bucket up to which they are compared pair by pair, and members of a block above.
SMALL_BUCKET, BLOCK = 24, 1000

_STEP, _MIX_1, _MIX_2 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
#: Slabs of time: the first ones are short, so long texts stop early; the last length repeats.
_FIRST_SLAB, _LONGEST_SLAB = 0.25, 256.0


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of the texts, and the text each comes from."""
    split = [text.translate(WORDS).split() for text in texts]
    lengths = np.array([len(words) for words in split], np.int64)
    words = mix(crc_array([word for words in split for word in words]).astype(np.uint64) + _STEP)
    # short texts are filled up with a mark, so that each text with a word has a shingle
    padded = np.where(lengths > 0, np.maximum(lengths, WORDS_A_SHINGLE), 0)
    owner = np.repeat(np.arange(len(texts)), padded)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(padded) - padded, padded)
    filled = np.full(len(owner), _STEP)
    filled[place < lengths[owner]] = words
    last = padded[owner] - WORDS_A_SHINGLE
    starts = np.flatnonzero(place <= last)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(WORDS_A_SHINGLE):
        hashes = mix(hashes * _MIX_1 + filled[starts + offset])
    return hashes, owner[starts]


def _poisson_steps(mean: float) -> np.ndarray:
    """Cumulative chances of 0, 1, 2, ... darts."""
    chance, total, steps = exp(-mean), 0.0, []
    while total < 1 - 1e-12 and len(steps) < 10 * mean + 50:
        total += chance
        steps.append(total)
        chance *= mean / len(steps)
    return np.array(steps)


def signatures(elements: np.ndarray, owner: np.ndarray, count: int, size: int, weights: np.ndarray | None = None) -> np.ndarray:
    """A row of ``size`` coordinates for each of ``count`` owners; owners without elements: zeros.

    ``elements`` are hashes; an element given twice counts once.  ``weights`` (all 1 if not
    given) are positive, and equal for repeats of an element of one owner.
    """
    share = None
    if weights is not None:
        # a region is cut into cells of width 1; darts beyond the weight in the last one are void
        cells = np.ceil(weights).astype(np.int64)
        cell = np.arange(cells.sum()) - np.repeat(np.cumsum(cells) - cells, cells)
        share = np.minimum(np.repeat(weights, cells) - cell, 1.0)
        elements, owner = mix(np.repeat(elements, cells) + cell.astype(np.uint64) * _STEP), np.repeat(owner, cells)
    empty = np.iinfo(np.uint64).max
    best = np.full(count * size, empty, np.uint64)
    start, length, slab = 0.0, _FIRST_SLAB, 0
    while len(elements):
        cell_hash = mix(elements + np.array([slab + 1], np.uint64) * _STEP)
        steps = _poisson_steps(length)
        darts = np.searchsorted(steps, (cell_hash >> np.uint64(11)) * 2.0**-53, side="right")
        at = np.repeat(np.arange(len(elements)), darts)
        turn = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cell_hash[at] ^ mix(turn.astype(np.uint64) + _STEP))
        time = start + length * ((dart >> np.uint64(32)) * 2.0**-32)
        goal = mix(dart + _STEP)
        if share is not None:
            inside = (mix(goal) >> np.uint64(11)) * 2.0**-53 < share[at]
            at, dart, time, goal = at[inside], dart[inside], time[inside], goal[inside]
        # the time as a positive float sorts like its bits; the dart's hash below names it
        packed = (time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
        np.minimum.at(best, owner[at] * size + (goal % np.uint64(size)).astype(np.int64), packed)
        start, slab, length = start + length, slab + 1, min(start + length, _LONGEST_SLAB)
        # later darts lose against earlier ones, so owners with all coordinates are finished
        open_owner = (best.reshape(count, size) == empty).any(axis=1)[owner]
        elements, owner = elements[open_owner], owner[open_owner]
        share = share[open_owner] if share is not None else None
    best[best == empty] = 0
    return best.reshape(count, size)


def band_hashes(found: np.ndarray, bands: int) -> np.ndarray:
    """One value for each band of the signatures."""
    parts = found.reshape(len(found), bands, -1)
    values = np.zeros(parts.shape[:2], np.uint64)
    for row in range(parts.shape[2]):
        values = mix(values * _MIX_1 + parts[:, :, row])
    return values.view(np.int64)


def _sign(texts: pa.Array, batch: pa.RecordBatch) -> list[pa.Array]:
    texts = text_bytes(texts)
    hashes, owner = shingles(texts)
    found = signatures(hashes, owner, len(texts), BANDS * ROWS_A_BAND)
    # texts without a word have copies only
    sizes = np.where(np.bincount(owner, minlength=len(texts)) > 0, BANDS, 0)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    digests = pa.array([blake2b(text, digest_size=16).digest() for text in texts], pa.binary())
    sketches = pa.array([row.tobytes() for row in (found & np.uint64(255)).astype(np.uint8)], pa.binary())
    return [digests, sketches, pa.ListArray.from_arrays(ends, pa.array(band_hashes(found, BANDS)[sizes > 0].ravel(), pa.int64()))]


def _compare_pairs(pairs: DataFrame, values: DataFrame, accept: Callable[[list, list], np.ndarray]) -> DataFrame:
    """The (src, dst) pairs whose values in ``values`` (node, value) are accepted."""
    one, two = (values.toDF(node, value).hint("merge") for node, value in (("src", "one"), ("dst", "two")))
    both = pairs.join(one, "src").join(two, "dst").select("src", "dst", "one", "two")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # values of a batch may be long texts, so they are cut to parts of bounded size
        for batch in slices(batches, "one"):
            kept = accept(batch.column("one").to_pylist(), batch.column("two").to_pylist())
            yield batch.select(["src", "dst"]).filter(pa.array(kept, pa.bool_()))

    return both.mapInArrow(compare, "src bigint, dst bigint")


def _sketches_agree(one: list[bytes], two: list[bytes]) -> np.ndarray:
    a, b = (np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1) for x in (one, two))
    return (a == b).mean(axis=1) >= LEAST_SKETCH


def similar_pairs(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The (src, dst) pairs whose texts have a Jaccard similarity of ``least`` or more."""

    def similar(one: list[str], two: list[str]) -> list[bool]:
        kept = []
        for texts in zip(one, two):
            a, b = (np.unique(shingles([text.encode()])[0]) for text in texts)
            common = len(np.intersect1d(a, b, assume_unique=True))
            kept.append(common >= least * (len(a) + len(b) - common))
        return kept

    return _compare_pairs(_compare_pairs(pairs, sketches, _sketches_agree), texts, similar)


def block_links(texts: list[bytes], nodes: np.ndarray, groups: np.ndarray, least: float) -> list[tuple[int, int]]:
    """For each text outside the largest group: a link to every other group that has a similar text."""
    hashes, owner = shingles(texts)
    # each shingle of a text once, ordered by shingle, so equal ones of all texts stand together
    order = np.lexsort((owner, hashes))
    hashes, owner = hashes[order], owner[order]
    once = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])
    hashes, owner = hashes[once], owner[once]
    first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    ends = np.append(first[1:], len(hashes))
    number = np.repeat(np.arange(len(first)), ends - first)
    sizes = np.bincount(owner, minlength=len(texts))
    by_text = np.split(number[np.argsort(owner, kind="stable")], np.cumsum(sizes)[:-1])
    names, held = np.unique(groups, return_counts=True)
    links = []
    for at in np.flatnonzero(groups != names[np.argmax(held)]):
        own = by_text[at]
        common = np.bincount(np.concatenate([owner[first[x] : ends[x]] for x in own]), minlength=len(texts))
        near = np.flatnonzero((common >= least * (sizes + sizes[at] - common)) & (groups != groups[at]))
        for other in near[np.unique(groups[near], return_index=True)[1]]:
            links.append((int(nodes[at]), int(nodes[other])))
    return links


def _large_bucket_links(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between the groups in buckets (bucket, node, component, members) of any size.

    The members are dealt to blocks by hash, and every two blocks of a bucket meet in one task.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    met = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("met")
    dealt = members.select("bucket", "node", "component", own.alias("own"), met)
    dealt = dealt.select("bucket", "node", "component", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"))

    def link(table: pa.Table) -> pa.Table:
        found = block_links(
            text_bytes(table.column("text")), table.column("node").to_numpy(), table.column("component").to_numpy(), least
        )
        return pa.table({name: pa.array([pair[i] for pair in found], pa.int64()) for i, name in enumerate(("src", "dst"))})

    return dealt.join(texts.hint("merge"), "node").groupBy("bucket", "low", "high").applyInArrow(link, "src bigint, dst bigint")


def _group_nodes(buckets: DataFrame, sketches: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """(node, component) of the nodes that have a link, from buckets (bucket, node, members)."""
    # the member that meets most others; equals are told apart by their hash
    met = buckets.groupBy("node").agg((F.sum("members") * (1 << 20) + F.pmod(F.xxhash64("node"), F.lit(1 << 20))).alias("met"))
    hubs = buckets.join(met, "node").groupBy("bucket").agg(F.max_by("node", "met").alias("hub"))
    pairs = buckets.join(hubs, "bucket").where("node <> hub").select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    links = stage_parquet(similar_pairs(pairs.distinct(), sketches, texts, least), "similar-pairs")
    groups = stage_parquet(connected_components(links), "near-groups")

    members = buckets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spread = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = stage_parquet(members.join(spread.select("bucket"), "bucket"), "open-buckets")
    small = members.where(F.col("members") <= SMALL_BUCKET)
    other = small.select("bucket", F.col("node").alias("dst"), F.col("component").alias("other"))
    pairs = small.withColumnRenamed("node", "src").join(other, "bucket").where("src < dst and component <> other")
    more = similar_pairs(pairs.select("src", "dst").distinct(), sketches, texts, least)
    more = more.union(_large_bucket_links(members.where(F.col("members") > SMALL_BUCKET), texts, least))
    more = stage_parquet(more, "similar-pairs")
    return groups if more.isEmpty() else stage_parquet(connected_components(links.union(more)), "near-groups")


def group_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY
) -> DataFrame:
    """``docs`` with ``class_id``, ``class_size`` and ``is_first``.

    Documents linked by a chain of copies and of pairs with a similarity of ``least`` (0.8 or
    more, see ``BANDS``) share a class.  Its id is the key of its first row, where ``is_first``
    is true for exactly one row of the class.  Columns of ``docs`` with these three names are replaced.
    """
    if least < SIMILARITY:
        raise ValueError(f"the bands find pairs from a similarity of {SIMILARITY} on")
    columns = [c for c in docs.columns if c.lower() not in ("class_id", "class_size", "is_first")]
    # other columns travel in a struct, where no name of theirs can clash
    others = F.struct(F.col(f"`{key}`").alias("key"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns) if c not in (key, text)])
    rows = docs.select(others.alias("_others"), F.col(f"`{text}`").alias("_text"))
    added = StructType([StructField("_digest", BinaryType()), StructField("_sketch", BinaryType()), StructField("_bands", ArrayType(LongType()))])
    signed = with_text_columns(rows, "_text", added, _sign)
    # the number is fixed once the table is written
    signed = stage_parquet(signed.withColumn("_row", F.monotonically_increasing_id()), "signed-documents")

    copies = signed.groupBy("_digest").agg(F.min("_row").alias("node"))
    firsts = signed.select(F.col("_row").alias("node"), "_bands").join(copies.select("node"), "node")
    placed = stage_parquet(
        firsts.select("node", F.posexplode("_bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("bucket")),
        "bucket-members",
    )
    full = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    buckets = stage_parquet(placed.join(full, "bucket"), "full-buckets")
    discard(placed)
    wanted = buckets.select("node").distinct()
    texts = signed.select(F.col("_row").alias("node"), F.coalesce(F.col("_text").cast("string"), F.lit("")).alias("text"))
    # ids grow with the documents, so joins that carry texts are never left to a broadcast
    texts = stage_parquet(texts.join(wanted.hint("merge"), "node", "left_semi"), "candidate-texts")
    sketches = stage_parquet(signed.select(F.col("_row").alias("node"), "_sketch").join(wanted, "node", "left_semi"), "sketches")
    groups = _group_nodes(buckets, sketches, texts, least)
    discard(sketches)
    discard(texts)
    discard(buckets)

    classes = copies.join(groups, "node", "left").select("_digest", F.coalesce("component", "node").alias("_class"))
    members = stage_parquet(signed.select("_row", "_digest", F.col("_others.key").alias("_key")).join(classes, "_digest"), "class-members")
    sizes = members.groupBy("_class").agg(F.count(F.lit(1)).alias("class_size"))
    names = members.where("_row = _class").select("_class", F.col("_key").alias("class_id"))
    found = members.join(sizes.join(names, "_class"), "_class").select(
        "_row", "class_id", "class_size", (F.col("_row") == F.col("_class")).alias("is_first")
    )
    source = {key: "_others.key", text: "_text"}
    return signed.drop("_digest", "_sketch", "_bands").join(found, "_row").select(
        *[F.col(source.get(c, f"_others.c{i}")).alias(c) for i, c in enumerate(columns)], "class_id", "class_size", "is_first"
    )


def keep_first_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = SIMILARITY) -> DataFrame:
    """One document of each class of near duplicates, with the columns of ``docs``."""
    others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in (key, text)}
    rows = docs.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"),
        F.struct(F.lit(0), *[F.col(f"`{c}`").alias(name) for c, name in others.items()]).alias("others"),
    )
    first = group_near_duplicates(rows, "key", "text", least).where("is_first")
    source = {key: "key", text: "text"}
    return first.select(*[F.col(source[c] if c in source else f"others.{others[c]}").alias(c) for c in docs.columns])
