"""Drawing the documents that look most like a target corpus, by importance resampling.

Words and word pairs are hashed into a fixed number of buckets.  Counting the buckets over the
whole corpus and over the whole target says how much more often the target uses each of them,
and this gain of all buckets fits into one short array.  A document's weight is its mean gain.
Random noise that a hash of the key fixes is added to it, so that taking the highest scores
draws documents without replacement, in proportion to their importance.

The draw needs no sort of the corpus.  Random rows serve as pivots, all rows are counted as
below, equal to or above each of them, and the search goes on between the two pivots that
enclose the last row to be drawn.  Only drawn rows are then sorted and ranked.

Words are runs of letters, digits and signs beyond ASCII, with A-Z in lower case.  A null text
counts as empty; texts without a word weigh 0, and texts with few words are never drawn.  Equal
scores go to the smaller key, null keys first, and repeated rows are drawn one by one.  No rows
give no rows, and an empty target prefers what is rare in the corpus.  Columns of ``docs``
named like an added one are replaced; all others may have any name.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.llm.arrow_text import WORDS, segment_sums, slices, text_bytes, with_text_columns
from starloom.operators.keys import with_dense_key
from starloom.sources.workspace import stage_parquet

BUCKETS = 10_000
#: Consecutive words of the longest feature.
LONGEST_RUN = 2
LEAST_WORDS = 20
#: Rows that every round of the search compares all others with.
PIVOTS = 24

ADDED = ("n_words", "n_features", "weight", "score", "rank")


def features(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all features, and the numbers of features and of words of each text."""
    found, sizes, words = [], [], []
    for text in texts:
        split = text.translate(WORDS).split()
        run = list(map(crc32, split))
        size = 0
        for more in range(1, LONGEST_RUN + 1):
            found.append(np.array(run, np.uint32))
            size += len(run)
            # the checksum of a longer run goes on from that of the shorter one
            run = list(map(crc32, split[more:], map(crc32, repeat(b" "), run)))
        sizes.append(size)
        words.append(len(split))
    buckets = np.concatenate(found) % np.uint32(BUCKETS) if found else np.zeros(0, np.uint32)
    return buckets, np.array(sizes, np.int64), np.array(words, np.int64)


def bucket_counts(docs: DataFrame, text: str = "text") -> list[int]:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in slices(batches, "text"):
            total += np.bincount(features(text_bytes(part.column(0)))[0], minlength=BUCKETS)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array(total[full])], names=["bucket", "n"])

    counted = docs.select(F.col(f"`{text}`").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    counts = [0] * BUCKETS
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """A thousand times the logarithm of how much more often the target uses each bucket."""
    all_corpus, all_target = (float(sum(counts) + BUCKETS) for counts in (corpus, target))
    return np.array([
        floor(1000 * log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus, target)
    ], np.int64)


def noise(key: str, seed: int) -> Column:
    """A thousand times a draw from the Gumbel distribution that the key and ``seed`` fix."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32))).cast("bigint")


def kth_smallest(rows: DataFrame, order: list[str], k: int) -> Column:
    """The ``k``-th value (from 1) of the columns ``order`` together, which no two rows share."""
    place = F.struct(*order)
    types = rows.select(*order).schema

    def literal(row) -> Column:
        return F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in types])

    left, turn = rows.select(*order), 0
    while True:
        turn += 1
        pivots = left.orderBy(F.xxhash64(*order, F.lit(turn)), *order).limit(PIVOTS).collect()
        counts = left.agg(*[
            F.count_if(test).alias(f"{name}{at}") for at, pivot in enumerate(pivots)
            for name, test in (("below", place < literal(pivot)), ("equal", place == literal(pivot)))
        ]).first()
        under, over = None, None
        for at, pivot in enumerate(pivots):
            below, equal = counts[f"below{at}"], counts[f"equal{at}"]
            if below < k <= below + equal:
                return literal(pivot)
            if below + equal < k:
                under = max(under or (0, 0), (below + equal, at))
            else:
                over = min(over or (below, at), (below, at))
        if under:
            left, k = left.where(place > literal(pivots[under[1]])), k - under[0]
        if over:
            left = left.where(place < literal(pivots[over[1]]))


def sample_towards(
    docs: DataFrame,
    target: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    percent: int = 25,
    seed: int = 7,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``, all bigint.

    ``percent`` of the documents with ``LEAST_WORDS`` words or more are drawn and ranked 1, 2,
    3, ... from the highest score on; the rank of all others is null.  ``target`` holds the texts
    to come near to, in a column named like that of ``docs``.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))

    def weigh(texts: pa.Array, batch: pa.RecordBatch) -> list[pa.Array]:
        buckets, sizes, words = features(text_bytes(texts))
        # sums of whole numbers far below 2**53 are exact
        sums = segment_sums(gains[buckets], sizes).astype(np.int64)
        return [pa.array(x, pa.int64()) for x in (words, sizes, sums // np.maximum(sizes, 1))]

    kept = [c for c in docs.columns if c.lower() not in ADDED and (keep_text or c != text)]
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("doc"), F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text")
    )
    added = StructType([StructField(name, LongType()) for name in ADDED[:3]])
    weighed = with_text_columns(packed, "text", added, weigh, keep_text=False)
    scored = weighed.withColumn("score", F.col("weight") + noise("key", seed)).withColumn("last", -F.col("score"))
    # the row number is fixed once the table is written
    scored = stage_parquet(scored.withColumn("row", F.monotonically_increasing_id()), "scored-documents")

    able, order = F.col("n_words") >= LEAST_WORDS, ["last", "key", "row"]
    drawn = scored.where(able).count() * percent // 100
    shown = [F.col(f"doc.`{c}`").alias(c) for c in kept] + [F.col(name) for name in ADDED]
    unranked = F.lit(None).cast("bigint")
    if not drawn:
        return scored.withColumn("rank", unranked).select(*shown)
    wins = able & (F.struct(*order) <= kth_smallest(scored.where(able), order, drawn))
    ranked = with_dense_key(scored.where(wins), order, "rank")
    return ranked.select(*shown).union(scored.where(~wins).withColumn("rank", unranked).select(*shown))
