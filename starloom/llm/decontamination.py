"""Benchmark decontamination with a distributed positional inverted index.

The index is cut by documents: each segment holds, for some consecutive documents, every word
with the ascending list of its positions.  It is written once and can answer any test set.
A phrase is looked up in each segment by taking the position lists of its words, shifting each
back by the word's place in the phrase, and intersecting them from the rarest word on; what is
left are the starts of exact matches.  Proximity matches ask that every word of the phrase
stands within some distance of its rarest word.  Nothing but the matches crosses the network.

Words are runs of digits, letters and signs beyond ASCII, with A-Z in lower case.  Null and
empty texts have no words and no matches.  An item shorter than a phrase is one phrase, an item
without words matches nothing, and an item given twice counts once.  Repeated documents get
equal results, and no documents or no items give results without matches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrow_text import WORDS, slices, text_bytes
from starloom.llm.tables import free_name
from starloom.sources.workspace import LARGE_ROWS, stage_parquet

#: Words of a phrase.
PHRASE = 13
#: Test items that are looked up in one pass over the index.
ITEMS_A_PASS = 20_000

_SEGMENT = (
    "keys array<string>, sizes array<int>, terms array<binary>, counts array<int>, positions array<int>"
)


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The index of ``docs`` as a stored table with one row for each segment."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            split = [value.translate(WORDS).split() for value in text_bytes(part.column("text"))]
            numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
            sizes = [len(words) for words in split]
            found = np.fromiter((numbers[word] for words in split for word in words), np.int32, sum(sizes))
            columns = [
                part.column("key").to_pylist(), sizes, list(numbers),
                np.bincount(found, minlength=len(numbers)), np.argsort(found, kind="stable"),
            ]
            kinds = [pa.string(), pa.int32(), pa.binary(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays([0, len(c)], pa.array(c).cast(kind)) for c, kind in zip(columns, kinds)],
                names=["keys", "sizes", "terms", "counts", "positions"],
            )

    rows = docs.select(F.col(f"`{key}`").cast("string").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    # the number is fixed once the table is written
    return stage_parquet(
        rows.mapInArrow(index, _SEGMENT).withColumn("segment", F.monotonically_increasing_id()), "positional-index",
        LARGE_ROWS,
    )


def phrases(items: list[tuple[str, bytes]], length: int) -> tuple[list[bytes], np.ndarray, list[str]]:
    """Words, phrases as rows of word numbers (-1 fills up short ones), and the item of each."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    rows, owners = [], []
    for item, text in items:
        words = [numbers[word] for word in text.translate(WORDS).split()]
        if words:
            words += [-1] * (length - len(words))
            found = {tuple(words[at : at + length]) for at in range(len(words) - length + 1)}
            rows += sorted(found)
            owners += [item] * len(found)
    return list(numbers), np.array(rows, np.int64).reshape(-1, length), owners


def match_phrase(lists: list[np.ndarray], near: int | None = None) -> np.ndarray:
    """Starts of a phrase from the position lists of its words, in the words' order.

    With ``near``: positions of its rarest word that have every other word within that distance.
    """
    order = sorted(range(len(lists)), key=lambda at: len(lists[at]))
    first = order[0]
    left = lists[first] if near is not None else lists[first] - first
    for at in order[1:]:
        if not len(left):
            break
        other = lists[at] if near is not None else lists[at] - at
        place = np.searchsorted(other, left)
        after = other[place.clip(max=len(other) - 1)]
        if near is None:
            left = left[after == left]
        else:
            before = other[(place - 1).clip(min=0)]
            left = left[np.minimum(np.abs(after - left), np.abs(left - before)) <= near]
    return left


def find_phrases(
    index: DataFrame, items: DataFrame, key: str = "item_id", text: str = "text",
    length: int = PHRASE, near: int | None = None,
) -> DataFrame:
    """Matches of all phrases of ``length`` consecutive words of the items.

    One row for each match: ``segment`` and ``place`` of the document, ``item``, ``kind`` (phrase,
    or proximity where ``near`` is given and no exact match starts there) and the document's
    words ``first`` to ``last``, counted from 0.
    """
    items = items.select(F.col(f"`{key}`").cast("string").alias("item"), F.col(f"`{text}`").cast("string").alias("text"))
    passes = max(1, -(-items.count() // ITEMS_A_PASS))
    schema = "segment bigint, place int, item string, kind string, first int, last int"
    found = None
    for turn in range(passes):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == turn).toArrow()
        asked = phrases(list(zip(block["item"].to_pylist(), text_bytes(block["text"]))), length)
        matches = index.mapInArrow(_search(asked, near), schema)
        found = matches if found is None else found.union(matches)
    return found


def _search(asked: tuple[list[bytes], np.ndarray, list[str]], near: int | None):
    words, wanted, owners = asked

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {word: number for number, word in enumerate(words)}
        for batch in batches:
            for row in range(len(batch)):
                out = []
                terms, counts, positions, sizes = (
                    batch.column(name)[row].values for name in ("terms", "counts", "positions", "sizes")
                )
                held = np.fromiter((numbers.get(term, -1) for term in terms.to_pylist()), np.int64, len(terms))
                counts, positions, sizes = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (counts, positions, sizes))
                ends, bounds = np.cumsum(counts), np.cumsum(sizes)
                lists = {int(held[t]): positions[ends[t] - counts[t] : ends[t]] for t in np.flatnonzero(held >= 0)}
                known = np.zeros(len(words) + 1, bool)  # the last one stands for the filling
                known[[*lists, -1]] = True
                for at in np.flatnonzero(known[wanted].all(axis=1)):
                    phrase = wanted[at][wanted[at] >= 0]
                    parts = [lists[int(word)] for word in phrase]
                    exact = match_phrase(parts)
                    starts = [(int(start), "phrase", len(phrase)) for start in exact]
                    if near is not None:
                        covered = np.concatenate([exact + shift for shift in range(len(phrase))])
                        starts += [(int(x), "proximity", 1) for x in np.setdiff1d(match_phrase(parts, near), covered)]
                    for start, kind, size in starts:
                        place = int(np.searchsorted(bounds, start, side="right"))
                        if start + size <= bounds[place]:  # else it runs over into the next document
                            first = start - int(bounds[place] - sizes[place])
                            out.append((batch.column("segment")[row].as_py(), place, owners[at], kind, first, first + size - 1))
                columns = list(zip(*out)) if out else [[]] * 6
                kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.int32(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(columns, kinds)],
                    names=["segment", "place", "item", "kind", "first", "last"],
                )

    return search


def covered_words(spans: Column) -> Column:
    """How many words lie in any of the (first, last) spans."""
    start = F.struct(F.lit(-1).alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(
        F.array_sort(spans), start,
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["last"]).alias("end"),
            (seen["n"] + F.greatest(span["last"] - F.greatest(seen["end"], span["first"] - 1), F.lit(0))).alias("n"),
        ),
        lambda seen: seen["n"],
    )


def contamination(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", length: int = PHRASE
) -> DataFrame:
    """For each document: its key, ``n_words``, ``n_hit`` and the ``items`` found in it.

    ``n_hit`` counts the words inside any exact match of ``length`` words.
    """
    index = build_index(docs, key, text)
    found = find_phrases(index.select("segment", "sizes", "terms", "counts", "positions"), items, length=length)
    hits = found.groupBy("segment", "place").agg(
        covered_words(F.collect_set(F.struct("first", "last"))).alias("n_hit"),
        F.array_sort(F.collect_set("item")).alias("items"),
    )
    rows = index.select("segment", F.posexplode(F.arrays_zip("keys", "sizes")).alias("place", "doc"))
    return rows.join(hits, ["segment", "place"], "left").select(
        F.col("doc.keys").cast(docs.schema[key].dataType).alias(key),
        F.col("doc.sizes").cast("bigint").alias("n_words"),
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(words_a_hit: int = 20) -> Column:
    """Whether matches cover at least one word in every ``words_a_hit`` of a document."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * words_a_hit >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without those that ``is_contaminated`` tells; keys may be null or repeated."""
    number = free_name(docs, "_number")
    # the number is fixed once the table is written
    rows = stage_parquet(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    found = contamination(rows, items, number, text).where(is_contaminated()).select(number)
    return rows.join(found, number, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
