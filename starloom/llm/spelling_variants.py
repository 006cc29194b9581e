"""Grouping rare spellings of words under the frequent word that each is one letter away from.

Words that differ by one edit share most of their short pieces, so an index of pieces (grams)
finds them without comparing all words.  Grams of one fixed length are either too common to tell
words apart or too easily broken by an edit.  Here their length varies: a gram is made longer
only while it is frequent among the words, and the dictionary that says so keeps frequent grams
alone, at most ``MOST_GRAMS`` of each length.  At every place of a word starts one gram, chosen
by its own letters only.

An edit spoils no more grams than cover one letter.  This bound is known for every word, and so
two near words must share one of their rarest grams, at the same place or moved by one letter:
each word is looked up under as many grams as its bound asks for, plus one.  Pairs found in this
way are then compared exactly, so all near words are found and no others.

Letters are ``LETTERS``, with A-Z in lower case.  Null and empty texts have no words, repeated
rows count each time, ties between spellings go to the first in code-point order, and no rows
give no rows.  Only the words leave the input, so its other columns may have any name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.workspace import discard, stage_parquet

LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Lengths of grams.  Words must be longer than the longest gram, or an edit may spoil them all.
SHORTEST, LONGEST = 3, 5
#: Grams of each length in the dictionary, and how often a gram must occur to get into it.
MOST_GRAMS, LEAST_FREQUENT = 100_000, 20


def text_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row for each word of each text: the columns of ``docs`` but the text, and ``word``."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "word")]
    found = docs.select(*kept, F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(LETTERS), F.lit(0))).alias("word"))
    # words without signs beyond ASCII, nearly all, take the fast way to lower case
    plain = F.octet_length("word") == F.char_length("word")
    return found.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", _UPPER, _UPPER.lower())))


def _marked(word: str) -> str:
    return f"<{word}>"


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams of the column ``word`` that are worth making longer, with their frequencies."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for word in map(_marked, batch.column(0).to_pylist()):
                for size in range(SHORTEST, LONGEST + 1):
                    found.update(word[at : at + size] for at in range(len(word) - size + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["gram", "n"]
            )

    grams = words.select("word").mapInArrow(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    places = words.agg(F.sum(F.char_length("word"))).first()[0] or 0
    # every place of a word starts one gram of a length, so no more than MOST_GRAMS can pass
    least = max(LEAST_FREQUENT, places // MOST_GRAMS)
    return {row["gram"]: row["n"] for row in grams.where(F.col("n") > least).collect()}


def decompose(word: str, frequent: Mapping[str, int]) -> list[tuple[int, str]]:
    """The gram that starts at each place: the shortest that is not frequent, or the longest."""
    word, grams = _marked(word), []
    for at in range(len(word) - SHORTEST + 1):
        end = at + SHORTEST
        while end - at < LONGEST and end < len(word) and word[at:end] in frequent:
            end += 1
        grams.append((at, word[at:end]))
    return grams


def most_affected(grams: list[tuple[int, str]]) -> int:
    """The largest number of a word's grams that a single edit can change."""
    return max(
        sum(start + len(gram) > at for start, gram in grams[max(0, at - LONGEST + 1) : at + 1]) for at in range(len(grams))
    )


def telling_grams(word: str, frequent: Mapping[str, int]) -> list[tuple[int, str]]:
    """The rarest grams of a word, one more than an edit can change."""
    grams = decompose(word, frequent)
    ranked = sorted(grams, key=lambda gram: (frequent.get(gram[1], 0), gram[1], gram[0]))
    return ranked[: most_affected(grams) + 1]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (one, n_one, two, n_two) of distinct words (word, n) that are one edit apart.

    An edit inserts, deletes or replaces one code point.  Every pair comes once.
    """
    frequent = frequent_grams(words)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(*row, *gram) for row in zip(*(c.to_pylist() for c in batch.columns)) for gram in telling_grams(row[0], frequent)]
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.string(), pa.int64(), pa.int32(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "n", "place", "gram"])

    postings = words.select("word", "n").mapInArrow(look_up, "word string, n bigint, place int, gram string")
    size = F.char_length("word")
    # behind an inserted letter, the grams of the longer word stand one place later
    moves = F.array(*[F.struct((F.col("place") - a).alias("at"), (size - b).alias("size")) for a, b in ((0, 0), (0, 1), (1, 1))])
    one = postings.select(F.col("word").alias("one"), F.col("n").alias("n_one"), F.xxhash64("gram", "place", size).alias("key"))
    two = postings.select("word", "n", "gram", F.explode(moves).alias("m")).select(
        F.col("word").alias("two"), F.col("n").alias("n_two"), F.xxhash64("gram", "m.at", "m.size").alias("key")
    )
    shorter = F.char_length("one") < F.char_length("two")
    found = one.hint("merge").join(two, "key").where((shorter | (F.col("one") < F.col("two"))) & (F.levenshtein("one", "two", 1) == 1))
    return found.select("one", "n_one", "two", "n_two").distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form (word, form): the last word on the way over the forms."""
    roots = stage_parquet(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage_parquet(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        discard(roots)
        roots = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return roots


def group_spellings(words: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """One row for each distinct word with its frequent form, from one row for each occurrence.

    Counted are values of the column ``word`` with ``least_letters`` code points and
    ``least_count`` occurrences or more.  Columns: ``word``; ``form``, the most frequent near word
    if it occurs at least ``times`` as often, else null; ``root``, reached from form to form, or
    the word itself; ``n``, its occurrences; ``n_near``, its near words; ``form_n``.
    """
    if least_letters <= LONGEST or times < 2:
        raise ValueError(f"words need more than {LONGEST} letters, and forms at least twice the occurrences")
    counted = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = stage_parquet(counted.where(F.col("n") >= least_count), "counted-words")
    pairs = near_words(counted)
    both = F.array(F.struct(F.col("one").alias("word"), F.col("two").alias("near"), F.col("n_two").alias("n")),
                   F.struct(F.col("two").alias("word"), F.col("one").alias("near"), F.col("n_one").alias("n")))
    near = pairs.select(F.explode(both).alias("p")).select("p.*").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    known = counted.join(near, "word", "left").withColumn("form_n", -F.col("best.rank"))
    frequent = F.col("form_n") >= times * F.col("n")
    known = stage_parquet(known.select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, F.col("form_n")).alias("form_n"),
    ), "word-forms")
    discard(counted)
    roots = follow_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
