"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams by rank.  A document's own list is
compared with each profile by out-of-place distance: the sum of how far each of its n-grams
stands from its place in the profile, where an n-gram missing there costs the full length of
the profile.  The nearest profile names the language.

N-grams are taken from lower-cased letters with one space around each word; digits and signs
count as gaps.  Equally frequent n-grams are ranked by their code points, and equally near
languages by name.  Null texts and texts without a letter get ``und`` and score 0.  Repeated
rows get equal results, no rows give no rows, and columns other than the text play no part.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from starloom.llm.arrow_text import slices, with_text_columns
from starloom.llm.tables import bounded_share

UNDETERMINED = "und"
#: Most labelled documents that the profiles are counted from.
MAX_LABELLED = 12_000
#: Length of a language's profile and of a document's list.
PROFILE = 400
#: Longest n-gram: three code points of 21 bits fill one integer.
LONGEST = 3


#: For every code point whether it is a letter.
IS_LETTER = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngrams(text: str | None) -> np.ndarray:
    """All n-grams of 1 to ``LONGEST`` letters, packed into integers; none without a letter."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "replace"), np.uint32)
    letter = IS_LETTER[codes]
    if not letter.any():
        return np.zeros(0, np.int64)
    # each run of other signs becomes one space
    kept = letter | np.concatenate([[True], letter[:-1]])
    codes = np.where(letter, codes, 32)[kept].astype(np.int64)
    space, found, packed = codes == 32, [codes[codes != 32]], codes
    for n in range(2, LONGEST + 1):
        packed = (packed[:-1] << 21) | codes[n - 1 :]
        inner = np.zeros(len(packed), bool)
        for i in range(1, n - 1):  # no n-gram reaches over a gap
            inner |= space[i : len(packed) + i]
        found.append(packed[~inner])
    return np.concatenate(found)


def ranked(counts: np.ndarray, grams: np.ndarray, most: int = PROFILE) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by the n-gram."""
    return grams[np.lexsort((grams, -counts))[:most]]


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages by name, and for every known n-gram its place in each profile."""

    languages: tuple[str, ...]
    grams: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, profiles: dict[str, np.ndarray]) -> LanguageProfiles:
        languages = tuple(sorted(profiles))
        grams = np.unique(np.concatenate([profiles[x] for x in languages])) if languages else np.zeros(0, np.int64)
        places = np.full((len(grams), len(languages)), -1, np.int64)
        for column, name in enumerate(languages):
            places[np.searchsorted(grams, profiles[name]), column] = np.arange(len(profiles[name]))
        return cls(languages, grams, places)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 - its distance as a share of the largest possible."""
        found = ngrams(text)
        if not len(found) or not self.languages:
            return UNDETERMINED, 0.0
        grams, counts = np.unique(found, return_counts=True)
        own = ranked(counts, grams)
        at = np.searchsorted(self.grams, own).clip(max=len(self.grams) - 1)
        places = np.where((self.grams[at] == own)[:, None], self.places[at], -1)
        distance = np.where(places < 0, PROFILE, np.abs(places - np.arange(len(own))[:, None])).sum(axis=0)
        best = int(np.argmin(distance))
        return self.languages[best], 1.0 - float(distance[best]) / (PROFILE * len(own))

    def identify(self, docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
        """``docs`` with ``lang_pred`` and ``score`` (0 to 1, higher: nearer)."""

        def compute(texts: pa.Array, batch: pa.RecordBatch) -> list[pa.Array]:
            found = [self.predict(value) for value in texts.to_pylist()]
            return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

        added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])
        return with_text_columns(docs, text, added, compute, keep_text)


def fit_profiles(
    labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
    max_labelled: int = MAX_LABELLED,
) -> LanguageProfiles:
    """Profiles of every language with labelled text; rows without a language are left out.

    At most about ``max_labelled`` documents are counted, chosen by a hash of ``key``: an equal
    number for each language, so that rare ones are learned as well as common ones.
    """
    rows = labelled.where(F.col(language).isNotNull()).select(
        F.col(key).alias("key"), F.col(language).alias("language"), F.col(text).alias("text")
    )
    sizes = {row["language"]: row["count"] for row in rows.groupBy("language").count().collect()}
    each = max(1, max_labelled // max(len(sizes), 1))
    parts = [bounded_share(rows.where(F.col("language") == name), "key", each) for name in sorted(sizes)]
    if not parts:
        return LanguageProfiles.of({})
    sample = parts[0]
    for part in parts[1:]:
        sample = sample.unionByName(part)

    def count(batches):
        for part in slices(batches, "text"):
            names = np.array(part.column("language").to_pylist(), object)
            texts = part.column("text").to_pylist()
            for name in sorted(set(names)):
                found = [ngrams(texts[row]) for row in np.flatnonzero(names == name)]
                grams, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(counts, pa.int64())],
                    names=["language", "gram", "n"],
                )

    counted = sample.mapInArrow(count, "language string, gram bigint, n bigint").groupBy("language", "gram").agg(F.sum("n").alias("n"))
    # the sample is bounded, so a language's n-grams fit one task
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= PROFILE).toPandas().sort_values(["language", "place"])
    return LanguageProfiles.of({name: rows["gram"].to_numpy(np.int64) for name, rows in top.groupby("language")})
