"""Toxicity by multiple-instance learning: document labels teach a scorer of sentences.

A sentence's score is a logistic function of its hashed words and word beginnings.  A document
is toxic if any of its sentences is, so its probability is the noisy-or of the sentence scores:
1 - product of (1 - score).  Training needs labels of whole documents only, and the fitted
scorer then tells which sentences caused a verdict.

Null texts count as empty; a text without words has no sentence and scores 0.  Sentences end
at full stops, exclamation and question marks and line ends; a text without any is one
sentence.  Repeated rows get equal scores, no rows give no rows, and columns other than the
text never influence a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from starloom.llm.arrow_text import SENTENCES, crc_array, segment_sums, slices, text_bytes, with_text_columns
from starloom.llm.tables import bounded_share
from starloom.sources.workspace import discard, stage_parquet

#: Most labelled documents that a scorer is fitted on; scoring always covers every document.
MAX_LABELLED = 6_000

#: Bytes of the word beginnings that enter beside the whole word, so inflected forms are known too.
BEGINNINGS = (4, 6)
#: An entry is learned if so many labelled documents hold it, and toxic ones this clearly more often.
LEAST_DOCUMENTS, LEAST_DEVIATIONS = 4, 3.0


def sentence_words(text: bytes) -> list[list[bytes]]:
    """The words of each sentence that has any."""
    return [words for part in text.translate(SENTENCES).split(b"\n") if (words := part.split())]


def sentence_entries(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed entries by word (one row a word), words a sentence, sentences a document."""
    found = [sentence_words(text) for text in texts]
    words = [word for sentences in found for sentence in sentences for word in sentence]
    entries = np.empty((len(words), 1 + len(BEGINNINGS)), np.int64)
    entries[:, 0] = crc_array(words)
    for column, length in enumerate(BEGINNINGS, 1):
        entries[:, column] = np.fromiter((crc32(w[:length], length) for w in words), np.uint32, len(words))
    per_sentence = np.array([len(sentence) for sentences in found for sentence in sentences], np.int64)
    return entries, per_sentence, np.array([len(sentences) for sentences in found], np.int64)


def noisy_or(logits: np.ndarray, per_document: np.ndarray) -> np.ndarray:
    """1 - product of (1 - sentence score) of each document; 0 without sentences."""
    return -np.expm1(-segment_sums(np.logaddexp(0, logits), per_document))


@dataclass(frozen=True)
class ToxicityModel:
    """The known entries in ascending order, their weights, and the bias of a sentence."""

    known: np.ndarray
    weights: np.ndarray
    bias: float

    def logits(self, entries: np.ndarray, per_sentence: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.full(len(per_sentence), self.bias)
        at = np.searchsorted(self.known, entries).clip(max=len(self.known) - 1)
        return self.bias + segment_sums(np.where(self.known[at] == entries, self.weights[at], 0.0).sum(axis=1), per_sentence)

    def score(self, docs: DataFrame, text: str = "text", name: str = "score", keep_text: bool = True) -> DataFrame:
        """``docs`` with a column ``name``, the probability that a document is toxic."""

        def compute(texts: pa.Array, batch: pa.RecordBatch) -> list[pa.Array]:
            entries, per_sentence, per_document = sentence_entries(text_bytes(texts))
            return [pa.array(noisy_or(self.logits(entries, per_sentence), per_document), pa.float64())]

        return with_text_columns(docs, text, StructType([StructField(name, DoubleType())]), compute, keep_text)

    def locate(self, docs: DataFrame, text: str = "text", least: float = 0.3) -> DataFrame:
        """``docs`` with ``toxic_sentences``: the sentences that score at least ``least`` alone.

        Sentences are returned as scored: A-Z in lower case, other ASCII signs as spaces.
        """

        def compute(texts: pa.Array, batch: pa.RecordBatch) -> list[pa.Array]:
            out = []
            for value in text_bytes(texts):
                entries, per_sentence, _ = sentence_entries([value])
                scores = 1 / (1 + np.exp(-np.clip(self.logits(entries, per_sentence), -30, 30)))
                said = sentence_words(value)
                out.append([b" ".join(said[i]).decode() for i in np.flatnonzero(scores >= least)])
            return [pa.array(out, pa.list_(pa.string()))]

        added = StructType([StructField("toxic_sentences", ArrayType(StringType()))])
        return with_text_columns(docs, text, added, compute)


def telling_entries(labelled: DataFrame) -> np.ndarray:
    """Entries that toxic texts (text, label) hold clearly more often than their share of all texts."""

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for text, label in zip(text_bytes(part.column("text")), part.column("label").to_pylist()):
                entries = np.unique(sentence_entries([text])[0])
                yield pa.RecordBatch.from_arrays([pa.array(entries), pa.array(np.full(len(entries), label))], names=["entry", "label"])

    share = labelled.agg(F.avg("label")).first()[0] or 0.0
    expected = F.col("n") * share
    counted = labelled.mapInArrow(held, "entry bigint, label double").groupBy("entry").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("toxic")
    )
    clear = F.col("toxic") - expected >= LEAST_DEVIATIONS * F.sqrt(expected)
    return np.sort(counted.where((F.col("n") >= LEAST_DOCUMENTS) & clear).select("entry").toArrow()["entry"].to_numpy())


def fit_weights(
    known: np.ndarray, found: np.ndarray, counts: np.ndarray, per_document: np.ndarray, labels: np.ndarray,
    epochs: int = 20, rate: float = 0.3, decay: float = 1e-4, seed: int = 7,
) -> ToxicityModel:
    """Log-loss of the noisy-or, minimised by AdaGrad over small groups of documents.

    ``found`` are the known entries of all sentences as positions in ``known``, ``counts`` how
    many each sentence has, and ``per_document`` the sentences of each document.
    """
    random = np.random.default_rng(seed)
    weights, seen, bias, seen_bias = np.zeros(len(known)), np.full(len(known), 1e-2), -5.0, 1e-2
    sentence_ends = np.concatenate([[0], np.cumsum(per_document)])
    ends = np.concatenate([[0], np.cumsum(counts)])
    for _ in range(epochs):
        for group in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 48)):
            sentences = np.concatenate([np.arange(sentence_ends[d], sentence_ends[d + 1]) for d in group])
            held = counts[sentences]
            starts = np.repeat(ends[sentences] - np.cumsum(held) + held, held)
            used = found[starts + np.arange(held.sum())]
            logits = bias + segment_sums(weights[used], held)
            chance = noisy_or(logits, per_document[group])
            # toxic: the gradient is shared out by each sentence's part in the verdict
            pull = np.where(labels[group] == 1, -(1 - chance) / np.maximum(chance, 1e-9), 1.0)
            error = np.repeat(pull, per_document[group]) / (1 + np.exp(-np.clip(logits, -30, 30)))
            gradient = np.bincount(used, np.repeat(error, held), len(known)) + decay * weights
            seen += gradient**2
            weights -= rate * gradient / np.sqrt(seen)
            seen_bias += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(seen_bias)
    return ToxicityModel(known, weights, float(bias))


def fit_toxicity(
    labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Fit on labelled documents (``label`` 1: toxic, 0: not; other labels are left out).

    About ``max_labelled`` of them are used, chosen by a hash of ``key``, each text once.  Without any labelled
    document no sentence is suspicious.
    """
    rows = bounded_share(labelled.where(F.col(label).isin(0, 1)), key, max_labelled)
    rows = rows.select(F.col(key).cast("string").alias("key"), F.col(label).cast("double").alias("label"), F.col(text).alias("text"))
    rows = stage_parquet(rows.dropDuplicates(["text"]), "labelled-texts")
    known = telling_entries(rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            entries, per_sentence, per_document = sentence_entries(text_bytes(part.column("text")))
            at = np.searchsorted(known, entries).clip(max=max(len(known) - 1, 0))
            held = known[at] == entries if len(known) else np.zeros(entries.shape, bool)
            counts = segment_sums(held.sum(axis=1), per_sentence).astype(np.int32)
            sentences = np.concatenate([[0], np.cumsum(per_document)])
            ends = np.concatenate([[0], np.cumsum(counts)])[sentences]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("key"), part.column("label"),
                    pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(at[held], pa.int32())),
                    pa.ListArray.from_arrays(sentences.astype(np.int32), pa.array(counts)),
                ],
                names=["key", "label", "found", "counts"],
            )

    table = rows.mapInArrow(features, "key string, label double, found array<int>, counts array<int>").toArrow()
    discard(rows)
    if not len(table):
        return ToxicityModel(known, np.zeros(0), -5.0)
    table = table.sort_by([("key", "ascending"), ("label", "ascending")])
    found, counts = (table.column(name).combine_chunks() for name in ("found", "counts"))
    return fit_weights(
        known, found.flatten().to_numpy().astype(np.int64), counts.flatten().to_numpy().astype(np.int64),
        counts.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), table.column("label").to_numpy(),
    )
