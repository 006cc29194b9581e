"""Document quality: a factorisation machine over hashed words, structure and metadata.

Each document becomes a sparse vector: its words hashed into buckets and scaled to unit
length, statistics of its structure (symbols, capitals, repeated words and lines, word length,
size) cut into bands, and bands of numeric or hashed values of metadata columns.  The machine
gives each entry a weight and a short vector, and adds the dot product of the vectors for every
pair of entries present.  The sum over all pairs equals half of (square of the sum minus sum
of the squares), so a document is scored in time linear in its distinct words.

Null texts count as empty, and an empty text gets the score of its structure.  Null metadata
adds nothing.  Repeated rows get equal scores, no rows give no rows, and columns of the input
other than the text and the metadata never influence a score.  They stay, whatever their names;
only one with the name of the score is replaced.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from starloom.llm.arrow_text import WORDS, crc_array, segment_sums, slices, text_bytes, with_text_columns
from starloom.llm.tables import bounded_share, free_name

#: Most labelled documents that a model is fitted on; scoring always covers every document.
MAX_LABELLED = 4_000

WORD_BUCKETS = 1 << 16
OTHER_BUCKETS = 1 << 12
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SIGNS = bytes(i for i in range(33, 127) if not chr(i).isalnum() and chr(i) not in ".,")


def _structure(text: bytes, n_words: int, n_distinct: int, n_twins: int) -> list[int]:
    """Statistics of a text's structure, each cut into a few bands."""
    size, lines = max(len(text), 1), text.split(b"\n")
    share = lambda part, whole: int(12 * part / max(whole, 1))
    return [
        min(share(4 * (size - len(text.translate(None, _SIGNS))), size), 12),
        share(size - len(text.translate(None, _CAPITALS)), size),
        share(n_distinct, n_words),
        share(n_twins, n_words),
        share(len(set(lines)), len(lines)),
        min(size // max(n_words, 1), 20),
        n_words.bit_length(),
    ]


def _metadata_bucket(name: str, value: object) -> int:
    """A column's value as an entry: numbers by their order of magnitude, others by hash."""
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        value = int(min(abs(value), 1e300)).bit_length() if value == value else "nan"
    return crc32(f"{name}={value}".encode())


def sparse_rows(texts: pa.Array, batch: pa.RecordBatch, metadata: Mapping[str, str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries of each document in a batch: indices, values, and how many each document has.

    ``metadata`` has the batch's column for each metadata name.
    """
    texts = text_bytes(texts)
    meta = [batch.column(column).to_pylist() for column in metadata.values()]
    indices, values, lengths = [], [], np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        hashes = crc_array(text.translate(WORDS).split())
        buckets, counts = np.unique(hashes % WORD_BUCKETS, return_counts=True)
        weights = np.log1p(counts)
        bands = _structure(text, len(hashes), len(buckets), int((hashes[1:] == hashes[:-1]).sum()))
        other = [crc32(f"{i}:{band}".encode()) for i, band in enumerate(bands)]
        other += [_metadata_bucket(name, col[row]) for name, col in zip(metadata, meta) if col[row] is not None]
        indices += [buckets.astype(np.int64), WORD_BUCKETS + np.array(other, np.int64) % OTHER_BUCKETS]
        values += [weights / max(np.sqrt((weights**2).sum()), 1e-9), np.full(len(other), 0.5)]
        lengths[row] = len(buckets) + len(other)
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0), lengths
    return np.concatenate(indices), np.concatenate(values), lengths


@dataclass(frozen=True)
class FactorisationMachine:
    """Bias, linear weights and pair vectors."""

    bias: float
    linear: np.ndarray
    vectors: np.ndarray

    def logits(self, indices: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Scores of all documents; pairs enter by (square of the sum - sum of squares) / 2."""
        entries = self.vectors[indices] * values[:, None]
        sums = segment_sums(entries, lengths)
        squares = segment_sums((entries**2).sum(axis=1), lengths)
        return self.bias + segment_sums(self.linear[indices] * values, lengths) + ((sums**2).sum(axis=1) - squares) / 2


def fit_machine(
    indices: np.ndarray, values: np.ndarray, lengths: np.ndarray, labels: np.ndarray,
    factors: int = 8, epochs: int = 10, rate: float = 0.1, decay: float = 1e-5, seed: int = 7,
) -> FactorisationMachine:
    """Logistic loss, minimised by AdaGrad over small groups of documents."""
    random = np.random.default_rng(seed)
    size = WORD_BUCKETS + OTHER_BUCKETS
    linear, vectors = np.zeros(size), random.normal(0, 0.05, (size, factors))
    seen_linear, seen_vectors, bias, seen_bias = np.full(size, 1e-2), np.full((size, factors), 1e-2), 0.0, 1e-2
    ends = np.cumsum(lengths)
    for _ in range(epochs):
        for group in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 48)):
            spans = [np.arange(ends[d] - lengths[d], ends[d]) for d in group]
            at, counts = np.concatenate(spans), lengths[group]
            i, x = indices[at], values[at]
            entries = vectors[i] * x[:, None]
            sums = segment_sums(entries, counts)
            machine = FactorisationMachine(bias, linear, vectors)
            error = 1 / (1 + np.exp(-np.clip(machine.logits(i, x, counts), -30, 30))) - labels[group]
            each = np.repeat(error, counts) * x
            used, back = np.unique(i, return_inverse=True)
            g_linear = np.bincount(back, each, len(used)) + decay * linear[used]
            pull = each[:, None] * (np.repeat(sums, counts, axis=0) - entries)
            g_vectors = np.stack([np.bincount(back, pull[:, f], len(used)) for f in range(factors)], axis=1)
            g_vectors += decay * vectors[used]
            seen_linear[used] += g_linear**2
            seen_vectors[used] += g_vectors**2
            linear[used] -= rate * g_linear / np.sqrt(seen_linear[used])
            vectors[used] -= rate * g_vectors / np.sqrt(seen_vectors[used])
            seen_bias += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(seen_bias)
    return FactorisationMachine(bias, linear.astype(np.float32), vectors.astype(np.float32))


def _with_metadata(docs: DataFrame, metadata: Sequence[str]) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with a copy of each metadata column, and the names of the copies."""
    copies = {name: free_name(docs, f"meta_{i}") for i, name in enumerate(metadata)}
    return docs.select("*", *[F.col(f"`{name}`").alias(copy) for name, copy in copies.items()]), copies


@dataclass(frozen=True)
class QualityModel:
    """A fitted machine and the metadata columns it reads."""

    machine: FactorisationMachine
    metadata: tuple[str, ...] = ()

    def score(self, docs: DataFrame, text: str = "text", name: str = "score", keep_text: bool = True) -> DataFrame:
        """``docs`` with a column ``name``, the probability that a document is good."""
        machine = self.machine
        docs, metadata = _with_metadata(docs, self.metadata)

        def compute(texts: pa.Array, batch: pa.RecordBatch) -> list[pa.Array]:
            logits = machine.logits(*sparse_rows(texts, batch, metadata))
            return [pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())]

        rows = with_text_columns(docs, text, StructType([StructField(name, DoubleType())]), compute, keep_text)
        return rows.drop(*metadata.values())


def fit_quality(
    labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id",
    metadata: Sequence[str] = (), max_labelled: int = MAX_LABELLED,
) -> QualityModel:
    """Fit on labelled documents (``label`` 1: good, 0: bad; other labels are left out).

    About ``max_labelled`` of them are used, chosen by a hash of ``key``.  Without any labelled
    document every score is 0.5.
    """
    rows = bounded_share(labelled.where(F.col(label).isin(0, 1)), key, max_labelled)
    rows, columns = _with_metadata(
        rows.select(F.col(key), F.col(label), F.col(text).alias("text"), *[c for c in metadata if c not in (key, label, text)]),
        metadata,
    )
    names = tuple(metadata)

    def entries(batches):
        for part in slices(batches, "text"):
            indices, values, lengths = sparse_rows(part.column("text"), part, columns)
            ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(key).cast(pa.string()), part.column(label).cast(pa.float64()),
                    pa.ListArray.from_arrays(ends, pa.array(indices, pa.int64())),
                    pa.ListArray.from_arrays(ends, pa.array(values, pa.float64())),
                ],
                names=["key", "label", "indices", "entries"],
            )

    found = rows.mapInArrow(entries, "key string, label double, indices array<bigint>, entries array<double>").toArrow()
    found = found.sort_by([("key", "ascending"), ("label", "ascending")])
    if not len(found):
        size = WORD_BUCKETS + OTHER_BUCKETS
        return QualityModel(FactorisationMachine(0.0, np.zeros(size, np.float32), np.zeros((size, 1), np.float32)), names)
    lists = found.column("indices").combine_chunks()
    machine = fit_machine(
        lists.flatten().to_numpy(), found.column("entries").combine_chunks().flatten().to_numpy(),
        lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), found.column("label").to_numpy(),
    )
    return QualityModel(machine, names)
