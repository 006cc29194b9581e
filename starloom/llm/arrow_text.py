"""Helpers for tasks that work through texts in Arrow batches.

Words and sentences are cut with byte tables: lower-casing A-Z and turning every other ASCII
sign into a space leaves UTF-8 letters beyond ASCII whole, and runs at memory speed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text handled at once inside a task; a single longer text is still handled whole.  The arrays
#: made from it take up to fifty times as much memory.
SLICE_BYTES = 2 << 20

_WORD_SIGNS = b"0123456789abcdefghijklmnopqrstuvwxyz"


def _table(keep: bytes, line_ends: bytes = b"") -> bytes:
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for sign in _WORD_SIGNS + keep:
        table[sign] = sign
    for upper in range(ord("A"), ord("Z") + 1):
        table[upper] = upper + 32
    for sign in line_ends:
        table[sign] = ord("\n")
    return bytes(table)


#: Lower-cases A-Z; ASCII signs other than letters and digits become spaces.
WORDS = _table(b"")
#: The same, with the ends of sentences and lines as line feeds.
SENTENCES = _table(b"", b".!?\n")


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of a column as UTF-8; nulls are empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part holds at most ``SLICE_BYTES`` of text, or one row."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(text).cast(pa.large_binary())).fill_null(0).to_pylist()
        start, held = 0, 0
        for row, size in enumerate(sizes):
            if held + size > SLICE_BYTES and row > start:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if len(sizes) > start:
            yield batch.slice(start)


def crc_array(words: Sequence[bytes]) -> np.ndarray:
    """CRC-32 of each word."""
    return np.fromiter(map(crc32, words), np.uint32, len(words))


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; empty runs sum to 0."""
    out = np.zeros((len(lengths), *values.shape[1:]), np.float64)
    full = lengths > 0
    if full.any():
        starts = np.cumsum(lengths) - lengths
        out[full] = np.add.reduceat(values, starts[full], axis=0, dtype=np.float64)
    return out


def with_text_columns(
    docs: DataFrame,
    text: str,
    added: StructType,
    compute: Callable[[pa.Array, pa.RecordBatch], list[pa.Array]],
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with the columns of ``added``, computed from the texts of a batch and its rows.

    Columns of the same names are replaced.  ``keep_text=False`` drops the text itself, which
    then need not travel back from the Python workers.
    """
    names = {field.name.lower() for field in added}
    kept = [c for c in docs.columns if c.lower() not in names]
    source = text
    if text not in kept or not keep_text:
        kept = [c for c in kept if c != text]
        while source in kept or source == text:
            source = f"_{source}"
        docs = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").alias(source))
    else:
        docs = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = StructType([*[docs.schema[c] for c in kept], *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, source):
            extra = compute(part.column(source), part)
            yield pa.RecordBatch.from_arrays(
                [*[part.column(c) for c in kept], *extra], names=[*kept, *added.names]
            )

    return docs.mapInArrow(run, schema)
