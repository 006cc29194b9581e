"""Batches of texts are cut by size and keep every row."""

import pyarrow as pa
import pytest

from starloom.llm import arrow_text


def parts(values: pa.Array) -> list[list]:
    batch = pa.RecordBatch.from_arrays([values], names=["text"])
    return [part.column("text").to_pylist() for part in arrow_text.slices([batch], "text")]


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    monkeypatch.setattr(arrow_text, "SLICE_BYTES", 4)


def test_size_counts_bytes_and_a_long_text_stays_whole():
    assert parts(pa.array(["ab", None, "é", "", "c", "longer than a slice", "d"])) == [
        ["ab", None, "é", ""], ["c"], ["longer than a slice"], ["d"],
    ]


def test_empty_batches_and_columns_of_nulls():
    assert parts(pa.array([], pa.string())) == []
    assert parts(pa.nulls(2)) == [[None, None]]
