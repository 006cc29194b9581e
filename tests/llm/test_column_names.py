"""Columns of the input keep their values, whatever their names, and functions reach bare executors."""

import subprocess
import sys

import corpus_pipeline
import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from starloom.llm import language_model
from starloom.llm.decontamination import drop_contaminated
from starloom.llm.near_duplicates import group_near_duplicates, keep_first_of_each
from starloom.llm.page_text import extract_text
from starloom.llm.quality_classifier import fit_quality

NAMES = ("_row", "_digest", "_sketch", "_bands", "_text", "_others", "_number", "row", "others", "key", "meta_0",
         "_quality", "quality", "_toxicity", "toxicity", "_copy", "class_id", "is_first", "node")


@pytest.fixture
def crowded(spark):
    """Documents with a column for each name that an operator might want for itself."""
    texts = ["one two three four five six seven"] * 2 + ["alpha beta gamma delta epsilon zeta", None, ""]
    docs = spark.createDataFrame([(i, text, len(text or "")) for i, text in enumerate(texts)], "doc_id bigint, text string, n_chars int")
    return docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in NAMES])


def _kept(found, docs):
    rows = [row.asDict() for row in found.collect()]
    assert set(docs.columns) <= set(found.columns)
    assert all(row[name] == f"{name}{row['doc_id']}" for row in rows for name in NAMES)
    return sorted(row["doc_id"] for row in rows)


def test_filters_keep_all_columns(spark, crowded):
    items = spark.createDataFrame([("i", "alpha beta gamma delta")], "item_id string, text string")
    first = keep_first_of_each(crowded)
    assert first.columns == crowded.columns and _kept(first, crowded) in ([0, 2, 3], [1, 2, 3], [0, 2, 4], [1, 2, 4])
    clean = drop_contaminated(crowded, items)
    assert clean.columns == crowded.columns and _kept(clean, crowded) == [0, 1, 3, 4]
    classes = group_near_duplicates(crowded.drop("class_id", "is_first"))
    assert classes.columns == [*crowded.drop("class_id", "is_first").columns, "class_id", "class_size", "is_first"]
    assert {r["doc_id"]: r["class_size"] for r in classes.collect()} == {0: 2, 1: 2, 2: 1, 3: 2, 4: 2}


def test_classifier_stages_keep_all_columns(spark, crowded, tmp_path):
    model = fit_quality(crowded.withColumn("label", F.col("doc_id") % 2), metadata=("n_chars", "meta_0"))
    assert _kept(model.score(crowded), crowded) == [0, 1, 2, 3, 4]
    crowded.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.range(5).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:2]:
        found = stage(spark, crowded, str(tmp_path))
        assert found.columns == crowded.columns
        _kept(found, crowded)


def test_page_text_replaces_a_column_of_its_name(spark):
    pages = spark.createDataFrame([("http://a.b/c", "<p>hello there</p>", "old")], "url string, html string, Text string")
    found = extract_text(pages)
    assert found.columns == ["url", "text"] and found.first()["text"] == "hello there"


def test_seating_runs_without_the_package(tmp_path):
    data = tmp_path / "drawn.pickle"
    arguments = (np.array([2, 30, 900]), np.array([1.0, 0.5, 2.0]), 0.6, np.random.default_rng(1))
    language_model.draw_tables(*arguments)  # fills the tables that travel along
    data.write_bytes(cloudpickle.dumps((language_model.draw_tables, arguments)))
    code = f"import pickle, sys; sys.modules['starloom'] = None; f, a = pickle.load(open({str(data)!r}, 'rb')); print(len(f(*a)))"
    done = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, capture_output=True, text=True)
    assert done.stdout.strip() == "3", done.stderr
