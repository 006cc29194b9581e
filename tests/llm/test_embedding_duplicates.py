"""Links between embeddings against a comparison of all pairs."""

import numpy as np
import pytest

from starloom.llm import embedding_duplicates as E

SIZE = 24


def _expected(rows):
    """(key, links, smallest key reached, kept) by comparing all rows."""
    units = np.zeros((len(rows), SIZE))
    for at, (_, vector) in enumerate(rows):
        if vector and len(vector) == SIZE and all(x is not None and np.isfinite(x) for x in vector) and any(vector):
            units[at] = np.array(vector) / np.linalg.norm(vector)
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    while True:
        least = np.where(near, group, len(rows)).min(axis=1, initial=len(rows))
        if (np.minimum(group, least) == group).all():
            break
        group = np.minimum(group, least)
    return sorted((rows[i][0], int(near[i].sum()), rows[group[i]][0], bool(group[i] == i)) for i in range(len(rows)))


def _vectors():
    """Made-up vectors: loose ones, a chain, a large group of near copies, exact copies, unusable ones."""
    draw = np.random.default_rng(1)
    loose = draw.standard_normal((300, SIZE))
    dense = draw.standard_normal(SIZE) + 0.1 * draw.standard_normal((500, SIZE))
    steps = np.linspace(0, 2, 12)[:, None]
    chain = np.cos(steps) * np.eye(SIZE)[0] + np.sin(steps) * np.eye(SIZE)[1]
    pairs = loose[:60] + 0.12 * draw.standard_normal((60, SIZE))
    found = [list(map(float, v)) for v in np.concatenate([loose, dense, chain, pairs, loose[:5], dense[:3], 3 * loose[5:8]])]
    odd = [None, [], [0.0] * SIZE, [float("nan")] * SIZE, [None] + [1.0] * (SIZE - 1), [float("inf")] + [1.0] * (SIZE - 1), [1.0] * 3]
    return list(enumerate(found + odd))


@pytest.mark.parametrize("part, leaf, block", [(1 << 15, 1024, 1024), (128, 32, 100)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, part, leaf, block):
    for name, value in (("PART", part), ("LEAF", leaf), ("BLOCK", block)):
        monkeypatch.setattr(E, name, value)
    rows = _vectors()
    found = E.link_embeddings(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_even_vectors_are_dealt_to_several_parts():
    draw = np.random.default_rng(2)
    units = np.ones((4000, SIZE)) + 1e-7 * draw.standard_normal((4000, SIZE))
    units, nodes = (units / np.linalg.norm(units, axis=1, keepdims=True)).astype(np.float32), np.arange(4000)
    rows, parts = E.FirstSplits(units, nodes, 4, E.COSINE).parts(units, nodes)
    assert set(rows) == set(range(4000)) and np.unique(parts, return_counts=True)[1].max() < 1000


def test_odd_tables(spark):
    schema = "vec_id string, embedding array<float>, node int, key string"
    rows = [(None, [1.0, 0.0], 1, "a"), ("b", [1.0, 0.0], 2, "b"), ("b", [1.0, 0.0], 3, "c"), ("d", None, 4, "d")]
    found = E.link_embeddings(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(None, 2, "b", False), ("b", 2, "b", True), ("b", 2, "b", True), ("d", 0, "d", True)], key=str
    )
    assert E.link_embeddings(spark.createDataFrame([], schema)).count() == 0
    assert E.link_embeddings(spark.createDataFrame([("x", None, 1, "y")], schema)).count() == 1
