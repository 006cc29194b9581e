"""Near duplicates against a comparison of all pairs, and signatures against exact similarities."""

import random

import numpy as np

from starloom.llm import near_duplicates as N


def _words(text):
    return set(map(int, N.shingles([(text or "").encode()])[0]))


def _classes(texts, least=0.8):
    """Classes by comparing all pairs."""
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    sets = [_words(t) for t in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            same = (texts[i] or "") == (texts[j] or "")
            if same or a and b and len(a & b) >= least * len(a | b):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    return [root(i) for i in range(len(texts))]


def test_classes_equal_a_comparison_of_all_pairs(spark, documents, monkeypatch):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [word() for _ in range(120)]
    texts = [" ".join(base)] * 3 + [None, "", "  ", "!!", "one two", "one two", "One, two"]
    for _ in range(60):  # copies with a few changed words, near and beyond the bound
        copy = list(base)
        for at in rng.sample(range(120), rng.randrange(1, 7)):
            copy[at] = word()
        texts.append(" ".join(copy))
    texts += [" ".join(word() for _ in range(rng.randrange(1, 200))) for _ in range(40)]
    docs = documents(texts)
    for small in (N.SMALL_BUCKET, 2):  # with the second, large buckets are compared by blocks
        monkeypatch.setattr(N, "SMALL_BUCKET", small)
        monkeypatch.setattr(N, "BLOCK", 16)
        found = {r["doc_id"]: r for r in N.group_near_duplicates(docs).collect()}
        want = _classes(texts)
        groups = lambda ids: sorted(sorted(i for i in range(len(texts)) if ids[i] == c) for c in set(ids))
        assert groups([found[i]["class_id"] for i in range(len(texts))]) == groups(want)
        assert sum(r["is_first"] for r in found.values()) == len(set(want))
        assert all(found[i]["class_size"] == want.count(want[i]) for i in range(len(texts)))


def test_repeated_rows_keep_one_and_no_rows_give_none(spark):
    rows = spark.createDataFrame([(1, "a b c d e f", 7), (1, "a b c d e f", 7), (None, None, None)], "doc_id bigint, text string, class_size int")
    assert N.keep_first_of_each(rows.drop("class_size")).count() == 2
    assert N.keep_first_of_each(rows.limit(0)).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    elements = rng.integers(1, 1 << 62, 300).astype(np.uint64)
    one, two = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    exact = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    found = [N.signatures(elements, np.zeros(300, int), 1, 4000, weights)[0] for weights in (one, two)]
    assert abs((found[0] == found[1]).mean() - exact) < 0.04
    # longer than a single slab of time, and a single element
    tiny = N.signatures(elements[:1], np.zeros(1, int), 1, 120)
    assert (tiny > 0).all() and (tiny == N.signatures(elements[:1], np.zeros(1, int), 1, 120)).all()
