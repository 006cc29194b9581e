"""Spelling groups against a comparison of all words."""

import random
from collections import Counter

import pytest

from starloom.llm import spelling_variants as S


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(words):
    counts = {w: n for w, n in Counter(w for w in words if w).items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in counts if _one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        if others and counts[best := min(others, key=lambda v: (-counts[v], v))] >= 5 * counts[word]:
            form[word] = best
    rows = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, n, len(near[word]), counts.get(form.get(word))))
    return sorted(rows)


def _words():
    """Made-up words of few syllables, so that grams repeat, with edited copies of some."""
    draw = random.Random(3)
    stems = ["".join(draw.choices(["an", "na", "the", "é", "ion", "aa", "ü"], k=draw.randrange(3, 7))) for _ in range(150)]
    found = []
    for stem in stems:
        found += [stem] * draw.choice([1, 5, 7, 150])
        for _ in range(draw.randrange(4)):
            at, letter = draw.randrange(len(stem) + 1), draw.choice("anéx")
            other = draw.choice([stem[:at] + letter + stem[at:], stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at + 1 :]])
            found += [other] * draw.choice([1, 5, 30])
    return found


@pytest.mark.parametrize("least_frequent", [0, 20, 10_000])
def test_equals_comparison_of_all_words(spark, monkeypatch, least_frequent):
    monkeypatch.setattr(S, "LEAST_FREQUENT", least_frequent)
    chain = ["abcdefg"] * 5 + ["abcdefgh"] * 25 + ["abcdefghi"] * 125 + ["abcdefghij"] * 700
    words = [*_words(), *chain, None, "", "short", *["banana" * 40] * 6, *["banana" * 39 + "banan"] * 5]
    found = S.group_spellings(spark.createDataFrame([(w,) for w in words], "word string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    expected = _expected(words)
    assert {r[2] for r in expected if r[0] == "abcdefg"} == {"abcdefghij"}
    assert sorted(map(tuple, found.collect())) == expected


def test_words_of_texts(spark):
    rows = [(1, "Été ÉTÉ don't x2y", "a"), (2, None, "b"), (3, "", "c"), (4, "naïve×łódź", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Word string")
    found = S.text_words(docs.withColumnRenamed("Word", "note"))
    assert [(r["doc_id"], r["word"]) for r in found.orderBy("doc_id").collect()] == [
        (1, "Été"), (1, "ÉtÉ"), (1, "don"), (1, "t"), (1, "x"), (1, "y"), (4, "naïve×"), (4, "ód")
    ]
    assert S.group_spellings(S.text_words(docs.limit(0).select("text"))).count() == 0


def test_words_must_outlast_an_edit(spark):
    with pytest.raises(ValueError):
        S.group_spellings(spark.createDataFrame([("a",)], "word string"), least_letters=5)
