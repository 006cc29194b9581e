"""Quality, toxicity and language on made-up texts with a known rule, by held-out accuracy."""

import random

import numpy as np

from starloom.llm.language_id import fit_profiles
from starloom.llm.quality_classifier import FactorisationMachine, fit_quality
from starloom.llm.toxicity import fit_toxicity, noisy_or

ODD = [None, "", "   ", "!?", "x" * 50_000]


def _text(rng, n, letters="abcdefg"):
    return " ".join("".join(rng.choices(letters, k=rng.randrange(2, 8))) for _ in range(n)) + "."


def _check(scored, labels, least):
    rows = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert all(0 <= score <= 1 for score in rows.values())
    assert sum((rows[i] >= least) == bool(label) for i, label in labels.items()) >= 0.95 * len(labels)


def test_quality_learns_structure(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        good = i % 3 > 0
        text = _text(rng, 40)
        rows.append((i, text if good else text.replace(" ", " ### "), int(good), i))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int, score int")
    model = fit_quality(docs.where("doc_id < 300"), metadata=("score",))
    _check(model.score(docs.where("doc_id >= 300")), {r[0]: r[2] for r in rows[300:]}, 0.7)
    odd = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD)], "doc_id bigint, text string, score int")
    assert model.score(odd, name="good").count() == len(ODD)
    assert fit_quality(docs.limit(0)).score(odd).where("score = 0.5").count() == len(ODD)


def test_pairs_by_sum_of_squares():
    rng = np.random.default_rng(0)
    machine = FactorisationMachine(0.5, rng.normal(size=6), rng.normal(size=(6, 3)))
    at, x = np.array([0, 2, 5]), np.array([1.0, 0.5, 2.0])
    pairs = sum(x[i] * x[j] * machine.vectors[at[i]] @ machine.vectors[at[j]] for i in range(3) for j in range(i))
    assert np.isclose(machine.logits(at, x, np.array([3]))[0], 0.5 + machine.linear[at] @ x + pairs)


def test_toxicity_finds_the_sentence(spark):
    rng = random.Random(2)
    rows = []
    for i in range(600):
        toxic = i % 6 == 0
        said = [_text(rng, 8) for _ in range(rng.randrange(1, 9))]
        if toxic:  # made-up insults
            said.insert(rng.randrange(len(said) + 1), f"you {rng.choice(['zonk', 'zonker', 'blorp'])} there.")
        rows.append((i, " ".join(said), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = fit_toxicity(docs.where("doc_id < 450"))
    _check(model.score(docs.where("doc_id >= 450")), {r[0]: r[2] for r in rows[450:]}, 0.3)
    found = model.locate(docs.where("doc_id >= 450 and label = 1")).collect()
    assert sum(any("zonk" in s or "blorp" in s for s in r["toxic_sentences"]) for r in found) >= 0.9 * len(found)
    odd = spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string")
    assert {r["score"] for r in model.score(odd).limit(4).collect()} == {0.0}
    assert np.isclose(noisy_or(np.array([0.0, 0.0]), np.array([2, 0])), [0.75, 0.0]).all()


def test_language_profiles(spark):
    rng = random.Random(3)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "äöüßab"}
    rows = [(i, _text(rng, 30, letters[name]), name) for i, name in enumerate(sorted(letters) * 40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = fit_profiles(docs.where("doc_id < 90"))
    found = profiles.identify(docs.where("doc_id >= 90")).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 !?")], "doc_id bigint, text string")
    assert {(r["lang_pred"], r["score"]) for r in profiles.identify(odd).collect()} == {("und", 0.0)}
    assert fit_profiles(docs.limit(0)).identify(docs).where("lang_pred = 'und'").count() == len(rows)
