"""Phrase search against a scan of all windows."""

import random

import pyarrow.dataset as ds

from starloom.llm.decontamination import build_index, contamination, drop_contaminated, find_phrases


def _scan(text, items, length):
    words, hit, found = (text or "").lower().split(), set(), set()
    for item, phrase in items:
        asked = (phrase or "").lower().split()
        size = min(length, len(asked))
        for start in range(len(asked) - size + 1) if asked else ():
            for at in range(len(words) - size + 1):
                if words[at : at + size] == asked[start : start + size]:
                    hit |= set(range(at, at + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_matches_equal_a_scan(spark, documents):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choices("a b c d é".split(), k=n))
    texts = [text(rng.randrange(0, 60)) for _ in range(60)] + [None, "", "A b"]
    items = [(i, text(rng.randrange(0, 9))) for i in range(12)] + [(3, "a b"), (90, None)]
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = {r["doc_id"]: r for r in contamination(documents(texts), asked, length=4).collect()}
    for key, value in enumerate(texts):
        row = found[key]
        assert (row["n_words"], row["n_hit"], row["items"]) == _scan(value, items, 4), value


def test_proximity_and_bounds_of_documents(spark, documents):
    index = build_index(documents(["x red y green z", "red", "green", "red green"]))
    asked = spark.createDataFrame([(1, "red green")], "item_id int, text string")
    found = {(r["place"], r["kind"]) for r in find_phrases(index.coalesce(1), asked, near=3).collect() if r["segment"] is not None}
    assert {kind for _, kind in found} == {"phrase", "proximity"}
    exact = find_phrases(index, asked).collect()
    assert [(r["first"], r["last"]) for r in exact] == [(0, 1)]  # never from one document into the next


def test_drops_contaminated_only(spark, documents):
    item = " ".join(f"w{i}" for i in range(20))
    docs = documents([f"before {item} after", "clean text", None])
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, items).collect()) == [1, 2]
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_clean_documents_share_keys_with_contaminated_ones(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(None, item), (None, "clean"), (7, item), (7, "clean too")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    assert sorted(r["text"] for r in drop_contaminated(docs, items).collect()) == ["clean", "clean too"]


def test_index_is_stored_in_small_row_groups(spark):
    numbers = "sequence(id * 150000, id * 150000 + 149999)"
    docs = spark.range(30, numPartitions=1).selectExpr("id AS doc_id", f"array_join({numbers}, ' ') AS text")
    files = ds.dataset([path.removeprefix("file:").replace("///", "/") for path in build_index(docs).inputFiles()])
    groups = [group for part in files.get_fragments() for group in part.row_groups]
    assert max(group.total_byte_size for group in groups) < 32 << 20
