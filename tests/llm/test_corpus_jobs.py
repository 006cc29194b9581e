"""Jobs over whole corpus tables, on small made-up documents."""

from collections import Counter

import corpus_pipeline
from starloom.llm.queries import fingerprint_edits


def test_mixed_corpus_has_the_target_shares(spark):
    rows = [(i, "uno dos tres cuatro" if i % 8 == 0 else "one two three four", "es" if i % 8 == 0 else "en") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    times, copies = Counter(r["doc_id"] for r in mixed), {r["doc_id"]: r["copies"] for r in mixed}
    assert times == copies
    shares = Counter(r["lang"] for r in mixed)
    assert 1.7 < shares["en"] / shares["es"] < 2.3


def test_near_fingerprints_are_counted(spark, tmp_path):
    texts = ["the same long text " * 20 + ("x" if i % 3 else f"word{i % 7}") for i in range(210)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in fingerprint_edits(spark, str(tmp_path)).collect()}
    prints = {int(r["fingerprint"], 16) for r in found.values()}
    assert len(found) == 210 and found[1]["n_near"] is None
    for key in (0, 100, 200):
        own = int(found[key]["fingerprint"], 16)
        assert found[key]["n_near"] == sum(0 < (own ^ other).bit_count() <= 3 for other in prints)
