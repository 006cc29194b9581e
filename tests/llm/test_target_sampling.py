"""Importance resampling against a plain calculation over all rows."""

import random
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from starloom.llm.target_sampling import BUCKETS, kth_smallest, sample_towards


def _features(text):
    words = "".join(c if c.isalnum() and (c.isascii() or ord(c) > 127) else " " for c in (text or "").lower()).split()
    return words, [crc32(f.encode()) % BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def _expected(docs, target, percent):
    found = [(key, *_features(text)) for key, text in docs]
    wanted = [bucket for text in target for bucket in _features(text)[1]]
    have = [bucket for _, _, buckets in found for bucket in buckets]
    s, t = [0] * BUCKETS, [0] * BUCKETS
    for bucket in have:
        s[bucket] += 1
    for bucket in wanted:
        t[bucket] += 1
    rows = []
    for key, words, buckets in found:
        gains = [floor(1000 * log((t[b] + 1) * (len(have) + BUCKETS) / ((s[b] + 1) * (len(wanted) + BUCKETS)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(buckets), weight, weight + floor(-1000 * log(-log((drawn + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def _texts(count):
    """Made-up texts of 0 to 60 words, with repeats, a null and an empty one."""
    draw = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["été", "Straße", "x9"]
    texts = [" ".join(draw.choices(words, k=draw.randrange(60))) for _ in range(count)]
    return [None, "", "..!", *texts, *texts[:9]]


@pytest.mark.parametrize("percent", [25, 100, 0])
def test_equals_plain_calculation(spark, percent):
    docs = [*enumerate(_texts(150)), (None, "w1 w2 " * 15), (3, "w5 " * 30), (3, "w5 " * 30)]
    target = ["w1 w2 w3 " * 9, None, "été x9"]
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = sample_towards(frame, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    assert found.columns == ["doc_id", "text", "n_words", "n_features", "weight", "score", "rank"]
    rows = found.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, rows), key=str) == _expected(docs, target, percent)


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "a b " * 20, 5, "x", 2)], "doc_id int, text string, row int, doc string, Rank int")
    found = sample_towards(docs, docs.limit(0), percent=100, keep_text=False)
    assert found.columns == ["doc_id", "row", "doc", "n_words", "n_features", "weight", "score", "rank"]
    row = found.first()
    assert (row["row"], row["doc"], row["rank"]) == (5, "x", 1)
    assert sample_towards(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("k", [1, 2, 777, 2000])
def test_kth_of_many(spark, k):
    rows = spark.range(2000).select((F.col("id") % 7).alias("a"), "id")
    expected = sorted((i % 7, i) for i in range(2000))[k - 1]
    found = rows.where(F.struct("a", "id") == kth_smallest(rows, ["a", "id"], k)).collect()
    assert [tuple(r) for r in found] == [expected]
