"""Dense keys, range buckets and prefix sums against brute-force single-task versions."""

import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators import dimensions as D
from starloom.operators.cleaning import clean_invoice_lines
from starloom.operators.facts import RoutedLines, map_surrogate_keys
from starloom.operators.keys import (
    bucket_width, flagged_ranks, number_flagged, ordered_prefix_sum, with_dense_key, with_rank,
)
from starloom.sources.tables import read_input


def test_dense_key_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(f"c{rng.randint(0, 10**6):07d}-{i}", rng.randint(-50, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "code string, v int").repartition(7)
    keyed = with_dense_key(df, ["code"], "k", start=10).select("code", "k").collect()
    expected = {code: i + 10 for i, code in enumerate(sorted(r[0] for r in rows))}
    assert {r["code"]: r["k"] for r in keyed} == expected


def test_dense_key_on_empty_input(spark):
    df = spark.createDataFrame([], "code string")
    assert with_dense_key(df, ["code"], "k").count() == 0


def test_flagged_rows_are_numbered_across_thousands_of_buckets(spark):
    rng = random.Random(3)
    orders = rng.sample(range(-50_000, 10**12), 10_000) + [-1, 0, 1]
    rows = [(v, v // 1000, rng.random() < 0.5, v == 0) for v in orders]
    df = spark.createDataFrame(rows, "v long, b long, half boolean, one boolean")
    got = {r["v"]: (r["h"], r["o"]) for r in number_flagged(df, "b", "v", {"half": "h", "one": "o"}).collect()}
    expected = {v: n for n, v in enumerate(sorted(r[0] for r in rows if r[2]), 1)}
    assert got == {v: (expected.get(v), 1 if v == 0 else None) for v in orders}


def test_ranks_number_flagged_rows_without_sorting_them(spark):
    rng = random.Random(7)
    orders = rng.sample(range(-9_000, 9_000), 9_000) + [63 + 2**40, 64 + 2**40, 2**62]
    df = spark.createDataFrame([(v, v % 3 != 0) for v in orders], "v long, flag boolean").repartition(4)
    numbered = with_rank(df.filter("flag"), flagged_ranks(df, "flag", "v"), "v", "k", start=5)
    expected = {v: n for n, v in enumerate(sorted(v for v in orders if v % 3), 5)}
    assert {r["v"]: r["k"] for r in numbered.collect()} == expected
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "SortMergeJoin" not in plan


def test_missing_or_repeated_orders_have_no_ranks(spark):
    for values in ([1, 1, 2], [None, 1, 2]):
        df = spark.createDataFrame([(v, True) for v in values], "v long, flag boolean")
        assert flagged_ranks(df, "flag", "v") is None


def test_lines_are_not_shuffled_to_large_dimensions(spark, data_dir):
    clean = clean_invoice_lines(read_input(spark, os.path.join(data_dir, "sf0.001"), "invoice_lines"))
    dims = D.dim_customer(clean), D.dim_product(clean), D.dim_country(clean)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")  # every dimension counts as large
    try:
        plan = map_surrogate_keys(clean, *dims)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in plan


def test_prefix_sum_matches_running_total(spark):
    rng = random.Random(5)
    rows = [(f"p{i:05d}", rng.randint(1, 1000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "code string, v long").repartition(5)
    order = [F.col("v").desc(), F.col("code").asc()]
    got = {r["code"]: (r["rank"], r["prior"]) for r in ordered_prefix_sum(df, order, "v", "rank", "prior").collect()}
    ranked = sorted(rows, key=lambda r: (-r[1], r[0]))
    running, expected = 0, {}
    for i, (code, v) in enumerate(ranked):
        expected[code] = (i + 1, running)
        running += v
    assert {k: (r, float(p)) for k, (r, p) in got.items()} == {k: (r, float(p)) for k, (r, p) in expected.items()}


def test_fact_keys_match_row_number_in_src_order(spark, data_dir):
    raw = read_input(spark, os.path.join(data_dir, "sf0.01"), "invoice_lines")
    clean = clean_invoice_lines(raw)
    mapped = map_surrogate_keys(clean, D.dim_customer(clean), D.dim_product(clean), D.dim_country(clean))
    routed = RoutedLines(mapped, rows_per_bucket=5000, bounds_from=clean)
    for fact, flag in RoutedLines.FLAGS.items():
        key = RoutedLines.KEYS[fact]
        got = routed.rows(fact).select("src_order", key)
        w = Window.orderBy("src_order")
        brute = routed.staged.filter(F.col(flag)).select("src_order", F.row_number().over(w).alias("expected"))
        diff = got.join(brute, "src_order", "full").filter(
            F.col(key).isNull() | F.col("expected").isNull() | (F.col(key) != F.col("expected"))
        )
        assert diff.count() == 0, fact
    assert routed.input_lines == raw.count()


def test_bucket_width_is_bounded(spark):
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = spark.range(5, 10_005)
    assert bucket_width(df, "id", 100) == (5, 100)
    assert bucket_width(df, "id", 1_000_000) == (5, -(-10_000 // partitions))
    assert bucket_width(df.limit(0), "id", 100) == (0, 100)


def test_no_lines_give_empty_facts(spark, data_dir):
    clean = clean_invoice_lines(read_input(spark, os.path.join(data_dir, "sf0.001"), "invoice_lines"))
    dims = D.dim_customer(clean), D.dim_product(clean), D.dim_country(clean)
    routed = RoutedLines(map_surrogate_keys(clean.where("src_order is null"), *dims), checks={"any": F.lit(True)})
    assert routed.input_lines == 0 and routed.check_totals() == {"any": 0}
    assert all(fact.isEmpty() for fact in routed.facts().values())
