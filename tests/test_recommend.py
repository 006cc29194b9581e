"""Recommendations for two groups of made-up customers with different tastes."""

import random
from collections import defaultdict

from starloom.operators.recommend import recommend_products


def test_lists_follow_similar_customers(spark):
    draw = random.Random(4)
    tea, tools = [f"T{i:02}" for i in range(20)], [f"W{i:02}" for i in range(20)]
    rows = [(f"{side}{i}", code) for side, codes in (("x", tea), ("y", tools)) for i in range(150) for code in draw.sample(codes, 8)]
    rows += rows[:50] + [("all", code) for code in tea + tools] + [("one", "T00"), (None, "T01"), ("one", None)]
    found = recommend_products(spark.createDataFrame(rows, "customer_id string, stock_code string"), clusters=2).collect()
    bought, lists = defaultdict(set), defaultdict(dict)
    for customer, code in rows:
        bought[customer].add(code)
    for row in found:
        lists[row["customer_id"]][row["rank"]] = row["stock_code"]
    assert set(lists) == set(bought) - {None, "all"}  # who has everything gets no list
    for customer, ranks in lists.items():
        assert sorted(ranks) == list(range(1, 11)) and len(set(ranks.values())) == 10
        assert not set(ranks.values()) & bought[customer] and set(ranks.values()) <= set(tea + tools)
    own = [code[0] == ("T" if customer[0] == "x" else "W") for customer, ranks in lists.items() if customer != "one" for code in ranks.values()]
    assert sum(own) > 0.95 * len(own)


def test_few_or_no_purchases(spark):
    rows = spark.createDataFrame([("a", "P"), ("b", "Q")], "customer_id string, stock_code string")
    assert sorted(map(tuple, recommend_products(rows).collect())) == [("a", 1, "Q"), ("b", 1, "P")]
    assert recommend_products(rows.limit(0)).count() == 0
