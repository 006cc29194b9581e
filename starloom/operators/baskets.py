"""Market-basket analysis: frequent product pairs and bundles of products bought together.

Products below the support threshold cannot be part of a frequent pair, so they are left out
before any pair is formed.  The pairs of a basket are then counted with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.components import connected_components
from starloom.sources.workspace import stage_parquet


def baskets(sales: DataFrame) -> DataFrame:
    """One row per non-cancelled invoice with its distinct stock codes."""
    return sales.filter(~F.col("is_cancelled")).groupBy("invoice_no").agg(
        F.collect_set("stock_code").alias("items")
    )


def min_count(n_baskets: int, min_share: float, floor: int = 2) -> int:
    """Smallest integer pair count that is at least ``floor`` and at least min_share x N."""
    from fractions import Fraction
    share = Fraction(str(min_share))
    need = -((-share * n_baskets) // 1)  # ceiling, exact
    return max(floor, int(need))


def pair_counts(sales: DataFrame, min_share: float, floor: int = 2) -> tuple[DataFrame, DataFrame, int]:
    """(pairs (item_a < item_b, pair_baskets), item counts (item, n), N)."""
    b = stage_parquet(baskets(sales), "baskets")
    n = b.count()
    count = min_count(n, min_share, floor)
    singles = b.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    singles = stage_parquet(singles.filter(F.col("n") >= count), "frequent-products")
    # a pair is no more frequent than its products, so pairs are formed from frequent ones only
    kept = b.select("invoice_no", F.explode("items").alias("item")).join(singles.select("item"), "item")
    kept = kept.groupBy("invoice_no").agg(F.sort_array(F.collect_list("item")).alias("items"))
    firsts = kept.select("items", F.posexplode("items").alias("place", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("item_b"))
    pairs = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("pair_baskets"))
    return pairs.filter(F.col("pair_baskets") >= count), singles, n


def frequent_product_pairs(sales: DataFrame, min_share: float = 0.005, floor: int = 2) -> DataFrame:
    """Pairs bought together in at least max(floor, min_share x N) baskets, with support, confidence, lift."""
    pairs, singles, n = pair_counts(sales, min_share, floor)
    na = singles.select(F.col("item").alias("item_a"), F.col("n").alias("n_a"))
    nb = singles.select(F.col("item").alias("item_b"), F.col("n").alias("n_b"))
    total = F.lit(float(max(n, 1)))
    joined = pairs.join(na, "item_a").join(nb, "item_b")
    pab = F.col("pair_baskets").cast("double")
    return joined.select(
        "item_a", "item_b", "pair_baskets",
        (pab / total).alias("support"),
        (pab / F.col("n_a").cast("double")).alias("confidence_ab"),
        (pab / F.col("n_b").cast("double")).alias("confidence_ba"),
        ((pab / total) / ((F.col("n_a") / total) * (F.col("n_b") / total))).alias("lift"),
    )


def product_bundle_components(sales: DataFrame, min_share: float = 0.002, floor: int = 2) -> DataFrame:
    """Products grouped into connected components of the frequently-bought-together graph."""
    pairs, _, _ = pair_counts(sales, min_share, floor)
    comps = connected_components(pairs.select(F.col("item_a").alias("src"), F.col("item_b").alias("dst")))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").filter(F.col("component_size") >= 2).select(
        F.col("node").alias("stock_code"), F.col("component").alias("component_id"), "component_size"
    )
