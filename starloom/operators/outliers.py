"""Sales lines whose quantity or price is far from what their product usually shows.

The usual range comes from exact percentiles.  Lines are first counted by product and value, so a
product with many lines is spread over the cluster, and only its distinct values are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products with fewer lines have no usual range.
LEAST_LINES = 20
#: How many times beyond the usual range a value must lie.
FACTOR = 10


def usual_ranges(lines: DataFrame) -> DataFrame:
    """(stock_code, lines, high_quantity, low_price, high_price) by 95th and 5th percentiles.

    The p-th percentile is the smallest value that at least p percent of the lines do not exceed.
    Quantities count without their sign.
    """
    values = F.array(
        F.struct(F.lit("quantity").alias("kind"), F.abs(F.col("quantity").cast("bigint")).cast("decimal(18,6)").alias("value")),
        F.struct(F.lit("price").alias("kind"), F.col("unit_price").cast("decimal(18,6)").alias("value")),
    )
    counts = lines.select("stock_code", F.inline(values)).groupBy("stock_code", "kind", "value").agg(F.count(F.lit(1)).alias("n"))
    product = Window.partitionBy("stock_code", "kind")
    known = F.when(F.col("value").isNotNull(), F.col("n"))
    placed = counts.select(
        "stock_code", "kind", "value", "n", F.sum(known).over(product).alias("known"),
        F.sum(known).over(product.orderBy("value")).alias("up_to"),
    )

    def percentile(kind: str, percent: int):
        reached = (F.col("kind") == kind) & (F.col("up_to") * 100 >= F.col("known") * percent)
        return F.min(F.when(reached, F.col("value")))

    return placed.groupBy("stock_code").agg(
        F.sum(F.when(F.col("kind") == "price", F.col("n"))).alias("lines"), percentile("quantity", 95).alias("high_quantity"),
        percentile("price", 5).alias("low_price"), percentile("price", 95).alias("high_price"),
    )


def unusual_sales_lines(lines: DataFrame) -> DataFrame:
    """Lines with a quantity or price beyond ten times the usual range of their product.

    A missing quantity or price is not unusual, and products with few lines are left out.
    """
    ranges = usual_ranges(lines).filter(F.col("lines") >= LEAST_LINES)
    high = lambda value, bound: F.coalesce(value > F.col(bound) * FACTOR, F.lit(False))
    price = F.col("unit_price")
    return lines.join(ranges, "stock_code").select(
        "src_order", "invoice_no", "stock_code", "quantity", "unit_price",
        high(F.abs(F.col("quantity").cast("bigint")), "high_quantity").alias("unusual_quantity"),
        (high(price, "high_price") | F.coalesce(price * FACTOR < F.col("low_price"), F.lit(False))).alias("unusual_price"),
    ).filter("unusual_quantity or unusual_price")
