"""Approximate aggregates for dashboards at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.rules import GUEST_CUSTOMER_ID


def approx_distinct_customers_by_country_month(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct identified customers per country and month.

    Each task keeps one bounded sketch per group (2^lg_config_k buckets at most; small
    groups keep an exact list of hash coupons) and the sketches are merged after the
    shuffle.  With lg_config_k = 14 the relative standard error is about 0.8%, and small
    groups come out exact.
    """
    return (
        sales.filter(F.col("customer_id") != GUEST_CUSTOMER_ID)
        .groupBy("country_name", "year", "month")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias("approx_customers"))
    )


def approx_invoice_value_percentiles(invoice_totals: DataFrame, sales: DataFrame,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of positive, non-cancellation invoice values per country.

    An invoice counts in every country its sales lines name.  percentile_approx keeps a
    bounded quantile summary per group, merged across tasks.
    """
    values = invoice_totals.filter(
        ~F.col("invoice_no").startswith("C") & (F.col("net_amount") > 0)
    ).select("invoice_no", "net_amount")
    countries = sales.select("invoice_no", "country_name").distinct()
    joined = values.join(countries, "invoice_no")
    pct = F.percentile_approx(F.col("net_amount").cast("double"), [0.5, 0.9], accuracy)
    out = joined.groupBy("country_name").agg(F.count(F.lit(1)).alias("invoices"), pct.alias("p"))
    return out.select("country_name", "invoices", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"))


def heavy_hitter_products(sales: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of non-cancelled sales lines, with their share.

    One pass: per-task partial counts per product are merged after the shuffle (their
    number is bounded by the catalogue, not the lines), and the total comes from the same
    aggregated counts.  The share is exact, which is within any approximation bound.
    """
    counts = sales.filter(~F.col("is_cancelled")).groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    share = F.col("n").cast("double") / total.cast("double")
    return counts.select("stock_code", share.alias("est_share")).filter(F.col("est_share") >= min_share)
