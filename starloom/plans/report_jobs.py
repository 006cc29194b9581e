"""Report jobs: each reads the invoice lines in ``folder`` and returns its result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.classify import money
from starloom.operators import approximate as A
from starloom.operators import dimensions as D
from starloom.operators import profiling as P
from starloom.operators import reports as R
from starloom.operators.facts import route_facts_summary as _route_summary
from starloom.operators.facts import route_flags
from starloom.operators.outliers import unusual_sales_lines as outlying_lines
from starloom.operators.recommend import recommend_products as suggest_products
from starloom.operators.returns import match_returns
from starloom.operators.views import adjustment_view, sales_view
from starloom.plans import inputs as I
from starloom.rules import GUEST_CUSTOMER_ID, TOTAL_AMOUNT_PRECISION
from starloom.sources.workspace import stage, stage_parquet


def net_revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net product revenue and sales lines per country and calendar month."""
    return R.net_revenue_by_country_month(I.sales(spark, folder))


def monthly_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.monthly_sales_summary(I.sales(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    clean = I.clean_lines(spark, folder)
    return R.top_products_by_revenue(sales_view(clean), D.canonical_description(clean))


def top_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_products_per_country(I.sales(spark, folder))


def cancellation_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.cancellation_rate_by_country(I.sales(spark, folder))


def product_return_rate(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_return_rate(I.sales(spark, folder))


def invoice_totals(spark: SparkSession, folder: str) -> DataFrame:
    return R.invoice_totals(I.sales(spark, folder), I.fees(spark, folder))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return R.basket_size_distribution(I.sales(spark, folder))


def sales_by_daypart_and_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return R.sales_by_daypart_and_weekday(I.sales(spark, folder))


def month_over_month_growth_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.month_over_month_growth_by_country(R.net_revenue_by_country_month(I.sales(spark, folder)))


def daily_revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    # the report reads its days several times: sum up the lines once, those without sales for the calendar
    amount = F.when(F.col("in_sales"), money(F.col("total_amount"), TOTAL_AMOUNT_PRECISION))
    days = stage(route_flags(I.clean_lines(spark, folder)).groupBy(F.to_date("invoice_ts").alias("date")).agg(
        F.sum(amount).alias("total_amount")
    ))
    span = days.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    return R.daily_revenue_moving_average(days, D.date_spine(span))


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_rfm(I.sales(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return R.customer_cohort_retention(I.sales(spark, folder))


def repeat_customer_share(spark: SparkSession, folder: str) -> DataFrame:
    return R.repeat_customer_share(I.sales(spark, folder))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    clean = I.clean_lines(spark, folder)
    return R.customer_lifetime_summary(sales_view(clean), D.customer_members(clean))


def customers_in_several_countries(spark: SparkSession, folder: str) -> DataFrame:
    return R.customers_in_several_countries(I.clean_lines(spark, folder))


def guest_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.guest_share_by_country(I.sales(spark, folder))


def fees_by_type_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.fees_by_type_month(I.fees(spark, folder))


def shipping_cost_ratio_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.shipping_cost_ratio_by_country(I.sales(spark, folder), I.fees(spark, folder))


def adjustments_by_type_month(spark: SparkSession, folder: str) -> DataFrame:
    return R.adjustments_by_type_month(I.adjustments(spark, folder))


def inventory_shrinkage_by_product(spark: SparkSession, folder: str) -> DataFrame:
    clean = I.clean_lines(spark, folder)
    return R.inventory_shrinkage_by_product(adjustment_view(clean), D.canonical_description(clean))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_abc_classes(I.sales(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return R.product_price_history(I.sales(spark, folder))


def route_facts_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _route_summary(I.clean_lines(spark, folder))


def fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return R.fact_reconciliation(route_flags(I.clean_lines(spark, folder)))


def unrouted_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.unrouted_lines_report(route_flags(I.clean_lines(spark, folder)))


def clean_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line typed and normalised as the load does (fails on a bad date or customer)."""
    return I.clean_lines(spark, folder)


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.raw_column_profile(I.invoice_lines(spark, folder))


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.duplicate_line_report(I.invoice_lines(spark, folder))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return P.late_line_report(I.clean_lines(spark, folder, keep=("src_file",)))


def description_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return P.description_conflicts(I.clean_lines(spark, folder))


def stock_code_case_twins(spark: SparkSession, folder: str) -> DataFrame:
    return P.stock_code_case_twins(I.clean_lines(spark, folder))


def invoice_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return P.invoice_consistency_check(I.clean_lines(spark, folder))


def approx_distinct_customers_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_customers_by_country_month(I.sales(spark, folder))


def approx_invoice_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    sales = I.sales(spark, folder)
    return A.approx_invoice_value_percentiles(R.invoice_totals(sales, I.fees(spark, folder)), sales)


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return A.heavy_hitter_products(I.sales(spark, folder))


def frequent_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together with support, confidence and lift."""
    from starloom.operators.baskets import frequent_product_pairs as pairs
    return pairs(I.sales(spark, folder))


def product_bundle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Bundles: connected components of the frequently-bought-together graph."""
    from starloom.operators.baskets import product_bundle_components as bundles
    return bundles(I.sales(spark, folder))


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """K-means segments of identified customers from their RFM values."""
    from starloom.operators.segments import customer_segments
    return customer_segments(R.customer_rfm(I.sales(spark, folder)))


def weekly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next four weeks' units per product: the median of its last twelve weeks."""
    from starloom.operators.forecast import forecast_weekly_demand, weekly_units
    return forecast_weekly_demand(weekly_units(I.sales(spark, folder)))


def match_cancellations_to_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The original sale behind each returned line of an identified customer."""
    return match_returns(I.sales(spark, folder).filter(F.col("customer_id") != GUEST_CUSTOMER_ID))


def unusual_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Sales lines whose quantity or price is far from what their product usually shows."""
    lines = route_flags(I.clean_lines(spark, folder)).filter("in_sales")
    return outlying_lines(stage_parquet(lines.select("src_order", "invoice_no", "stock_code", "quantity", "unit_price"), "sales-lines"))


def recommend_products(spark: SparkSession, folder: str, held_out_days: int = 28) -> DataFrame:
    """Ten further products for each identified customer, learned without the last ``held_out_days``.

    The days held out show how many suggestions customers took up afterwards.
    """
    known = I.sales(spark, folder).filter(~F.col("is_cancelled") & (F.col("customer_id") != GUEST_CUSTOMER_ID))
    purchases = stage_parquet(known.select("customer_id", "stock_code", "date"), "purchases")
    last = purchases.agg(F.max("date")).first()[0]
    return suggest_products(purchases.filter(F.col("date") <= F.date_sub(F.lit(last), held_out_days)))
