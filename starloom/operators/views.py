"""Business-level views of the three facts, built straight from cleaned lines.

Reports group by business attributes (country name, stock code, customer id, calendar
month).  Joining a fact to its dimensions by surrogate key and grouping by the
dimension's attribute gives the same groups as grouping the routed lines by that
attribute, because every surrogate key maps one-to-one to its business key.  So the
reports read these views and skip the key assignment, the staging and the dimension joins
that a load needs.  ``sales_view_from_warehouse`` builds the same view from stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import classify as K
from starloom.functions.dates import date_key, day_of_week, time_key, time_of_day
from starloom.operators.facts import fee_measures, route_flags
from starloom.rules import FEE_CODES, TOTAL_AMOUNT_PRECISION, UNIT_PRICE_PRECISION


def _calendar(ts):
    d = F.to_date(ts)
    return [
        d.alias("date"),
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        date_key(d).alias("date_key"),
        day_of_week(d).alias("day_of_week"),
        day_of_week(d).isin(6, 7).alias("is_weekend"),
        time_key(ts).alias("hour"),
        time_of_day(time_key(ts)).alias("time_of_day"),
    ]


def _money():
    return [
        K.money(F.col("unit_price"), UNIT_PRICE_PRECISION).alias("unit_price"),
        K.money(F.col("total_amount"), TOTAL_AMOUNT_PRECISION).alias("total_amount"),
    ]


def sales_view(clean: DataFrame, fee_codes=FEE_CODES) -> DataFrame:
    """fact_sales rows with business attributes: one row per priced physical line."""
    rows = route_flags(clean, fee_codes=fee_codes).filter("in_sales")
    return rows.select(
        "src_order", "invoice_no", "customer_id", "stock_code", "description",
        F.col("country").alias("country_name"), "invoice_ts", *_calendar(F.col("invoice_ts")),
        "quantity", *_money(), K.is_cancelled(F.col("invoice_no")).alias("is_cancelled"),
    )


def fee_view(clean: DataFrame, fee_codes=FEE_CODES) -> DataFrame:
    """fact_invoice_fees rows with business attributes (discount sign rule applied)."""
    rows = fee_measures(route_flags(clean, fee_codes=fee_codes).filter("in_fees"))
    return rows.select(
        "src_order", "invoice_no", "customer_id", "stock_code",
        F.col("country").alias("country_name"), "invoice_ts", *_calendar(F.col("invoice_ts")),
        "quantity", *_money(), K.fee_type(F.col("stock_code")).alias("fee_type"),
    )


def adjustment_view(clean: DataFrame, fee_codes=FEE_CODES) -> DataFrame:
    """fact_inventory_adjustments rows with business attributes and adjustment type."""
    rows = route_flags(clean, fee_codes=fee_codes).filter("in_adjustments")
    return rows.select(
        "src_order", "invoice_no", "stock_code", "invoice_ts", *_calendar(F.col("invoice_ts")),
        "quantity", *_money(),
        K.adjustment_type(F.col("stock_code"), F.col("description")).alias("adjustment_type"),
    )


def sales_view_from_warehouse(fact_sales: DataFrame, dim_date: DataFrame, dim_time: DataFrame,
                              dim_country: DataFrame, dim_customer: DataFrame,
                              dim_product: DataFrame) -> DataFrame:
    """The sales view over stored warehouse tables (star join on surrogate keys)."""
    return (
        fact_sales.join(dim_date.select("date_key", "date", "year", "month", "day_of_week", "is_weekend"),
                        "date_key", "left")
        .join(dim_time.select("time_key", F.col("hour"), "time_of_day"), "time_key", "left")
        .join(dim_country.select("country_key", "country_name"), "country_key", "left")
        .join(dim_customer.select("customer_key", "customer_id"), "customer_key", "left")
        .join(dim_product.select("product_key", "stock_code", "description"), "product_key", "left")
    )
