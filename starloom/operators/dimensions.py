"""The five dimensions, derived from cleaned invoice lines.

Each dimension is an aggregate of the lines (partial aggregation first, so a hot key
such as the shared guest id costs one partial row per task), followed by dense surrogate
keys in the dimension's own order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.classify import is_physical
from starloom.functions.dates import calendar_columns, time_of_day
from starloom.operators.keys import with_dense_key
from starloom.rules import FEE_CODES, UNKNOWN_DESCRIPTION


def date_bounds(clean: DataFrame) -> DataFrame:
    """Earliest and latest invoice time over all lines, routed or not (one row)."""
    return clean.agg(F.min("invoice_ts").alias("lo"), F.max("invoice_ts").alias("hi"))


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per calendar day from the day of ``lo`` to the day of ``hi``, both included."""
    return bounds.select(
        F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))).alias("date")
    )


def calendar_rows(days: DataFrame) -> DataFrame:
    """dim_date rows for a DataFrame with a ``date`` column."""
    return days.select(*calendar_columns(F.col("date")))


def dim_date(clean: DataFrame) -> DataFrame:
    """Every day between the earliest and latest invoice day, with calendar attributes."""
    return calendar_rows(date_spine(date_bounds(clean)))


def dim_time(spark: SparkSession) -> DataFrame:
    """Always 24 rows: one per hour, minute 0, with its part-of-day label."""
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.select(
        F.col("hour").alias("time_key"),
        F.col("hour"),
        F.lit(0).alias("minute"),
        time_of_day(F.col("hour")).alias("time_of_day"),
    )


def country_members(clean: DataFrame) -> DataFrame:
    """Distinct cleaned countries with the src_order of their first line."""
    return clean.groupBy(F.col("country").alias("country_name")).agg(F.min("src_order").alias("first_seen"))


def dim_country(clean: DataFrame, start: int = 1) -> DataFrame:
    """Countries keyed in order of first appearance."""
    keyed = with_dense_key(country_members(clean), ["first_seen"], "country_key", start)
    return keyed.select("country_key", "country_name")


def customer_members(clean: DataFrame) -> DataFrame:
    """One row per customer_id with the country of their first line in file order."""
    return clean.groupBy("customer_id").agg(F.min_by("country", "src_order").alias("country_name"))


def dim_customer(clean: DataFrame, start: int = 1) -> DataFrame:
    """Customers keyed in code-point order of customer_id ('-1' < '17' < '9')."""
    keyed = with_dense_key(customer_members(clean), ["customer_id"], "customer_key", start)
    return keyed.select("customer_key", "customer_id", "country_name")


def description_votes(clean: DataFrame) -> DataFrame:
    """Lines per (stock_code, description) and the src_order of the first such line."""
    return clean.groupBy("stock_code", "description").agg(
        F.count(F.lit(1)).alias("votes"), F.min("src_order").alias("first_seen")
    )


def canonical_description(clean: DataFrame, unknown: str = UNKNOWN_DESCRIPTION) -> DataFrame:
    """Most frequent description per stock code, ignoring UNKNOWN; ties go to the first seen.

    UNKNOWN only when a code never carries anything else.
    """
    votes = description_votes(clean)
    rank = F.struct((F.col("description") == unknown).alias("unknown"), (-F.col("votes")).alias("neg_votes"),
                    F.col("first_seen"))
    return votes.groupBy("stock_code").agg(F.min_by("description", rank).alias("description"))


def product_members(clean: DataFrame, fee_codes=FEE_CODES) -> DataFrame:
    return canonical_description(clean).withColumn("is_physical", is_physical(F.col("stock_code"), fee_codes))


def dim_product(clean: DataFrame, start: int = 1, fee_codes=FEE_CODES) -> DataFrame:
    """Products keyed in code-point order of stock_code, with their chosen description."""
    keyed = with_dense_key(product_members(clean, fee_codes), ["stock_code"], "product_key", start)
    return keyed.select("product_key", "stock_code", "description", "is_physical")
