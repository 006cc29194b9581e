"""One wide table of sales with readable labels, which dashboards query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.dates import time_of_day
from starloom.schemas import AMOUNT, BOOL, INT, LONG, PRICE, STR, TableSpec
from starloom.sources.tables import read_table, write_table

_COLUMNS = {
    "sales_key": LONG, "invoice_no": STR, "date": T.DateType(), "year": INT, "month": INT, "day_of_week": INT, "time_of_day": STR,
    "customer_id": STR, "customer_country": STR, "stock_code": STR, "description": STR, "country_name": STR,
    "quantity": INT, "unit_price": PRICE, "total_amount": AMOUNT, "is_cancelled": BOOL,
}
DASHBOARD_SALES = TableSpec("dashboard_sales", T.StructType([T.StructField(*c) for c in _COLUMNS.items()]), "sales_key")


def labelled_sales(sales: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame, countries: DataFrame) -> DataFrame:
    """Every row of the sales fact with the labels behind its keys.

    A key without a stored row leaves its labels null, and the sale stays.  A dimension that
    breaks its rule and stores a key twice gives one of its rows, so no sale is doubled.
    """
    def labels(dimension: DataFrame, key: str, **named: str) -> DataFrame:
        picked = dimension.groupBy(key).agg(F.min(F.struct(*named.values())).alias("_row"))
        return picked.select(key, *[F.col(f"_row.{column}").alias(name) for name, column in named.items()])

    joined = (
        sales.join(labels(dates, "date_key", date="date", year="year", month="month", day_of_week="day_of_week"), "date_key", "left")
        .join(labels(customers, "customer_key", customer_id="customer_id", customer_country="country_name"), "customer_key", "left")
        .join(labels(products, "product_key", stock_code="stock_code", description="description"), "product_key", "left")
        .join(labels(countries, "country_key", country_name="country_name"), "country_key", "left")
    )
    return joined.withColumn("time_of_day", time_of_day(F.col("time_key"))).select(*_COLUMNS)


def publish_dashboard_dataset(spark: SparkSession, warehouse: str) -> DataFrame:
    """Replace the table ``dashboard_sales`` of the warehouse and read it back.

    Queries that began before see the earlier dataset to their end, later ones the new one.
    """
    tables = (read_table(spark, warehouse, name) for name in ("fact_sales", "dim_date", "dim_customer", "dim_product", "dim_country"))
    write_table(labelled_sales(*tables), warehouse, DASHBOARD_SALES)
    return read_table(spark, warehouse, DASHBOARD_SALES)
