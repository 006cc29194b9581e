"""Input tables of the jobs, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import views as V
from starloom.operators.cleaning import clean_invoice_lines
from starloom.sources.tables import read_input

INVOICE_LINES = "invoice_lines"


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw invoice lines: src_order, src_file and the eight text export columns."""
    return read_input(spark, folder, INVOICE_LINES)


def clean_lines(spark: SparkSession, folder: str, strict: bool = True, keep=()) -> DataFrame:
    return clean_invoice_lines(invoice_lines(spark, folder), strict=strict, keep=keep)


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return V.sales_view(clean_lines(spark, folder))


def fees(spark: SparkSession, folder: str) -> DataFrame:
    return V.fee_view(clean_lines(spark, folder))


def adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return V.adjustment_view(clean_lines(spark, folder))


def stored_dimension(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A dimension stored by an earlier load (dw_customer, dw_product, dw_country, dw_date)."""
    return read_input(spark, folder, name)
