"""Typing and normalising raw invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import cleaning as C
from starloom.functions.text import null_if_token
from starloom.rules import DATE_LAYOUTS, NULL_TOKENS
from starloom.schemas import RAW_COLUMNS


def nullify_tokens(raw: DataFrame, tokens=NULL_TOKENS, columns=RAW_COLUMNS) -> DataFrame:
    """Empty fields and exact null tokens become null in the export columns."""
    return raw.withColumns({c: null_if_token(F.col(c), tokens) for c in columns})


def clean_invoice_lines(raw: DataFrame, strict: bool = True, keep=(), tokens=NULL_TOKENS,
                        layouts=DATE_LAYOUTS) -> DataFrame:
    """Type and normalise every raw line; nothing is dropped and repeats stay.

    ``raw`` has ``src_order`` and the eight text export columns.  Output columns:
    src_order, invoice_no (unchanged), stock_code and country (stripped, case kept, 'nan'
    when null), description (stripped, upper case, 'UNKNOWN' when null), quantity (int),
    invoice_ts (timestamp_ntz), unit_price (decimal(18,6)), customer_id (integer text,
    '-1' for guests) and total_amount (exact quantity x price).

    With ``strict`` an unparseable InvoiceDate or a non-numeric CustomerID fails the job
    when the column is computed; otherwise they come out as null for validation, prices keep
    up to 22 digits before the point for range checks, and ``unreadable_price`` marks lines
    with a price that is no number.
    ``keep`` names extra raw columns to carry along (for example ``src_file``),
    and ``layouts`` the forms that dates may have, the first that fits counting.
    """
    # Each step is its own projection so that values read by several expressions (the
    # date's digit groups, the parsed date, quantity and price) are computed once per row.
    r = nullify_tokens(raw, tokens).withColumn("_date_parts", C.date_parts(F.col("InvoiceDate")))
    typed = r.select(
        F.col("src_order").cast("long").alias("src_order"),
        F.col("InvoiceNo").alias("invoice_no"),
        C.normalize_code(F.col("StockCode")).alias("stock_code"),
        C.normalize_description(F.col("Description")).alias("description"),
        C.parse_quantity(F.col("Quantity")).alias("quantity"),
        C.invoice_ts_from_parts(F.col("InvoiceDate"), F.col("_date_parts"), layouts).alias("invoice_ts"),
        C.parse_price(F.col("UnitPrice"), 18 if strict else 28).alias("unit_price"),
        C.normalize_customer_id(F.col("CustomerID")).alias("customer_id"),
        C.normalize_code(F.col("Country")).alias("country"),
        *[F.col(c) for c in keep],
        *([F.col("InvoiceDate").alias("_raw_date"), F.col("CustomerID").alias("_raw_customer")] if strict else []),
        F.col("UnitPrice").isNotNull().alias("_has_price"),
    )
    ts, customer = F.col("invoice_ts"), F.col("customer_id")
    if strict:
        ts = F.when(
            ts.isNull(),
            F.raise_error(F.concat(F.lit("unparseable InvoiceDate at src_order "),
                                   F.col("src_order").cast("string"), F.lit(": "),
                                   F.coalesce(F.col("_raw_date"), F.lit("<null>")))),
        ).otherwise(ts)
        customer = F.when(
            customer.isNull(),
            F.raise_error(F.concat(F.lit("CustomerID is not a number at src_order "),
                                   F.col("src_order").cast("string"), F.lit(": "), F.col("_raw_customer"))),
        ).otherwise(customer)
    return typed.select(
        "src_order", "invoice_no", "stock_code", "description", "quantity",
        ts.alias("invoice_ts"), "unit_price", customer.alias("customer_id"), "country",
        C.line_total(F.col("quantity"), F.col("unit_price")).alias("total_amount"),
        *([] if strict else [(F.col("_has_price") & F.col("unit_price").isNull()).alias("unreadable_price")]),
        *[F.col(c) for c in keep],
    )
