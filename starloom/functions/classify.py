"""Classifiers and predicates that route lines to the three facts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.rules import (
    ADJUSTMENT_KEYWORDS,
    DISCOUNT_CODE,
    FEE_CODES,
    FEE_TYPE_BY_CODE,
    MONEY_SCALE,
    OTHER_ADJUSTMENT_TYPE,
    OTHER_FEE_TYPE,
    WRITE_OFF_CODE,
    WRITE_OFF_TYPE,
)


def is_fee_code(code: Column, fee_codes=FEE_CODES) -> Column:
    return F.coalesce(code.isin(list(fee_codes)), F.lit(False))


def is_physical(code: Column, fee_codes=FEE_CODES) -> Column:
    """Physical goods: every stock code except the fee codes (so 'B' and 'post' are physical)."""
    return ~is_fee_code(code, fee_codes)


def is_cancelled(invoice_no: Column) -> Column:
    """Cancellation: the untrimmed invoice number starts with a capital C."""
    return F.coalesce(invoice_no.startswith("C"), F.lit(False))


def in_sales(unit_price: Column, physical: Column) -> Column:
    """Sales route: a positive price on a physical product (null price is not routed)."""
    return F.coalesce((unit_price > 0) & physical, F.lit(False))


def in_fees(code: Column, fee_codes=FEE_CODES) -> Column:
    """Fee route: a fee code at any price."""
    return is_fee_code(code, fee_codes)


def in_adjustments(unit_price: Column, code: Column) -> Column:
    """Adjustment route: a zero price, or the write-off code at any price."""
    return F.coalesce(unit_price == 0, F.lit(False)) | F.coalesce(code == WRITE_OFF_CODE, F.lit(False))


def fee_type(code: Column) -> Column:
    expr = None
    for c, label in FEE_TYPE_BY_CODE.items():
        expr = F.when(code == c, label) if expr is None else expr.when(code == c, label)
    return expr.otherwise(OTHER_FEE_TYPE)


def fee_quantity(code: Column, quantity: Column) -> Column:
    """Discount lines are forced negative: a positive quantity on the discount code is negated."""
    return F.when((code == DISCOUNT_CODE) & (quantity > 0), -quantity).otherwise(quantity)


def adjustment_type(code: Column, description: Column) -> Column:
    """Write-offs by code, then keyword substrings of the line's own description, first match wins."""
    expr = F.when(code == WRITE_OFF_CODE, WRITE_OFF_TYPE)
    for keyword, label in ADJUSTMENT_KEYWORDS:
        expr = expr.when(description.contains(keyword), label)
    return expr.otherwise(OTHER_ADJUSTMENT_TYPE)


def money(col: Column, precision: int) -> Column:
    """Round to two places, half away from zero, into decimal(precision, 2)."""
    return col.cast(f"decimal({precision},{MONEY_SCALE})")


def try_money(col: Column, precision: int) -> Column:
    """As money, but null instead of an error when the value does not fit."""
    return col.try_cast(f"decimal({precision},{MONEY_SCALE})")
