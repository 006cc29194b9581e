"""Column expressions that type and normalise raw invoice-line values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import strip
from starloom.rules import DATE_LAYOUTS, GUEST_CUSTOMER_ID, MISSING_TEXT, UNKNOWN_DESCRIPTION

def customer_number(col: Column) -> Column:
    """The customer number truncated toward zero as integer text; null if absent or not a number."""
    return col.try_cast("decimal(38,10)").try_cast("bigint").cast("string")


def normalize_customer_id(col: Column, guest_id: str = GUEST_CUSTOMER_ID) -> Column:
    """Guests (null) become the shared guest id; others their integer text ('17850.0' -> '17850')."""
    return F.when(col.isNull(), F.lit(guest_id)).otherwise(customer_number(col))


def normalize_description(col: Column, unknown: str = UNKNOWN_DESCRIPTION) -> Column:
    """Null becomes UNKNOWN; else stripped and upper-cased (full Unicode mapping)."""
    return F.when(col.isNull(), F.lit(unknown)).otherwise(F.upper(strip(col)))


def normalize_code(col: Column, missing: str = MISSING_TEXT) -> Column:
    """Stock codes and countries: stripped, case kept; null becomes the missing-text sentinel."""
    return F.when(col.isNull(), F.lit(missing)).otherwise(strip(col))


def parse_quantity(col: Column) -> Column:
    """Signed integer quantity, null when it is not an integer in the int range."""
    return col.try_cast("int")


def parse_price(col: Column, digits: int = 18) -> Column:
    """Exact decimal unit price, null when absent, not a number or longer than ``digits``."""
    return col.try_cast(f"decimal({digits},6)")


def date_parts(col: Column) -> Column:
    """The digit groups of a raw InvoiceDate, as an array of text."""
    return F.split(F.trim(col), r"[^0-9]+")


_DATE_FIELDS = re.compile(r"yyyy|MM?|dd?|HH?|mm|ss")


def layout_pattern(layout: str) -> tuple[str, list[str]]:
    """A date layout as a regular expression, and the field that each digit group holds.

    One letter stands for one or two digits, several for exactly as many.
    """
    fields = [name[0] for name in _DATE_FIELDS.findall(layout)]
    digits = _DATE_FIELDS.sub(lambda f: r"\d{1,2}" if len(f[0]) == 1 else rf"\d{{{len(f[0])}}}", re.sub(r"[.*+?^$()|\\]", r"\\\g<0>", layout))
    # brackets left in the pattern are those of optional parts
    return "^" + digits.replace("[", "(?:").replace("]", ")?") + "$", fields


def invoice_ts_from_parts(text: Column, parts: Column, layouts=DATE_LAYOUTS) -> Column:
    """Wall-clock invoice time without a zone under the first layout that fits, or null.

    A layout fits if the text has its form and is a valid date; a time that is left out is
    midnight.  Built from the digit groups with try_make_timestamp_ntz, so no session time zone
    or daylight-saving gap can move a value.  ``text`` is the raw value, ``parts`` its
    ``date_parts``; pass them as columns computed once, since every layout reads them.
    """
    trimmed, found = F.trim(text), []
    for layout in layouts:
        pattern, fields = layout_pattern(layout)

        def field(name: str) -> Column:
            value = F.get(parts, F.lit(fields.index(name))).try_cast("int") if name in fields else F.lit(None).cast("int")
            return value if name in "yMd" else F.coalesce(value, F.lit(0))

        found.append(F.when(trimmed.rlike(pattern), F.try_make_timestamp_ntz(*[field(name) for name in "yMdHms"])))
    return F.coalesce(*found)


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Signed quantity times the exact, unrounded unit price (decimal(29,6))."""
    return quantity.cast("decimal(10,0)") * unit_price
