"""Text helpers shared by cleaning and profiling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.rules import NULL_TOKENS

# Unicode white space: tab to carriage return, space, next line, no-break space, ogham
# space mark, en quad to hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
UNICODE_WHITE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Python's str.strip also removes the information separators U+001C..U+001F.
STRIP_CHARS = UNICODE_WHITE + "\u001c\u001d\u001e\u001f"


def strip(col: Column) -> Column:
    """Remove Unicode white space and U+001C..U+001F at both ends (Python's str.strip).

    A character-set trim, not a regular expression, so it stays cheap per row.
    """
    return F.trim(col, F.lit(STRIP_CHARS))


def strip_white(col: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.trim(col, F.lit(UNICODE_WHITE))


def is_null_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """True when the raw value is exactly one of the null tokens."""
    return col.isin(list(tokens))


def null_if_token(col: Column, tokens=NULL_TOKENS) -> Column:
    """Null for an empty value or an exact null token, else the value unchanged.

    One list for both: Spark looks up more than ten values in a set, and compares fewer one by one,
    in code that grows with every value and every use.
    """
    return F.when(col.isin("", *tokens), F.lit(None).cast("string")).otherwise(col)


def content_digest(columns) -> Column:
    """16 bytes that tell the joint content of text columns; null and empty text differ."""
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)
