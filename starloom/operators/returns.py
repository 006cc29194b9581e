"""Matching returned lines with the sales they undo.

The sale of a return is the latest earlier one of the same customer and product with at least
as many units.  A join on customer and product would compare every return with every earlier
sale, and a plain as-of join cannot ask for the units.  So the condition on units becomes an
equality: the numbers from ``units`` on are cut into ranges whose length is a power of two, one
for each zero bit of ``units - 1``, and a sale lies in one range for each one bit of its quantity.
Return and sale meet in exactly one range if the sale is large enough, and a running window over
each range remembers the latest sale.  Most quantities are small, so a sale takes few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.sources.workspace import stage_parquet

#: Bits of a quantity.
BITS = 31


def _in_ranges(lines: DataFrame, number: Column, found: int) -> DataFrame:
    """A row for each bit of ``number`` that is ``found``, with the range (bit, start) it stands for."""
    bits = lines.withColumn("number", number).withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))))
    above = F.call_function("shiftright", F.col("number"), F.col("bit"))
    return bits.withColumn("start", above + (1 - found)).filter(above.bitwiseAND(F.lit(1)) == found).drop("number")


def match_returns(sales: DataFrame) -> DataFrame:
    """One row for each returned line of ``sales``, with its sale if there is one.

    ``sales`` holds src_order (unique), invoice_no, customer_id, stock_code, quantity, invoice_ts
    and is_cancelled.  A return is cancelled and has a negative quantity.  Among sales at the same
    time the largest src_order counts; a sale may serve several returns.  Columns: src_order,
    invoice_no, units, sale_src_order, sale_invoice_no, days_to_return.
    """
    quantity = F.col("quantity").cast("bigint")
    returned = F.col("is_cancelled") & (quantity < 0)
    lines = sales.filter(returned | (~F.col("is_cancelled") & (quantity > 0))).select(
        "src_order", "invoice_no", "customer_id", "stock_code", "invoice_ts", returned.alias("returned"), F.abs(quantity).alias("units")
    )
    # returns and sales are read apart: clean the lines once
    lines = stage_parquet(lines, "sales-and-returns")
    asked = lines.filter("returned")
    # products a customer never returned need no ranges
    sold = lines.filter("not returned").join(asked.select("customer_id", "stock_code").distinct(), ["customer_id", "stock_code"], "left_semi")
    dealt = _in_ranges(asked, F.col("units") - 1, 0).unionByName(_in_ranges(sold, F.col("units"), 1))
    so_far = Window.partitionBy("customer_id", "stock_code", "bit", "start").orderBy("invoice_ts", "returned", "src_order").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    sale = F.when(~F.col("returned"), F.struct("invoice_ts", F.col("src_order").alias("sale"), F.col("invoice_no").alias("sale_invoice")))
    latest = dealt.withColumn("found", F.last(sale, ignorenulls=True).over(so_far)).filter("returned and found is not null")
    best = latest.groupBy("src_order").agg(F.max("found").alias("found"))
    return asked.join(best, "src_order", "left").select(
        "src_order", "invoice_no", "units", F.col("found.sale").alias("sale_src_order"),
        F.col("found.sale_invoice").alias("sale_invoice_no"),
        F.datediff(F.to_date("invoice_ts"), F.to_date("found.invoice_ts")).alias("days_to_return"),
    )
