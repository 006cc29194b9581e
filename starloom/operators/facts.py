"""Key mapping and routing of lines into the sales, fee and adjustment facts.

The three routes are independent filters, not a partition: a free fee line is both a fee
and an adjustment, a priced write-off both a sale and an adjustment, and a negative or
null price on an ordinary product reaches no fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions import classify as K
from starloom.functions.cleaning import line_total
from starloom.functions.dates import date_key, time_key
from starloom.operators.keys import broadcast_up_to, bucket_width, flagged_ranks, number_flagged, with_rank
from starloom.sources.workspace import ORDERED_ROWS, discard, stage_parquet
from starloom.rules import FEE_CODES, TOTAL_AMOUNT_PRECISION, UNIT_PRICE_PRECISION


def route_flags(df: DataFrame, physical: Column | None = None, fee_codes=FEE_CODES) -> DataFrame:
    """Add in_sales, in_fees, in_adjustments and in_none.

    ``physical`` defaults to the code rule (not a fee code); a warehouse load passes the
    stored product flag instead.
    """
    code, price = F.col("stock_code"), F.col("unit_price")
    phys = K.is_physical(code, fee_codes) if physical is None else physical
    return (
        df.withColumn("in_sales", K.in_sales(price, phys))
        .withColumn("in_fees", K.in_fees(code, fee_codes))
        .withColumn("in_adjustments", K.in_adjustments(price, code))
        .withColumn("in_none", ~(F.col("in_sales") | F.col("in_fees") | F.col("in_adjustments")))
    )


def route_facts_summary(clean: DataFrame) -> DataFrame:
    """Which of the three facts every cleaned line reaches."""
    return route_flags(clean).select("src_order", "in_sales", "in_fees", "in_adjustments", "in_none")


BROADCAST_ROWS_CONF = "starloom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 8_000_000


def _dedup_dim(dim: DataFrame, business: str, key: str, extra: dict | None = None) -> DataFrame:
    """One row per business key; a key stored twice resolves to its smaller surrogate key."""
    aggs = [F.min(key).alias(key)]
    for name, col in (extra or {}).items():
        aggs.append(F.min_by(col, F.col(key)).alias(name))
    return dim.groupBy(business).agg(*aggs)


def map_surrogate_keys(clean: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                       dim_country: DataFrame) -> DataFrame:
    """Attach customer, product and country keys, the product flag, date key and hour key.

    Lookups match the line's own customer_id, stock_code and country.  They are left
    joins on many-to-one keys, so the row count never changes.  A dimension of up to
    ``starloom.broadcastRows`` rows (8 million by default) is sent to the lines, which are many
    more and stay where they are; a larger one is sort-merged with skew splitting, which covers
    hot keys such as the shared guest id.
    """
    most = int(clean.sparkSession.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))

    def lookup(dim: DataFrame, business: str, key: str, extra: dict | None = None) -> DataFrame:
        return broadcast_up_to(_dedup_dim(dim, business, key, extra), most)

    countries = lookup(dim_country.withColumnRenamed("country_name", "country"), "country", "country_key")
    customers = lookup(dim_customer, "customer_id", "customer_key")
    products = lookup(dim_product, "stock_code", "product_key",
                      {"is_physical": F.coalesce(F.col("is_physical"), F.lit(False))})
    ts = F.col("invoice_ts")
    return (
        clean.join(countries, "country", "left")
        .join(customers, "customer_id", "left")
        .join(products, "stock_code", "left")
        .withColumn("date_key", date_key(ts))
        .withColumn("time_key", time_key(ts))
    )


def mapped_lines(mapped: DataFrame) -> DataFrame:
    """The key-mapping result in its published shape (unrounded measures)."""
    return mapped.select(
        "src_order", "invoice_no", "customer_key", "product_key", "country_key", "date_key", "time_key",
        "quantity", "unit_price", "total_amount", "is_physical",
    )


# Fact rows from routed lines ------------------------------------------------------------

def sales_columns() -> list[Column]:
    return [
        F.col("invoice_no"),
        F.col("customer_key"),
        F.col("product_key"),
        F.col("date_key"),
        F.col("time_key"),
        F.col("country_key"),
        F.col("quantity"),
        K.money(F.col("unit_price"), UNIT_PRICE_PRECISION).alias("unit_price"),
        K.money(F.col("total_amount"), TOTAL_AMOUNT_PRECISION).alias("total_amount"),
        K.is_cancelled(F.col("invoice_no")).alias("is_cancelled"),
    ]


def fee_measures(df: DataFrame) -> DataFrame:
    """Fee lines with the discount sign rule applied and the total recomputed."""
    q = K.fee_quantity(F.col("stock_code"), F.col("quantity"))
    return df.withColumn("quantity", q).withColumn(
        "total_amount", F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    )


def fee_columns() -> list[Column]:
    return [
        F.col("invoice_no"),
        F.col("customer_key"),
        F.col("product_key"),
        F.col("date_key"),
        F.col("time_key"),
        F.col("country_key"),
        F.col("quantity"),
        K.money(F.col("unit_price"), UNIT_PRICE_PRECISION).alias("unit_price"),
        K.money(F.col("total_amount"), TOTAL_AMOUNT_PRECISION).alias("total_amount"),
        K.fee_type(F.col("stock_code")).alias("fee_type"),
    ]


def adjustment_columns() -> list[Column]:
    return [
        F.col("invoice_no"),
        F.col("product_key"),
        F.col("date_key"),
        F.col("time_key"),
        F.col("quantity"),
        K.money(F.col("unit_price"), UNIT_PRICE_PRECISION).alias("unit_price"),
        K.money(F.col("total_amount"), TOTAL_AMOUNT_PRECISION).alias("total_amount"),
        K.adjustment_type(F.col("stock_code"), F.col("description")).alias("adjustment_type"),
    ]


ROWS_PER_BUCKET_CONF = "starloom.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 4_000_000


class RoutedLines:
    """Key-mapped lines routed to the three facts and staged once for all of them.

    Each fact's key numbers its rows 1, 2, 3, ... in src_order.  The key joins run once: their
    result is written with what the facts read, while every line is counted and checked on the
    way.  A line's number is looked up in a table of bits, so lines are neither sorted nor moved.
    Only where src_order is missing or repeated, lines are sorted in buckets of consecutive values,
    which hold at most ``starloom.rowsPerBucket`` of them (4 million by default).
    """

    FLAGS = {"sales": "in_sales", "fees": "in_fees", "adjustments": "in_adjustments"}
    KEYS = {"sales": "sales_key", "fees": "fee_key", "adjustments": "adj_key"}
    FACT_INPUTS = ("src_order", "invoice_no", "customer_key", "product_key", "country_key", "date_key", "time_key",
                   "quantity", "unit_price")

    def __init__(self, mapped: DataFrame, fee_codes=FEE_CODES, checks: dict[str, Column] | None = None,
                 rows_per_bucket: int | None = None, bounds_from: DataFrame | None = None, carry=()):
        spark = mapped.sparkSession
        self._most = rows_per_bucket or int(spark.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))
        routed = route_flags(mapped, physical=F.coalesce(F.col("is_physical"), F.lit(False)), fee_codes=fee_codes)
        counted = Observation()
        broken = [F.count(F.when(rule, True)).alias(name) for name, rule in (checks or {}).items()]
        # sales, by far the most lines, read neither the code nor the description
        typed = F.col("in_fees") | F.col("in_adjustments")
        self.staged = stage_parquet(
            routed.observe(counted, F.count(F.lit(1)).alias("lines"), *broken)
            .filter(F.col("in_sales") | typed)
            .select(*self.FACT_INPUTS, F.when(typed, F.col("stock_code")).alias("stock_code"),
                    F.when(F.col("in_adjustments"), F.col("description")).alias("description"),
                    *carry, *self.FLAGS.values()),
            "routed-lines", ORDERED_ROWS,
        )
        self._broken = dict(counted.get)
        self.input_lines = self._broken.pop("lines")
        self.carry = tuple(carry)
        self._bounds_from = self.staged if bounds_from is None else bounds_from
        self._ranks: dict[str, DataFrame | None] = {}

    def check_totals(self) -> dict[str, int]:
        """Lines breaking each rule passed as ``checks``, counted while the lines were staged."""
        return self._broken

    def discard(self) -> None:
        """Delete the staged lines and ranks; no fact can be computed any more."""
        for staged in (self.staged, *self._ranks.values()):
            if staged is not None:
                discard(staged)

    def rows(self, fact: str, start: int = 1) -> DataFrame:
        """The staged lines of one fact, numbered from ``start``."""
        flag, key = self.FLAGS[fact], self.KEYS[fact]
        if fact not in self._ranks:
            self._ranks[fact] = flagged_ranks(self.staged, flag, "src_order")
        lines = self.staged.filter(F.col(flag)).withColumn(
            "total_amount", line_total(F.col("quantity"), F.col("unit_price")))
        if self._ranks[fact] is not None:
            return with_rank(lines, self._ranks[fact], "src_order", key, start)
        low, width = bucket_width(self._bounds_from, "src_order", self._most)
        # lines without an order come first
        bucket = F.coalesce(F.floor((F.col("src_order") - F.lit(low)) / F.lit(width)), F.lit(0)).cast("long")
        numbered = number_flagged(lines.withColumn("_bucket", bucket), "_bucket", "src_order", {flag: key})
        return numbered.drop("_bucket").withColumn(key, F.col(key) + (start - 1))

    def fact_sales(self, start: int = 1) -> DataFrame:
        return self.rows("sales", start).select(F.col("sales_key"), *sales_columns(), *self.carry)

    def fact_invoice_fees(self, start: int = 1) -> DataFrame:
        return fee_measures(self.rows("fees", start)).select(F.col("fee_key"), *fee_columns(), *self.carry)

    def fact_inventory_adjustments(self, start: int = 1) -> DataFrame:
        return self.rows("adjustments", start).select(F.col("adj_key"), *adjustment_columns(), *self.carry)

    def facts(self, starts: dict[str, int] | None = None) -> dict[str, DataFrame]:
        """The three facts; ``starts`` gives each fact's first key (default 1)."""
        starts = starts or {}
        return {
            "fact_sales": self.fact_sales(starts.get("fact_sales", 1)),
            "fact_invoice_fees": self.fact_invoice_fees(starts.get("fact_invoice_fees", 1)),
            "fact_inventory_adjustments": self.fact_inventory_adjustments(starts.get("fact_inventory_adjustments", 1)),
        }
