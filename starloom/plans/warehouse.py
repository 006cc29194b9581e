"""Warehouse loads: full rebuild, incremental insert-only merge, fact reload, monthly backfill.

Every load validates the input and every table rule before its first write; a failed
validation raises ``LoadValidationError`` and leaves the stored tables as they were.  All tables
that a load writes become visible together, as one version of the warehouse.  The cleaned,
key-mapped lines are staged once in src_order and feed all three facts.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions import classify as K
from starloom.operators import dimensions as D
from starloom.operators import merge as M
from starloom.operators.cleaning import clean_invoice_lines
from starloom.operators.facts import RoutedLines, map_surrogate_keys
from starloom.rules import FEE_CODES, TEXT_LIMITS, TOTAL_AMOUNT_PRECISION, UNIT_PRICE_PRECISION
from starloom.schemas import DIMENSIONS, FACTS, TABLES
from starloom.sources.tables import NextVersion, read_table, write_table
from starloom.sources.workspace import ORDERED_ROWS, discard, stage, stage_parquet


log = logging.getLogger(__name__)


class LoadValidationError(RuntimeError):
    """The input or a table to be written breaks a warehouse rule; nothing was written."""


ALL_FACTS = ("fact_sales", "fact_invoice_fees", "fact_inventory_adjustments")


@dataclass
class Star:
    """The tables of one load, ready to validate and write."""

    dims: dict[str, DataFrame]
    routed: RoutedLines
    names: tuple[str, ...] = ALL_FACTS

    @cached_property
    def facts(self) -> dict[str, DataFrame]:
        """The facts in ``names``, numbered when they are first asked for."""
        return {name: getattr(self.routed, name)() for name in self.names}


def _routing_checks(fee_codes, facts=ALL_FACTS) -> dict:
    """Per-line rule checks for the facts to be written, counted in the key-assignment pass.

    An unparseable date or non-numeric customer fails any load; the other rules apply to
    the lines that reach one of ``facts``.
    """
    s = F.col("in_sales") if "fact_sales" in facts else F.lit(False)
    f = F.col("in_fees") if "fact_invoice_fees" in facts else F.lit(False)
    a = F.col("in_adjustments") if "fact_inventory_adjustments" in facts else F.lit(False)
    routed = s | f | a
    price, total, qty = F.col("unit_price"), F.col("total_amount"), F.col("quantity")
    fee_total = K.fee_quantity(F.col("stock_code"), qty).cast("decimal(10,0)") * price
    too_big_price = K.try_money(price, UNIT_PRICE_PRECISION).isNull() & price.isNotNull()
    return {
        "unparseable InvoiceDate": F.col("invoice_ts").isNull(),
        "UnitPrice is not a number": F.col("unreadable_price"),
        "CustomerID is not a number": F.col("customer_id").isNull(),
        "routed line without invoice_no": routed & F.col("invoice_no").isNull(),
        "routed line without quantity": routed & qty.isNull(),
        "fee or adjustment line without unit_price": (f | a) & price.isNull(),
        "invoice_no longer than declared": routed & (F.length("invoice_no") > TEXT_LIMITS["invoice_no"]),
        "unit_price out of range": routed & too_big_price,
        "total_amount out of range": ((s | a) & total.isNotNull() & K.try_money(total, TOTAL_AMOUNT_PRECISION).isNull())
        | (f & fee_total.isNotNull() & K.try_money(fee_total, TOTAL_AMOUNT_PRECISION).isNull()),
        "unresolved customer_key": (s | f) & F.col("customer_key").isNull(),
        "unresolved product_key": routed & F.col("product_key").isNull(),
        "unresolved country_key": (s | f) & F.col("country_key").isNull(),
    }


def dimension_problems(dims: dict[str, DataFrame]) -> list[str]:
    """Nulls in required columns, repeated keys and over-long text in the dimensions to write.

    All tables are checked in one job: each contributes one row of counts.
    """
    frames = []
    for name, df in dims.items():
        spec = TABLES[name]
        checks = [(f"null {c}", F.count_if(F.col(c).isNull())) for c in spec.required]
        checks += [(f"too long {c}", F.count_if(F.length(c) > TEXT_LIMITS[c])) for c in spec.columns if c in TEXT_LIMITS]
        checks += [(f"repeated {spec.primary_key}", F.count(F.lit(1)) - F.countDistinct(spec.primary_key))]
        if spec.business_key:
            checks.append((f"repeated {spec.business_key}",
                           F.count(F.col(spec.business_key)) - F.countDistinct(spec.business_key)))
        frames.append(df.agg(F.array(*[F.struct(F.lit(f"{name}: {label}").alias("problem"),
                                                 agg.cast("long").alias("rows")) for label, agg in checks]).alias("c")))
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f)
    found = merged.select(F.explode("c").alias("c")).select("c.*").filter(F.col("rows") > 0).collect()
    return [f"{r['problem']} ({r['rows']} rows)" for r in found]


def raise_if(problems: list[str]) -> None:
    if problems:
        raise LoadValidationError("load rejected, no table changed: " + "; ".join(problems))


def build_star(spark: SparkSession, clean: DataFrame, dims: dict[str, DataFrame], fee_codes=FEE_CODES,
               facts=ALL_FACTS, carry=()) -> Star:
    """Map keys against ``dims``, stage the lines and validate the rules of ``facts``.

    ``carry`` names extra line columns kept on the fact rows (for example a load month).
    """
    mapped = map_surrogate_keys(clean, dims["dim_customer"], dims["dim_product"], dims["dim_country"])
    routed = RoutedLines(mapped, fee_codes, checks=_routing_checks(fee_codes, facts), bounds_from=clean,
                         carry=carry)
    log.info("%d invoice lines read", routed.input_lines)
    problems = [f"{v} lines: {k}" for k, v in routed.check_totals().items() if v]
    raise_if(problems)
    return Star(dims, routed, tuple(facts))


def observed_write(version: NextVersion, df: DataFrame, name: str, mode: str, amount: bool) -> tuple[int, Decimal | None]:
    """Write a table of ``version``; returns its new rows and, if asked for, their total amount."""
    obs = Observation(f"write_{name}")
    metrics = [F.count(F.lit(1)).alias("rows")]
    if amount:
        metrics.append(F.sum("total_amount").alias("amount"))
    version.write(df.observe(obs, *metrics), name, mode)
    got = obs.get
    return got["rows"], got.get("amount") if amount else None


def discard_staged(clean: DataFrame, star: Star) -> None:
    """Delete a load's staged lines once its tables are written."""
    star.routed.discard()
    discard(clean)


REPORT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_written", T.LongType()),
     T.StructField("amount_total", T.DecimalType(22, 2))]
)


def full_load(spark: SparkSession, raw: DataFrame, warehouse: str, fee_codes=FEE_CODES) -> DataFrame:
    """Rebuild all eight tables from raw lines; returns (table_name, rows_written, amount_total).

    Dimensions are derived from the lines, keys are dense and deterministic, so a rerun or a
    restart after a failure writes identical tables.
    """
    clean = stage_parquet(clean_invoice_lines(raw, strict=False), "clean-lines", ORDERED_ROWS)
    dims = {
        "dim_date": stage(D.dim_date(clean)),
        "dim_time": D.dim_time(spark),
        "dim_country": D.dim_country(clean),
        "dim_customer": D.dim_customer(clean),
        "dim_product": D.dim_product(clean, fee_codes=fee_codes),
    }
    star = build_star(spark, clean, dims, fee_codes)
    raise_if(dimension_problems(dims))
    report = []
    with NextVersion(spark, warehouse, fresh=True) as version:
        for spec in DIMENSIONS:
            rows, _ = observed_write(version, dims[spec.name], spec.name, "overwrite", False)
            report.append((spec.name, rows, None))
        for spec in FACTS:
            rows, amount = observed_write(version, star.facts[spec.name], spec.name, "overwrite", True)
            report.append((spec.name, rows, amount if amount is not None else Decimal("0.00")))
    discard_staged(clean, star)
    return spark.createDataFrame(report, REPORT_SCHEMA)


def reload_facts(spark: SparkSession, raw: DataFrame, warehouse: str, fee_codes=FEE_CODES) -> DataFrame:
    """Replace the three facts with a new load of ``raw`` (keys restart at 1); dimensions untouched.

    Lines look up the stored keys, as ``incremental_load`` does; a line whose customer, product
    or country is not stored fails the load before any fact is emptied.
    Returns (table_name, rows_loaded, amount_total).
    """
    clean = stage_parquet(clean_invoice_lines(raw, strict=False), "clean-lines", ORDERED_ROWS)
    report = []
    with NextVersion(spark, warehouse) as version:
        star = build_star(spark, clean, stored_dims(spark, warehouse), fee_codes)
        for spec in FACTS:
            rows, amount = observed_write(version, star.facts[spec.name], spec.name, "overwrite", True)
            report.append((spec.name, rows, amount if amount is not None else Decimal("0.00")))
    discard_staged(clean, star)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows_loaded", T.LongType()),
                           T.StructField("amount_total", T.DecimalType(22, 2))])
    return spark.createDataFrame(report, schema)


def stored_dims(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Stored dimensions; only a table that does not exist reads as empty."""
    return {spec.name: read_table(spark, warehouse, spec, missing_ok=True) for spec in DIMENSIONS}


def new_dimension_rows(spark: SparkSession, clean: DataFrame, stored: dict[str, DataFrame],
                       fee_codes=FEE_CODES) -> dict[str, DataFrame]:
    """New members of every dimension, keyed after the stored maxima and staged."""
    return {
        "dim_date": stage(M.new_dates(clean, stored["dim_date"])),
        "dim_time": stage(M.new_hours(spark, stored["dim_time"])),
        "dim_country": M.new_countries(clean, stored["dim_country"]),
        "dim_customer": M.new_customers(clean, stored["dim_customer"]),
        "dim_product": M.new_products(clean, stored["dim_product"], fee_codes),
    }


def extend_star(spark: SparkSession, clean: DataFrame, stored: dict[str, DataFrame],
                fee_codes=FEE_CODES) -> tuple[Star, dict[str, DataFrame]]:
    """The lines mapped to the stored dimensions and their new members, and these members."""
    new_rows = new_dimension_rows(spark, clean, stored, fee_codes)
    raise_if(dimension_problems(new_rows))
    return build_star(spark, clean, {name: M.merged(stored[name], new_rows[name]) for name in stored}, fee_codes), new_rows


INCREMENTAL_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_added", T.LongType()),
     T.StructField("rows_total", T.LongType())]
)


def incremental_load(spark: SparkSession, raw: DataFrame, warehouse: str, fee_codes=FEE_CODES) -> DataFrame:
    """Insert unseen dimension members with continuing keys, then truncate and reload the facts.

    Stored dimension rows are never changed.  Lines look up stored keys (a business key
    stored twice uses its smaller key; a null stored is_physical counts as not physical).
    Returns (table_name, rows_added, rows_total).
    """
    clean = stage_parquet(clean_invoice_lines(raw, strict=False), "clean-lines", ORDERED_ROWS)
    report = []
    with NextVersion(spark, warehouse) as version:
        stored = stored_dims(spark, warehouse)
        star, new_rows = extend_star(spark, clean, stored, fee_codes)
        for spec in DIMENSIONS:
            before = stored[spec.name].count()
            added, _ = observed_write(version, new_rows[spec.name], spec.name, "append", False)
            report.append((spec.name, added, before + added))
        for spec in FACTS:
            rows, _ = observed_write(version, star.facts[spec.name], spec.name, "overwrite", True)
            report.append((spec.name, rows, rows))
    discard_staged(clean, star)
    return spark.createDataFrame(report, INCREMENTAL_SCHEMA)


def read_warehouse(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, warehouse, name) for name in TABLES}


_NEW_ROWS = {
    "dim_country": lambda spark, clean, stored, fee_codes: M.new_countries(clean, stored),
    "dim_customer": lambda spark, clean, stored, fee_codes: M.new_customers(clean, stored),
    "dim_product": lambda spark, clean, stored, fee_codes: M.new_products(clean, stored, fee_codes),
    "dim_date": lambda spark, clean, stored, fee_codes: stage(M.new_dates(clean, stored)),
    "dim_time": lambda spark, clean, stored, fee_codes: stage(M.new_hours(spark, stored)),
}


def append_new_members(spark: SparkSession, raw: DataFrame, warehouse: str, table: str,
                       fee_codes=FEE_CODES) -> DataFrame:
    """Insert-only merge of one dimension: append the unseen members of ``raw`` and read back.

    Stored rows keep their keys and values; merging the same lines again appends nothing.
    """
    clean = clean_invoice_lines(raw)
    stored = read_table(spark, warehouse, table, missing_ok=True)
    new_rows = _NEW_ROWS[table](spark, clean, stored, fee_codes)
    raise_if(dimension_problems({table: new_rows}))
    write_table(new_rows, warehouse, table, mode="append")
    return read_table(spark, warehouse, table)


def run_pipeline(spark: SparkSession, source: DataFrame, warehouse: str, keep_dimensions: bool = False,
                 fee_codes=FEE_CODES) -> DataFrame:
    """Extract, clean, build dimensions, map keys, route, validate and load, in one call.

    By default the warehouse is rebuilt from ``source`` (``full_load``); with
    ``keep_dimensions`` the stored dimensions are kept and only new members are inserted
    before the facts are reloaded (``incremental_load``).
    """
    if keep_dimensions:
        return incremental_load(spark, source, warehouse, fee_codes)
    return full_load(spark, source, warehouse, fee_codes)
