"""Month-by-month backfill of the monthly export files into one warehouse, restartable.

Each delivery month (YYYY_MM in the export file name) is loaded oldest first as an
insert-only merge of that month's new dimension members plus that month's fact rows, so
after month M the warehouse holds exactly what loading months 1..M one after the other
gives.  The months' contents are computed together, as set operations: a customer,
product, country or day that is not stored is new in the first delivery month that carries
it, takes its attributes from that month's lines only, and gets its key from a dense
numbering over (first month, the dimension's own order) after the stored keys, which is what
continuing the keys month by month gives.  Fact keys continue from the stored ones, too.

Months are then published one at a time, each as one version of the warehouse that also
records the month, so a stop loses and doubles nothing, and later deliveries or other loads
can follow.  Recorded months are not read again.  If lines of a month cannot be loaded, the
months before it are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.classify import is_physical
from starloom.functions.dates import calendar_columns
from starloom.operators import merge as M
from starloom.operators.cleaning import clean_invoice_lines
from starloom.operators.keys import max_key, with_dense_key
from starloom.operators.profiling import delivery_month
from starloom.plans.warehouse import (
    LoadValidationError, build_star, dimension_problems, raise_if, stored_dims,
)
from starloom.rules import FEE_CODES, UNKNOWN_DESCRIPTION
from starloom.schemas import DIMENSIONS, FACTS, TableSpec
from starloom.sources.tables import NextVersion, read_table
from starloom.sources.workspace import ORDERED_ROWS, discard, stage, stage_parquet

MONTH = "load_month"

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("file_month", T.DateType()),
        T.StructField("lines_read", T.LongType()),
        T.StructField("sales_rows", T.LongType()),
        T.StructField("fee_rows", T.LongType()),
        T.StructField("adjustment_rows", T.LongType()),
        T.StructField("new_customers", T.LongType()),
        T.StructField("new_products", T.LongType()),
    ]
)


PROGRESS = TableSpec("load_progress", PROGRESS_SCHEMA, "file_month")


def _first_month_only(per_month: DataFrame, key: str) -> DataFrame:
    """Rows of the first month that carries each business key."""
    first = per_month.groupBy(key).agg(F.min(MONTH).alias("_first"))
    return per_month.join(first, key).filter(F.col(MONTH) == F.col("_first")).drop("_first")


def monthly_dimensions(spark: SparkSession, clean: DataFrame, stored: dict[str, DataFrame],
                       fee_codes=FEE_CODES) -> dict[str, DataFrame]:
    """Every month's members that ``stored`` lacks, keyed after it, with their ``load_month``."""
    customers = _first_month_only(
        clean.groupBy(MONTH, "customer_id").agg(F.min_by("country", "src_order").alias("country_name")), "customer_id")
    votes = clean.groupBy(MONTH, "stock_code", "description").agg(
        F.count(F.lit(1)).alias("votes"), F.min("src_order").alias("first_seen"))
    rank = F.struct((F.col("description") == UNKNOWN_DESCRIPTION).alias("unknown"), (-F.col("votes")).alias("nv"),
                    F.col("first_seen"))
    products = _first_month_only(
        votes.groupBy(MONTH, "stock_code").agg(F.min_by("description", rank).alias("description")), "stock_code"
    ).withColumn("is_physical", is_physical(F.col("stock_code"), fee_codes))
    countries = _first_month_only(
        clean.groupBy(MONTH, F.col("country").alias("country_name")).agg(F.min("src_order").alias("first_seen")),
        "country_name")
    spans = clean.groupBy(MONTH).agg(F.min("invoice_ts").alias("lo"), F.max("invoice_ts").alias("hi"))
    days = spans.select(MONTH, F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY")))
                        .alias("date")).groupBy("date").agg(F.min(MONTH).alias(MONTH))

    def keyed(members: DataFrame, table: str, business: str, key: str, order: str) -> DataFrame:
        fresh = M.new_members(members, stored[table], business)
        return with_dense_key(fresh, [MONTH, order], key, max_key(stored[table], key) + 1)

    return {
        "dim_date": stage(M.new_members(days.select(*calendar_columns(F.col("date")), MONTH), stored["dim_date"], "date_key")),
        # the hours come with the first month
        "dim_time": stage(M.new_hours(spark, stored["dim_time"]).crossJoin(clean.agg(F.min(MONTH).alias(MONTH)))),
        "dim_country": keyed(countries, "dim_country", "country_name", "country_key", "first_seen"),
        "dim_customer": keyed(customers, "dim_customer", "customer_id", "customer_key", "customer_id"),
        "dim_product": keyed(products, "dim_product", "stock_code", "product_key", "stock_code"),
    }


def completed_months(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, PROGRESS, missing_ok=True)


def unrecorded_lines(spark: SparkSession, raw: DataFrame, warehouse: str) -> DataFrame:
    """The lines of months not yet loaded, with their ``load_month``.

    The recorded months, one row each, are sent to the lines, so that no raw line is moved.
    """
    done = completed_months(spark, warehouse).select(F.col("file_month").alias(MONTH))
    return raw.withColumn(MONTH, delivery_month(F.col("src_file"))).join(F.broadcast(done), MONTH, "left_anti")


def _counts(df: DataFrame, **counts) -> dict[dt.date, dict[str, int]]:
    rows = df.groupBy(MONTH).agg(*[count.alias(name) for name, count in counts.items()]).collect()
    return {row[MONTH]: row.asDict() for row in rows}


def _load_months(spark: SparkSession, clean: DataFrame, warehouse: str, months: list[dt.date], fee_codes) -> None:
    """Publish ``months``, oldest first; those before one that fails validation are loaded."""
    lines = clean.filter(F.col(MONTH).isin(months))
    stored = stored_dims(spark, warehouse)
    dims = monthly_dimensions(spark, lines, stored, fee_codes)
    try:
        raise_if(dimension_problems({name: df.drop(MONTH) for name, df in dims.items()}))
        merged = {name: M.merged(stored[name], dims[name]) for name in stored}
        star = build_star(spark, lines, merged, fee_codes, carry=(MONTH,))
    except LoadValidationError:
        if len(months) == 1:
            raise
        half = len(months) // 2
        _load_months(spark, clean, warehouse, months[:half], fee_codes)
        _load_months(spark, clean, warehouse, months[half:], fee_codes)
        return
    last = {spec.name: max_key(read_table(spark, warehouse, spec, missing_ok=True), spec.primary_key) for spec in FACTS}
    facts = star.routed.facts({name: key + 1 for name, key in last.items()})

    every = F.count(F.lit(1))
    read = _counts(lines, lines=every)
    routed = _counts(star.routed.staged, sales=F.count_if("in_sales"), fees=F.count_if("in_fees"),
                     adjustments=F.count_if("in_adjustments"))
    customers, products = (_counts(dims[name], new=every) for name in ("dim_customer", "dim_product"))
    none = {"sales": 0, "fees": 0, "adjustments": 0, "new": 0}
    for month in months:
        rows = routed.get(month, none)
        done = (month, read[month]["lines"], rows["sales"], rows["fees"], rows["adjustments"],
                customers.get(month, none)["new"], products.get(month, none)["new"])
        with NextVersion(spark, warehouse) as version:
            for spec in DIMENSIONS:
                version.write(dims[spec.name].filter(F.col(MONTH) == F.lit(month)), spec, "append")
            for spec in FACTS:
                version.write(facts[spec.name].filter(F.col(MONTH) == F.lit(month)), spec, "append")
            version.write(spark.createDataFrame([done], PROGRESS_SCHEMA).coalesce(1), PROGRESS, "append")
    star.routed.discard()


def monthly_backfill(spark: SparkSession, raw: DataFrame, warehouse: str, fee_codes=FEE_CODES,
                     stop_after: int | None = None) -> DataFrame:
    """Load every delivery month not yet recorded, oldest first; returns the progress table.

    ``stop_after`` stops after that many months in this call, as an operator would stop a
    long backfill; calling again resumes with the next month.
    """
    fresh = unrecorded_lines(spark, raw, warehouse)
    clean = stage_parquet(clean_invoice_lines(fresh, strict=False, keep=(MONTH,)), "backfill-lines", ORDERED_ROWS)
    months = sorted(row[MONTH] for row in clean.select(MONTH).distinct().collect())[:stop_after]
    if months:
        _load_months(spark, clean, warehouse, months, fee_codes)
    discard(clean)
    return completed_months(spark, warehouse)
