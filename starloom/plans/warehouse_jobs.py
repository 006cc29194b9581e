"""Warehouse jobs: each reads the tables in ``folder``, writes into a new run folder under the
session's shared folder where it has tables to write, and returns its result DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import dimensions as D
from starloom.operators import merge as M
from starloom.operators import quality as Q
from starloom.operators.facts import map_surrogate_keys as _map_keys
from starloom.operators.facts import mapped_lines
from starloom.plans import inputs as I
from starloom.plans.backfill import monthly_backfill
from starloom.plans import product_names
from starloom.plans.warehouse import build_star, full_load, reload_facts as _reload
from starloom.schemas import FACT_SALES
from starloom.sources.layout import read_clustered, write_clustered
from starloom.sources.tables import read_table, write_table
from starloom.sources.workspace import ORDERED_ROWS, new_run_dir, stage_parquet

STORED = ("dw_customer", "dw_product", "dw_country", "dw_date")


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, label: str) -> DataFrame:
    warehouse = new_run_dir(spark, label)
    write_table(df, warehouse, name)
    return read_table(spark, warehouse, name)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar of every day from the earliest to the latest invoice day, written and read back."""
    return _write_and_read(spark, D.dim_date(I.clean_lines(spark, folder)), "dim_date", "dim-date")


def dim_country(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_read(spark, D.dim_country(I.clean_lines(spark, folder)), "dim_country", "dim-country")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_read(spark, D.dim_customer(I.clean_lines(spark, folder)), "dim_customer", "dim-customer")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_read(spark, D.dim_product(I.clean_lines(spark, folder)), "dim_product", "dim-product")


def _star(spark: SparkSession, folder: str, fact: str):
    """Dimensions and staged routed lines of ``folder``, validated for the one fact to write."""
    clean = stage_parquet(I.clean_lines(spark, folder, strict=False), "clean-lines", ORDERED_ROWS)
    dims = {"dim_country": D.dim_country(clean), "dim_customer": D.dim_customer(clean),
            "dim_product": D.dim_product(clean)}
    return build_star(spark, clean, dims, facts=(fact,))


def map_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned line with its dimension keys, date key and hour key (row count unchanged)."""
    # three dimension aggregates and the mapping all read the lines: clean them once
    clean = stage_parquet(I.clean_lines(spark, folder), "clean-lines", ORDERED_ROWS)
    return mapped_lines(_map_keys(clean, D.dim_customer(clean), D.dim_product(clean), D.dim_country(clean)))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _write_and_read(spark, _star(spark, folder, "fact_sales").facts["fact_sales"], "fact_sales", "fact-sales")


def fact_invoice_fees(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder, "fact_invoice_fees")
    return _write_and_read(spark, star.facts["fact_invoice_fees"], "fact_invoice_fees", "fact-fees")


def fact_inventory_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder, "fact_inventory_adjustments")
    return _write_and_read(spark, star.facts["fact_inventory_adjustments"], "fact_inventory_adjustments", "fact-adj")


def full_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all eight tables into a new warehouse; returns rows written and fact totals."""
    return full_load(spark, I.invoice_lines(spark, folder), new_run_dir(spark, "warehouse"))


def reload_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Load a warehouse, then truncate and reload its three facts; returns rows loaded and totals."""
    warehouse, lines = new_run_dir(spark, "reload"), I.invoice_lines(spark, folder)
    full_load(spark, lines, warehouse)
    return _reload(spark, lines, warehouse)


def monthly_backfill_with_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Load the monthly exports oldest first, one committed month at a time."""
    return monthly_backfill(spark, I.invoice_lines(spark, folder), new_run_dir(spark, "backfill"))


def refresh_product_names(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the monthly deliveries and list every change of a product's name."""
    return product_names.refresh_product_names(spark, I.invoice_lines(spark, folder), new_run_dir(spark, "names"))


def cluster_fact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """fact_sales written in date_key ranges, sorted by date_key and invoice_no, read back."""
    path = new_run_dir(spark, "clustered") + "/fact_sales"
    write_clustered(_star(spark, folder, "fact_sales").facts["fact_sales"], path)
    return read_clustered(spark, path, FACT_SALES.schema)


def validate_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return Q.validate_raw_lines(I.invoice_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write loadable and quarantined lines as two tables; return the quarantined ones."""
    raw = I.invoice_lines(spark, folder)
    run = new_run_dir(spark, "quarantine")
    loadable, quarantined = Q.split_quarantine(raw)
    loadable.write.mode("overwrite").parquet(f"{run}/loadable_lines")
    quarantined.write.mode("overwrite").parquet(f"{run}/quarantined_lines")
    back = spark.read.parquet(f"{run}/quarantined_lines")
    return back.select("src_order", "src_file", "reasons", "InvoiceNo", "StockCode", "Description", "Quantity",
                       "InvoiceDate", "UnitPrice", "CustomerID", "Country")


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: I.stored_dimension(spark, folder, name) for name in STORED}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_not_null(_stored(spark, folder))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return Q.check_unique(_stored(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return Q.check_foreign_keys(I.clean_lines(spark, folder), s["dw_customer"], s["dw_product"], s["dw_country"],
                                s["dw_date"])


def check_delete_restrict(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return Q.check_delete_restrict(I.clean_lines(spark, folder), s["dw_customer"], s["dw_product"], s["dw_country"])


def conform_types_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Over-long text and out-of-range money in the stored dimensions and the facts to load."""
    s = _stored(spark, folder)
    clean = stage_parquet(I.clean_lines(spark, folder, strict=False), "clean-lines", ORDERED_ROWS)
    dims = {"dim_country": D.dim_country(clean), "dim_customer": D.dim_customer(clean),
            "dim_product": D.dim_product(clean)}
    routed = _unvalidated_routed(spark, clean, dims)
    facts = unrounded_facts(routed)
    return Q.conform_types_violations({k: s[k] for k in ("dw_customer", "dw_product", "dw_country")}, facts)


def _unvalidated_routed(spark, clean, dims):
    from starloom.operators.facts import RoutedLines
    return RoutedLines(_map_keys(clean, dims["dim_customer"], dims["dim_product"], dims["dim_country"]),
                       bounds_from=clean)


def unrounded_facts(routed) -> dict[str, DataFrame]:
    """Fact rows keyed as loaded, with exact (unrounded) measures, for range checks."""
    from starloom.operators.facts import fee_measures
    cols = ["invoice_no", "unit_price", "total_amount"]
    return {
        "fact_sales": routed.rows("sales").select("sales_key", *cols),
        "fact_invoice_fees": fee_measures(routed.rows("fees")).select("fee_key", *cols),
        "fact_inventory_adjustments": routed.rows("adjustments").select("adj_key", *cols),
    }


def new_dimension_members(spark: SparkSession, folder: str) -> DataFrame:
    s = _stored(spark, folder)
    return M.new_dimension_members(I.clean_lines(spark, folder), s["dw_customer"], s["dw_product"],
                                   s["dw_country"], s["dw_date"])


def integrity_report(spark: SparkSession, folder: str, fail: bool = False) -> DataFrame:
    """Every integrity check with its violations and pass/fail; raises when asked and one fails."""
    checks = {
        "not_null": check_not_null(spark, folder).agg(F.sum("null_rows")),
        "unique": check_unique(spark, folder).agg(F.count(F.lit(1))),
        "types": conform_types_violations(spark, folder).agg(F.count(F.lit(1))),
        "foreign_keys": check_foreign_keys(spark, folder).agg(F.sum("fact_rows")),
    }
    frames = [df.select(F.lit(name).alias("check_name"), F.coalesce(F.col(df.columns[0]), F.lit(0))
                        .cast("bigint").alias("violations")) for name, df in checks.items()]
    out = reduce(lambda a, b: a.unionByName(b), frames).withColumn("passed", F.col("violations") == 0)
    if fail:
        failed = [r["check_name"] for r in out.filter(~F.col("passed")).collect()]
        if failed:
            raise RuntimeError("integrity checks failed: " + ", ".join(failed))
    return out


def warehouse_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return integrity_report(spark, folder)



def stored_dimension_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customers and products whose country or description the lines now contradict."""
    s = _stored(spark, folder)
    return M.stored_dimension_drift(I.clean_lines(spark, folder), s["dw_customer"], s["dw_product"])


def warehouse_revenue_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue and sales lines per country and month, read from the stored sales fact."""
    from starloom.operators.reports import warehouse_revenue_by_country_month as revenue
    return revenue(*(I.stored_dimension(spark, folder, name) for name in ("dw_fact_sales", "dw_date", "dw_country")))
