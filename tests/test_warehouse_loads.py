"""Different loads on one warehouse, and loads of lines with prices that cannot be stored."""

import pytest
from starloom.plans.backfill import monthly_backfill
from starloom.plans.warehouse import (
    LoadValidationError, append_new_members, full_load, incremental_load, read_warehouse, reload_facts, run_pipeline,
)
from test_backfill import COLS, LINES


def _buyers(spark, warehouse):
    """(invoice, customer) of every sale, through the stored keys."""
    t = read_warehouse(spark, warehouse)
    named = t["fact_sales"].join(t["dim_customer"], "customer_key", "left")
    return sorted((r["invoice_no"], r["customer_id"]) for r in named.collect())


def test_loads_continue_a_backfilled_warehouse(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    raw = spark.createDataFrame(LINES, COLS)
    monthly_backfill(spark, raw, warehouse)
    assert _buyers(spark, warehouse) == [("1", "17"), ("3", "9"), ("5", "17")]
    new = (7, "retail_2022_04_shop000.csv", "7", "E", "jug", "1", "4/1/2022 8:00", "2.00", "18", "Italy")
    more = raw.union(spark.createDataFrame([new], COLS))
    incremental_load(spark, more, warehouse)
    assert _buyers(spark, warehouse) == [("1", "17"), ("3", "9"), ("5", "17"), ("7", "18")]
    later = (8, "retail_2022_04_shop000.csv", "8", "E", "jug", "1", "4/1/2022 9:00", "2.00", "19", "Italy")
    customers = append_new_members(spark, more.union(spark.createDataFrame([later], COLS)), warehouse, "dim_customer")
    assert customers.columns == ["customer_key", "customer_id", "country_name"]
    assert sorted(r["customer_id"] for r in customers.collect()) == ["-1", "17", "18", "19", "20", "9"]


def test_reload_looks_up_stored_members(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    raw = spark.createDataFrame(LINES[:3], COLS)
    full_load(spark, raw, warehouse)
    # customer 18 is inserted after 9, though its number sorts before it
    new = (7, "retail_2022_04_shop000.csv", "7", "A", "mug", "1", "1/9/2022 8:00", "2.00", "18", "UK")
    more = raw.union(spark.createDataFrame([new], COLS))
    incremental_load(spark, more, warehouse)
    want = [("1", "17"), ("3", "9"), ("7", "18")]
    states = []
    for _ in range(2):
        reload_facts(spark, more, warehouse)
        assert _buyers(spark, warehouse) == want
        states.append({n: sorted(df.collect()) for n, df in read_warehouse(spark, warehouse).items()})
    assert states[0] == states[1]
    unknown = (9, "retail_2022_04_shop000.csv", "9", "A", "mug", "1", "1/9/2022 8:00", "2.00", "99", "UK")
    with pytest.raises(LoadValidationError, match="customer_key"):
        reload_facts(spark, more.union(spark.createDataFrame([unknown], COLS)), warehouse)


def test_pipeline_rebuilds_or_keeps_dimensions(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    run_pipeline(spark, spark.createDataFrame(LINES[:4], COLS), warehouse)
    later = spark.createDataFrame(LINES[4:], COLS)
    run_pipeline(spark, later, warehouse, keep_dimensions=True)
    kept = {r["customer_id"]: r["customer_key"] for r in read_warehouse(spark, warehouse)["dim_customer"].collect()}
    assert kept == {"-1": 1, "17": 2, "9": 3, "20": 4}
    run_pipeline(spark, later, warehouse)
    rebuilt = {r["customer_id"]: r["customer_key"] for r in read_warehouse(spark, warehouse)["dim_customer"].collect()}
    assert rebuilt == {"17": 1, "20": 2} and _buyers(spark, warehouse) == [("5", "17")]
