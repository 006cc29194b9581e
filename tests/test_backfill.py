"""Monthly backfill: a stopped and resumed run ends exactly like an uninterrupted one."""

import pytest

from starloom.plans.backfill import completed_months, monthly_backfill, unrecorded_lines
from starloom.plans.warehouse import LoadValidationError, incremental_load
from starloom.sources.tables import init_warehouse, read_table

COLS = "src_order long, src_file string, InvoiceNo string, StockCode string, Description string, " \
       "Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string"

# made-up lines over three delivery months; March repeats a January customer and product
LINES = [
    (1, "retail_2022_01_shop000.csv", "1", "A", "mug", "2", "1/3/2022 10:05", "1.50", "17", "UK"),
    (2, "retail_2022_01_shop000.csv", "2", "POST", "post", "1", "1/4/2022 11:00", "5", None, "UK"),
    (3, "retail_2022_02_shop000.csv", "3", "B", "bad debt", "1", "2/10/2022 9:30", "2.25", "9", "France"),
    (4, "retail_2022_02_shop000.csv", "4", "C", "found", "5", "1/28/2022 9:45", "0", None, "France"),
    (5, "retail_2022_03_shop000.csv", "5", "A", "mug", "3", "3/1/2022 8:00", "1.50", "17", "Spain"),
    (6, "retail_2022_03_shop000.csv", "6", "D", "disc", "2", "3/2/2022 8:00", "1.00", "20", "Spain"),
]
TABLES = ("dim_date", "dim_time", "dim_country", "dim_customer", "dim_product", "fact_sales", "fact_invoice_fees",
          "fact_inventory_adjustments")


def _state(spark, warehouse):
    out = {}
    for name in TABLES:
        df = read_table(spark, warehouse, name)
        out[name] = sorted(tuple(r) for r in df.collect())
    return out


def test_resume_equals_uninterrupted(spark, tmp_path):
    raw = spark.createDataFrame(LINES, COLS)
    straight = str(tmp_path / "straight")
    report = {r["file_month"].month: r for r in monthly_backfill(spark, raw, straight).collect()}
    assert [report[m]["lines_read"] for m in (1, 2, 3)] == [2, 2, 2]
    assert [report[m]["new_customers"] for m in (1, 2, 3)] == [2, 1, 1]  # February's guest is not new
    assert [report[m]["new_products"] for m in (1, 2, 3)] == [2, 2, 1]
    assert (report[2]["sales_rows"], report[2]["adjustment_rows"]) == (1, 2)

    resumed = str(tmp_path / "resumed")
    monthly_backfill(spark, raw, resumed, stop_after=2)
    assert completed_months(spark, resumed).count() == 2
    monthly_backfill(spark, raw, resumed)
    monthly_backfill(spark, raw, resumed)  # nothing left: loads no month twice
    assert _state(spark, straight) == _state(spark, resumed)
    customers = {r[1]: r[0] for r in _state(spark, resumed)["dim_customer"]}
    assert customers == {"-1": 1, "17": 2, "9": 3, "20": 4}
    sales_keys = sorted(r[0] for r in _state(spark, resumed)["fact_sales"])
    assert len(set(sales_keys)) == len(sales_keys)


def test_later_deliveries_continue_the_keys(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    months = [spark.createDataFrame(LINES[at : at + 2], COLS) for at in (0, 2, 4)]
    monthly_backfill(spark, months[0], warehouse)
    monthly_backfill(spark, months[1], warehouse)
    incremental_load(spark, months[0].union(months[1]), warehouse)
    report = monthly_backfill(spark, months[2], warehouse)
    assert [r["new_customers"] for r in report.orderBy("file_month").collect()] == [2, 1, 1]
    state = _state(spark, warehouse)
    for name, rows in state.items():
        assert len({r[0] for r in rows}) == len(rows), name
    assert {r[1]: r[0] for r in state["dim_customer"]} == {"-1": 1, "17": 2, "9": 3, "20": 4}
    assert sorted(r[1] for r in state["fact_sales"]) == ["1", "3", "5"]


def test_months_before_a_bad_line_are_loaded(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    bad = [*LINES[:3], (4, "retail_2022_02_shop000.csv", "4", "C", "found", "5", "someday", "0", None, "France"), *LINES[4:]]
    with pytest.raises(LoadValidationError, match="InvoiceDate"):
        monthly_backfill(spark, spark.createDataFrame(bad, COLS), warehouse)
    assert [r["file_month"].month for r in completed_months(spark, warehouse).collect()] == [1]
    monthly_backfill(spark, spark.createDataFrame(LINES, COLS), warehouse)
    assert sorted(r[1] for r in _state(spark, warehouse)["fact_sales"]) == ["1", "3", "5"]


def test_an_emptied_warehouse_is_filled_again(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    january = spark.createDataFrame(LINES[:2], COLS)
    for _ in range(2):
        monthly_backfill(spark, january, warehouse)
        assert len(_state(spark, warehouse)["fact_sales"]) == 1
        init_warehouse(spark, warehouse)
        assert len(_state(spark, warehouse)["fact_sales"]) == 0


def test_lines_stay_where_they_are_when_recorded_months_are_left_out(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    raw = spark.createDataFrame(LINES, COLS)
    for loaded, left in ((None, [1, 2, 3, 4, 5, 6]), (1, [3, 4, 5, 6])):
        if loaded:
            monthly_backfill(spark, raw, warehouse, stop_after=loaded)
        fresh = unrecorded_lines(spark, raw, warehouse)
        assert sorted(r["src_order"] for r in fresh.collect()) == left
        assert "hashpartitioning" not in fresh._jdf.queryExecution().executedPlan().toString()
