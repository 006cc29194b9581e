"""Unusual sales lines on small made-up products."""

from decimal import Decimal

from starloom.operators.outliers import unusual_sales_lines

SCHEMA = "src_order long, invoice_no string, stock_code string, quantity int, unit_price decimal(18,6)"


def _lines(spark, rows):
    return spark.createDataFrame([(i, f"I{i}", code, n, None if p is None else Decimal(p)) for i, (code, n, p) in enumerate(rows)], SCHEMA)


def test_lines_beyond_ten_times_the_usual_range(spark):
    # of 100 lines the 95th quantity is 2, and the 95th and 5th prices are 1
    usual = [("A", 2, "1.0")] * 94
    odd = [("A", -21, "1.0"), ("A", 20, "10.0"), ("A", 1, "10.000001"), ("A", None, "0.1"), ("A", -(2**31), "0.099999"), ("A", 2, "1.0")]
    few = [("a", 1, "1.0")] * 18 + [("a", 900, "900")]
    found = unusual_sales_lines(_lines(spark, usual + odd + few))
    assert found.columns == ["src_order", "invoice_no", "stock_code", "quantity", "unit_price", "unusual_quantity", "unusual_price"]
    rows = {r["src_order"]: (r["unusual_quantity"], r["unusual_price"]) for r in found.collect()}
    assert rows == {94: (True, False), 96: (False, True), 98: (True, True)}


def test_low_prices_and_no_lines(spark):
    rows = [("A", 1, "1.0")] * 30 + [("A", 1, "0.1"), ("A", 1, "0.099999")][1:]
    assert [tuple(r)[5:] for r in unusual_sales_lines(_lines(spark, rows)).collect()] == [(False, True)]
    assert unusual_sales_lines(_lines(spark, [])).count() == 0
