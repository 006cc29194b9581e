"""Returns matched with sales, against a search over all sales."""

import random
from datetime import datetime, timedelta

from starloom.operators.returns import match_returns

SCHEMA = "src_order long, invoice_no string, customer_id string, stock_code string, quantity int, invoice_ts timestamp_ntz, is_cancelled boolean"


def _expected(lines):
    rows = []
    for order, invoice, customer, code, quantity, time, cancelled in lines:
        if cancelled and quantity is not None and quantity < 0:
            sales = [s for s in lines if not s[6] and s[2:4] == (customer, code) and s[4] is not None and s[4] >= -quantity and s[5] <= time]
            sale = max(sales, key=lambda s: (s[5], s[0]), default=None)
            found = (sale[0], sale[1], (time.date() - sale[5].date()).days) if sale else (None, None, None)
            rows.append((order, invoice, -quantity, *found))
    return sorted(rows)


def test_equals_search_over_all_sales(spark):
    draw = random.Random(8)
    sizes = [1, 2, 3, 4, 7, 8, 9, 100, 2**31 - 1]
    lines = []
    for order in range(1500):  # made-up lines with many equal times, and one customer with most of them
        cancelled = draw.random() < 0.3
        quantity = draw.choice(sizes) * (-1 if cancelled and draw.random() < 0.9 else 1)
        time = datetime(2024, 1, 1) + timedelta(hours=6 * draw.randrange(200))
        lines.append((order, f"I{order}", draw.choice(["17", "17", "17", "18"]), draw.choice("AAb"), quantity, time, cancelled))
    lines += [(2000, "C", "17", "A", -(2**31), datetime(2025, 1, 1), True), (2001, "C", "17", "A", None, datetime(2025, 1, 1), True)]
    found = match_returns(spark.createDataFrame(lines, SCHEMA))
    assert found.columns == ["src_order", "invoice_no", "units", "sale_src_order", "sale_invoice_no", "days_to_return"]
    assert sorted(map(tuple, found.collect())) == _expected(lines)
    assert match_returns(spark.createDataFrame([], SCHEMA)).count() == 0
