"""Reports over a loaded warehouse (star join on surrogate keys) equal the line-based reports."""

import os

from compare import same_rows
from starloom.operators import reports as R
from starloom.operators import views as V
from starloom.operators.cleaning import clean_invoice_lines
from starloom.plans.warehouse import full_load, read_warehouse
from starloom.sources.tables import read_input


def test_reports_from_the_star_equal_reports_from_lines(spark, data_dir, tmp_path):
    raw = read_input(spark, os.path.join(data_dir, "sf0.01"), "invoice_lines")
    warehouse = str(tmp_path / "wh")
    full_load(spark, raw, warehouse)
    t = read_warehouse(spark, warehouse)
    star = V.sales_view_from_warehouse(t["fact_sales"], t["dim_date"], t["dim_time"], t["dim_country"],
                                       t["dim_customer"], t["dim_product"])
    lines = V.sales_view(clean_invoice_lines(raw))
    for report in (R.net_revenue_by_country_month, R.monthly_sales_summary, R.cancellation_rate_by_country,
                   R.guest_share_by_country, R.sales_by_daypart_and_weekday, R.customer_rfm):
        ok, why = same_rows(report(star).collect(), report(lines).collect())
        assert ok, f"{report.__name__}: {why}"
