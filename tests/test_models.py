"""Segmentation and forecast: exact on made-up data with an obvious answer, sane on held-out weeks."""

import datetime as dt
import os

from pyspark.sql import functions as F

from starloom.operators import views as V
from starloom.operators.cleaning import clean_invoice_lines
from starloom.operators.forecast import forecast_weekly_demand, weekly_units
from starloom.sources.tables import read_input


def test_forecast_is_the_median_of_the_recent_window(spark):
    start = dt.date(2024, 1, 1)  # a Monday
    units = [3, 900, 4, 5, 0, 6, 4, 5, 7, 1, 5, 4, 2, 3]  # made-up weeks with one bulk order
    weekly = spark.createDataFrame([("P", start + dt.timedelta(weeks=w), u) for w, u in enumerate(units)],
                                   "stock_code string, week_start date, units long")
    out = {r["horizon"]: r for r in forecast_weekly_demand(weekly, horizon=3, window_weeks=12).collect()}
    window = sorted(units[-12:])
    for h in (1, 2, 3):
        assert out[h]["forecast_units"] == (window[5] + window[6]) / 2
        assert out[h]["week_start"] == start + dt.timedelta(weeks=len(units) - 1 + h)
        assert out[h]["lower_units"] <= out[h]["forecast_units"] <= out[h]["upper_units"]


def test_weekly_units_fill_gaps(spark):
    lines = spark.createDataFrame(
        [("A", dt.datetime(2024, 1, 1, 9), 5, False), ("A", dt.datetime(2024, 1, 17, 9), 2, False),
         ("B", dt.datetime(2024, 1, 10, 9), 7, False), ("A", dt.datetime(2024, 1, 2, 9), -5, True)],
        "stock_code string, invoice_ts timestamp_ntz, quantity int, is_cancelled boolean")
    got = sorted(tuple(r) for r in weekly_units(lines).collect())
    d = dt.date
    assert got == [("A", d(2024, 1, 1), 5), ("A", d(2024, 1, 8), 0), ("A", d(2024, 1, 15), 2),
                   ("B", d(2024, 1, 8), 7), ("B", d(2024, 1, 15), 0)]


def test_forecast_beats_predicting_nothing_on_held_out_weeks(spark, data_dir):
    sales = V.sales_view(clean_invoice_lines(read_input(spark, os.path.join(data_dir, "sf0.01"), "invoice_lines")))
    weekly = weekly_units(sales).cache()
    last = weekly.agg(F.max("week_start")).first()[0]
    cut = last - dt.timedelta(weeks=4)
    history = weekly.filter(F.col("week_start") <= cut)
    held = weekly.filter(F.col("week_start") > cut)
    fc = forecast_weekly_demand(history, horizon=4)
    joined = held.join(fc, ["stock_code", "week_start"])
    err = joined.agg(F.avg(F.abs(F.col("units") - F.col("forecast_units"))).alias("mae"),
                     F.avg(F.abs("units")).alias("zero_mae")).first()
    assert joined.count() > 0 and err["mae"] < err["zero_mae"]
    weekly.unpersist()
