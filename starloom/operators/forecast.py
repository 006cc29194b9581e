"""Weekly demand forecast per product from the weekly sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import week_start
from starloom.sources.workspace import stage_parquet


def weekly_units(sales: DataFrame) -> DataFrame:
    """Units sold (non-cancelled lines) per product and ISO week (Monday start), gaps filled with 0.

    Each product's series runs from its first week with a sale to the last week of the
    whole history, so a product that stopped selling shows its zero weeks.
    """
    sold = sales.filter(~F.col("is_cancelled")).select(
        "stock_code", week_start(F.col("invoice_ts")).alias("week_start"), "quantity"
    )
    # the last week, the first weeks and the grid all read the sums: read the lines once
    weekly = stage_parquet(
        sold.groupBy("stock_code", "week_start").agg(F.sum("quantity").cast("bigint").alias("units")), "weekly-units"
    )
    last_week = weekly.select(F.max("week_start")).scalar()
    spans = weekly.groupBy("stock_code").agg(F.min("week_start").alias("first_week"))
    grid = spans.select(
        "stock_code",
        F.explode(F.sequence(F.col("first_week"), last_week, F.expr("INTERVAL 7 DAYS"))).alias("week_start"),
    )
    return grid.join(weekly, ["stock_code", "week_start"], "left").select(
        "stock_code", "week_start", F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units")
    )


def forecast_weekly_demand(weekly: DataFrame, horizon: int = 4, window_weeks: int = 12) -> DataFrame:
    """Forecast the next ``horizon`` weeks of units per product: the median of its last
    ``window_weeks`` weeks.

    Weekly product demand is spiky (a single bulk order can be a hundred times a normal
    week), so a robust level beats both a mean and an extrapolated trend on held-out weeks;
    the median is also the forecast that minimises the absolute error.  Each product's
    window is a bounded group (``window_weeks`` rows), aggregated in parallel across
    products; the forecast is flat over the horizon.  Also returned: the window's mean and
    its 25th and 75th percentiles, as a range for planning.
    """
    t = (F.datediff(F.col("week_start"), F.lit("1970-01-05")) / 7).cast("int")
    indexed = weekly.withColumn("t", t)
    last_t = indexed.groupBy("stock_code").agg(F.max("t").alias("last_t"))
    recent = indexed.join(last_t, "stock_code").filter(F.col("t") > F.col("last_t") - window_weeks)
    fit = recent.groupBy("stock_code").agg(
        F.max("week_start").alias("last_week"),
        F.median("units").alias("median_units"),
        F.avg("units").alias("mean_units"),
        F.percentile("units", [0.25, 0.75]).alias("quartiles"),
        F.count(F.lit(1)).alias("history_weeks"),
    )
    steps = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    return steps.select(
        "stock_code",
        F.date_add(F.col("last_week"), F.col("horizon") * 7).alias("week_start"),
        F.col("horizon").cast("int").alias("horizon"),
        F.col("median_units").cast("double").alias("forecast_units"),
        F.col("quartiles")[0].cast("double").alias("lower_units"),
        F.col("quartiles")[1].cast("double").alias("upper_units"),
        F.col("mean_units").cast("double").alias("recent_mean_units"),
        F.col("history_weeks").cast("int").alias("history_weeks"),
    )
