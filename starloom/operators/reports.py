"""Analytic reports over the sales, fee and adjustment views.

Every report is a grouped aggregation, so Spark aggregates partially inside each task
before shuffling; a hot group (the shared guest id, a wholesale customer, one busy
country) costs one partial row per task.  Windows only run over already-aggregated,
bounded groups (months of one country, products of one country, active months of one
customer); global running totals use the staged ordered numbering of ``keys``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import ordered_prefix_sum, with_dense_key
from starloom.rules import (
    DISCOUNT_FEE_TYPE,
    FOUND_TYPE,
    GUEST_CUSTOMER_ID,
    SHIPPING_FEE_TYPE,
    SHRINK_TYPES,
    WRITE_OFF_TYPE,
)

AMOUNT_SUM = "decimal(22,2)"


def _zero():
    return F.lit(0).cast(AMOUNT_SUM)


def _sum_amount(cond=None, col="total_amount"):
    value = F.col(col) if cond is None else F.when(cond, F.col(col))
    return F.coalesce(F.sum(value), _zero()).cast(AMOUNT_SUM)


def _ratio(num, den):
    """num / den as a double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _month_index(year, month):
    return year * 12 + month - 1


# Revenue -------------------------------------------------------------------------------

def net_revenue_by_country_month(sales: DataFrame) -> DataFrame:
    """Sales lines and net revenue (cancellations with their own sign) per country and month."""
    return sales.groupBy("country_name", "year", "month").agg(
        F.count(F.lit(1)).alias("sales_lines"), _sum_amount().alias("net_revenue")
    )


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Headline figures per calendar month."""
    cancelled = F.col("is_cancelled")
    out = sales.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("sales_lines"),
        F.countDistinct("invoice_no").alias("invoices"),
        F.countDistinct(F.when(F.col("customer_id") != GUEST_CUSTOMER_ID, F.col("customer_id"))).alias("customers"),
        _sum_amount(~cancelled).alias("gross_revenue"),
        _sum_amount(cancelled).alias("cancelled_amount"),
    )
    return out.withColumn("net_revenue", (F.col("gross_revenue") + F.col("cancelled_amount")).cast(AMOUNT_SUM))


def product_revenue(sales: DataFrame) -> DataFrame:
    """Net revenue and signed units per product over the whole history."""
    return sales.groupBy("stock_code").agg(
        _sum_amount().alias("net_revenue"), F.sum("quantity").cast("bigint").alias("quantity")
    )


def top_products_by_revenue(sales: DataFrame, products: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the highest net revenue; ties by stock_code.

    Spark keeps a per-task top k and merges them (TakeOrderedAndProject), so no task sees
    more than k rows per input partition.
    """
    order = [F.col("net_revenue").desc(), F.col("stock_code").asc()]
    top = product_revenue(sales).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(products.select("stock_code", "description"), "stock_code", "left").select(
        "rank", "stock_code", "description", "net_revenue", "quantity"
    )


def top_products_per_country(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k best products by net revenue within each country (zero or negative still rank).

    The rank filter lets Spark insert a partial per-group limit before the shuffle, so each
    task sends at most k rows per country.
    """
    per = sales.groupBy("country_name", "stock_code").agg(_sum_amount().alias("net_revenue"))
    w = Window.partitionBy("country_name").orderBy(F.col("net_revenue").desc(), F.col("stock_code").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("country_name", "rank", "stock_code", "net_revenue")


def cancellation_rate_by_country(sales: DataFrame) -> DataFrame:
    cancelled = F.col("is_cancelled")
    out = sales.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("sales_lines"),
        F.count_if(cancelled).alias("cancelled_lines"),
        _sum_amount(cancelled).alias("cancelled_amount"),
    )
    return out.select(
        "country_name", "sales_lines", "cancelled_lines",
        _ratio(F.col("cancelled_lines"), F.col("sales_lines")).alias("cancelled_share"), "cancelled_amount",
    )


def product_return_rate(sales: DataFrame) -> DataFrame:
    """Units sold, units returned through cancellations and their ratio per product."""
    q, cancelled = F.col("quantity"), F.col("is_cancelled")
    out = sales.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(~cancelled & (q > 0), q)), F.lit(0)).cast("bigint").alias("sold_units"),
        (-F.coalesce(F.sum(F.when(cancelled & (q < 0), q)), F.lit(0))).cast("bigint").alias("returned_units"),
    )
    return out.withColumn("return_rate", _ratio(F.col("returned_units"), F.col("sold_units")))


def invoice_totals(sales: DataFrame, fees: DataFrame) -> DataFrame:
    """Goods, fees, shipping, discounts and net total per invoice number."""
    zero = F.lit(0).cast("decimal(12,2)")
    goods = sales.select("invoice_no", "date_key", F.col("total_amount").alias("goods"),
                         zero.alias("fee"), zero.alias("shipping"), zero.alias("discount"))
    fee = F.col("total_amount")
    charges = fees.select(
        "invoice_no", "date_key", zero.alias("goods"), fee.alias("fee"),
        F.when(F.col("fee_type") == SHIPPING_FEE_TYPE, fee).otherwise(zero).alias("shipping"),
        F.when(F.col("fee_type") == DISCOUNT_FEE_TYPE, fee).otherwise(zero).alias("discount"),
    )
    out = goods.unionByName(charges).groupBy("invoice_no").agg(
        F.min("date_key").alias("date_key"),
        _sum_amount(col="goods").alias("goods_amount"),
        _sum_amount(col="fee").alias("fee_amount"),
        _sum_amount(col="shipping").alias("shipping_amount"),
        _sum_amount(col="discount").alias("discount_amount"),
        F.count(F.lit(1)).alias("lines"),
    )
    return out.select(
        "invoice_no", "date_key", "goods_amount", "fee_amount", "shipping_amount", "discount_amount",
        (F.col("goods_amount") + F.col("fee_amount")).cast(AMOUNT_SUM).alias("net_amount"), "lines",
    )


def basket_size_distribution(sales: DataFrame) -> DataFrame:
    """How many non-cancelled invoices have each number of sales lines."""
    baskets = sales.filter(~F.col("is_cancelled")).groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("basket_lines")
    )
    sizes = baskets.groupBy("basket_lines").agg(F.count(F.lit(1)).alias("invoices"))
    total = sizes.select(F.sum("invoices")).scalar()
    return sizes.withColumn("share", F.col("invoices").cast("double") / total.cast("double"))


def sales_by_daypart_and_weekday(sales: DataFrame) -> DataFrame:
    return sales.groupBy("day_of_week", "time_of_day").agg(
        F.max("is_weekend").alias("is_weekend"),
        F.count(F.lit(1)).alias("sales_lines"),
        _sum_amount().alias("net_revenue"),
    )


def month_over_month_growth_by_country(net_revenue: DataFrame) -> DataFrame:
    """Each country-month with the previous calendar month's revenue (null across a gap)."""
    idx = _month_index(F.col("year"), F.col("month"))
    w = Window.partitionBy("country_name").orderBy(idx)
    prev_idx, prev_rev = F.lag(idx).over(w), F.lag("net_revenue").over(w)
    out = net_revenue.withColumn(
        "prev_net_revenue", F.when(prev_idx == idx - 1, prev_rev).cast(AMOUNT_SUM)
    )
    growth = F.when(
        F.col("prev_net_revenue") != 0,
        (F.col("net_revenue") - F.col("prev_net_revenue")).cast("double") / F.abs(F.col("prev_net_revenue")).cast("double"),
    )
    return out.select("country_name", "year", "month", "net_revenue", "prev_net_revenue", growth.alias("growth"))


def daily_revenue_moving_average(sales: DataFrame, dim_date: DataFrame, days: int = 7) -> DataFrame:
    """Net revenue of every calendar day and its trailing ``days``-day mean.

    The trailing window is computed by sending each day's revenue to itself and the next
    days - 1 calendar days and averaging per target day, which spreads over all tasks
    instead of running one ordered window in a single task.
    """
    daily = sales.groupBy("date").agg(_sum_amount().alias("net_revenue"))
    calendar = dim_date.select("date")
    per_day = calendar.join(daily, "date", "left").select(
        "date", F.coalesce(F.col("net_revenue"), _zero()).alias("net_revenue")
    )
    spread = per_day.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("lag"), "net_revenue", "date"
    ).select(F.date_add("date", F.col("lag")).alias("date"), "net_revenue")
    # exact decimal sum, then one division in double (a decimal average would round first)
    window = spread.join(calendar, "date", "left_semi").groupBy("date").agg(
        (F.sum("net_revenue").cast("double") / F.count(F.lit(1))).alias("avg_7d")
    )
    return per_day.join(window, "date", "left").select("date", "net_revenue", "avg_7d")


# Customers -----------------------------------------------------------------------------

def customer_rfm(sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per identified customer."""
    latest = sales.select(F.max("date")).scalar()
    active = ~F.col("is_cancelled")
    out = sales.filter(F.col("customer_id") != GUEST_CUSTOMER_ID).groupBy("customer_id").agg(
        F.max(F.when(active, F.col("date"))).alias("last_purchase"),
        F.countDistinct(F.when(active, F.col("invoice_no"))).alias("frequency"),
        _sum_amount().alias("monetary"),
    )
    out = out.filter(F.col("last_purchase").isNotNull())
    return out.select(
        "customer_id", "last_purchase",
        F.datediff(latest, F.col("last_purchase")).cast("int").alias("recency_days"), "frequency", "monetary",
    )


def active_months(sales: DataFrame) -> DataFrame:
    """(customer_id, month index, cohort month index) for identified, non-cancelled sales."""
    months = (
        sales.filter(~F.col("is_cancelled") & (F.col("customer_id") != GUEST_CUSTOMER_ID))
        .select("customer_id", _month_index(F.col("year"), F.col("month")).alias("ym"))
        .distinct()
    )
    return months.withColumn("cohort", F.min("ym").over(Window.partitionBy("customer_id")))


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    act = active_months(sales).withColumn("months_since", (F.col("ym") - F.col("cohort")).cast("int"))
    grid = act.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    grid = grid.withColumn("cohort_size", size)
    return grid.select(
        (F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
        "months_since", "cohort_size", "active_customers",
        (F.col("active_customers").cast("double") / F.col("cohort_size").cast("double")).alias("retention"),
    )


def repeat_customer_share(sales: DataFrame) -> DataFrame:
    act = active_months(sales)
    out = act.groupBy("ym").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.count_if(F.col("ym") > F.col("cohort")).alias("returning_customers"),
        F.count_if(F.col("ym") == F.col("cohort")).alias("new_customers"),
    )
    return out.select(
        F.floor(F.col("ym") / 12).cast("int").alias("year"), (F.col("ym") % 12 + 1).cast("int").alias("month"),
        "active_customers", "returning_customers", "new_customers",
        _ratio(F.col("returning_customers"), F.col("active_customers")).alias("returning_share"),
    )


def customer_lifetime_summary(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer (guests as one): first and last purchase, invoices, revenue, countries."""
    out = sales.groupBy("customer_id").agg(
        F.min("date").alias("first_purchase"),
        F.max("date").alias("last_purchase"),
        F.countDistinct("invoice_no").alias("invoices"),
        _sum_amount().alias("net_revenue"),
        F.countDistinct("country_name").alias("countries"),
    )
    home = customers.select("customer_id", F.col("country_name").alias("home_country"))
    return out.join(home, "customer_id", "left")


def customers_in_several_countries(clean: DataFrame) -> DataFrame:
    """Identified customers whose lines name two or more countries."""
    out = clean.filter(F.col("customer_id") != GUEST_CUSTOMER_ID).groupBy("customer_id").agg(
        F.countDistinct("country").alias("countries"),
        F.min_by("country", "src_order").alias("first_country"),
        F.max_by("country", "src_order").alias("last_country"),
        F.count(F.lit(1)).alias("lines"),
    )
    return out.filter(F.col("countries") >= 2)


def guest_share_by_country(sales: DataFrame) -> DataFrame:
    guest = F.col("customer_id") == GUEST_CUSTOMER_ID
    out = sales.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("sales_lines"),
        F.count_if(guest).alias("guest_lines"),
        _sum_amount().alias("net_revenue"),
        _sum_amount(guest).alias("guest_revenue"),
    )
    return out.withColumn("guest_revenue_share", _ratio(F.col("guest_revenue"), F.col("net_revenue")))


# Fees and adjustments -------------------------------------------------------------------

def fees_by_type_month(fees: DataFrame) -> DataFrame:
    return fees.groupBy("year", "month", "fee_type").agg(
        F.count(F.lit(1)).alias("fee_lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        _sum_amount().alias("amount"),
    )


def shipping_cost_ratio_by_country(sales: DataFrame, fees: DataFrame) -> DataFrame:
    zero = F.lit(0).cast("decimal(12,2)")
    goods = sales.select("country_name", F.col("total_amount").alias("goods"), zero.alias("shipping"))
    ship = fees.select(
        "country_name", zero.alias("goods"),
        F.when(F.col("fee_type") == SHIPPING_FEE_TYPE, F.col("total_amount")).otherwise(zero).alias("shipping"),
    )
    out = goods.unionByName(ship).groupBy("country_name").agg(
        _sum_amount(col="goods").alias("goods_amount"), _sum_amount(col="shipping").alias("shipping_amount")
    )
    return out.withColumn("ratio", _ratio(F.col("shipping_amount"), F.col("goods_amount")))


def adjustments_by_type_month(adjustments: DataFrame) -> DataFrame:
    return adjustments.groupBy("year", "month", "adjustment_type").agg(
        F.count(F.lit(1)).alias("adj_lines"),
        F.sum("quantity").cast("bigint").alias("units"),
        _sum_amount().alias("amount"),
    )


def inventory_shrinkage_by_product(adjustments: DataFrame, products: DataFrame) -> DataFrame:
    """Units lost (damaged, lost, destroyed) and found again per product, write-offs aside."""
    t, q = F.col("adjustment_type"), F.col("quantity")
    moves = adjustments.filter(t != WRITE_OFF_TYPE)
    out = moves.groupBy("stock_code").agg(
        (-F.coalesce(F.sum(F.when(t.isin(*SHRINK_TYPES), q)), F.lit(0))).cast("bigint").alias("shrink_units"),
        F.coalesce(F.sum(F.when(t == FOUND_TYPE, q)), F.lit(0)).cast("bigint").alias("found_units"),
        F.sum(q).cast("bigint").alias("net_units"),
        F.count(F.lit(1)).alias("adj_lines"),
    )
    return out.join(products.select("stock_code", "description"), "stock_code", "left").select(
        "stock_code", "description", "shrink_units", "found_units", "net_units", "adj_lines"
    )


# Products ------------------------------------------------------------------------------

def product_abc_classes(sales: DataFrame, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """Pareto classes over products with positive net revenue.

    The running share needs a global order; ``ordered_prefix_sum`` computes it from
    range-sorted partitions, so no single task holds every product.
    """
    positive = product_revenue(sales).filter(F.col("net_revenue") > 0).select("stock_code", "net_revenue")
    ranked = ordered_prefix_sum(
        positive, [F.col("net_revenue").desc(), F.col("stock_code").asc()], "net_revenue", "rank", "prior_revenue"
    )
    total = positive.select(F.sum("net_revenue")).scalar()
    prior_share = F.col("prior_revenue").cast("double") / total.cast("double")
    cumulative = (F.col("prior_revenue") + F.col("net_revenue")).cast("double") / total.cast("double")
    abc = F.when(prior_share < a_share, "A").when(prior_share < b_share, "B").otherwise("C")
    return ranked.select("stock_code", F.col("rank").cast("bigint").alias("rank"), "net_revenue",
                         cumulative.alias("cumulative_share"), abc.alias("abc_class"))


def product_price_history(sales: DataFrame) -> DataFrame:
    """Periods of constant unit price per product, in invoice-time order.

    Lines of all products are numbered in one global (stock_code, invoice_ts, src_order)
    order.  A line opens a period when the line numbered just before it belongs to another
    product or has another price; that test, and the link from one period to the next, are
    equality joins on unique numbers, so a product with a third of all lines is spread
    over many tasks like any other.
    """
    lines = sales.filter(~F.col("is_cancelled")).select("stock_code", "invoice_ts", "src_order", "unit_price")
    numbered = with_dense_key(lines, ["stock_code", "invoice_ts", "src_order"], "g")
    prev = numbered.select((F.col("g") + 1).alias("g"), F.col("stock_code").alias("prev_code"),
                           F.col("unit_price").alias("prev_price"))
    opens = numbered.join(prev, "g", "left").filter(
        F.col("prev_code").isNull() | (F.col("prev_code") != F.col("stock_code"))
        | (F.col("prev_price") != F.col("unit_price"))
    ).select("g", "stock_code", "invoice_ts", "unit_price")
    periods = with_dense_key(opens, ["g"], "p")
    nxt = periods.select((F.col("p") - 1).alias("p"), F.col("g").alias("next_g"),
                         F.col("stock_code").alias("next_code"), F.col("invoice_ts").alias("next_ts"))
    per_product = numbered.groupBy("stock_code").agg(F.max("g").alias("last_g"))
    first_period = periods.groupBy("stock_code").agg(F.min("p").alias("first_p"))
    same = F.col("next_code") == F.col("stock_code")
    joined = periods.join(nxt, "p", "left").join(per_product, "stock_code").join(first_period, "stock_code")
    return joined.select(
        "stock_code",
        F.col("invoice_ts").alias("valid_from"),
        F.when(same, F.col("next_ts")).alias("valid_to"),
        "unit_price",
        (F.when(same, F.col("next_g")).otherwise(F.col("last_g") + 1) - F.col("g")).cast("bigint").alias("lines"),
        (F.col("p") - F.col("first_p") + 1).cast("int").alias("period_no"),
    )


# Routing checks ------------------------------------------------------------------------

def fact_reconciliation(routed: DataFrame) -> DataFrame:
    """Counts of the three routes, their overlaps and the unrouted lines, checked to balance."""
    s, f, a = F.col("in_sales"), F.col("in_fees"), F.col("in_adjustments")
    out = routed.agg(
        F.count(F.lit(1)).alias("input_lines"),
        F.count_if(s).alias("sales_rows"),
        F.count_if(f).alias("fee_rows"),
        F.count_if(a).alias("adjustment_rows"),
        F.count_if(s & a).alias("sales_and_adjustments"),
        F.count_if(f & a).alias("fees_and_adjustments"),
        F.count_if(F.col("in_none")).alias("unrouted"),
    )
    balanced = (F.col("sales_rows") + F.col("fee_rows") + F.col("adjustment_rows")) == (
        F.col("input_lines") - F.col("unrouted") + F.col("sales_and_adjustments") + F.col("fees_and_adjustments")
    )
    return out.withColumn("balanced", balanced)


def unrouted_lines_report(routed: DataFrame) -> DataFrame:
    """Lines that reach no fact, by reason."""
    reason = F.when(F.col("unit_price").isNull(), "null price").otherwise("negative price")
    return routed.filter("in_none").groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.min("src_order").alias("first_src_order"),
    )


def warehouse_revenue_by_country_month(fact_sales: DataFrame, dim_date: DataFrame, dim_country: DataFrame) -> DataFrame:
    """Net revenue and sales lines per country and calendar month of a stored sales fact.

    Sales whose day or country is no longer stored count in groups with nulls.  The fact is
    summed by key before the lookups, so the joins see one row for each country and day.
    """
    days = fact_sales.groupBy("country_key", "date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    named = days.join(dim_date.select("date_key", "year", "month"), "date_key", "left").join(
        dim_country.select("country_key", "country_name"), "country_key", "left"
    )
    return named.groupBy("country_name", "year", "month").agg(
        F.sum("n").alias("sales_lines"), F.sum("amount").cast("decimal(22,2)").alias("net_revenue")
    )
