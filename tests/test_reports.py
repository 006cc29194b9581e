"""Reports without a SQL statement, against brute-force pandas versions over the sf0.01 lines."""

import itertools
import os
from collections import Counter

import pandas as pd
import pytest

from compare import same_rows
from starloom.operators import approximate as A
from starloom.operators import baskets as B
from starloom.operators.components import connected_components
from starloom.operators import dimensions as D
from starloom.operators import reports as R
from starloom.operators import views as V
from starloom.operators.cleaning import clean_invoice_lines
from starloom.plans import report_jobs
from starloom.sources.tables import read_input


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    clean = clean_invoice_lines(read_input(spark, os.path.join(data_dir, "sf0.01"), "invoice_lines"))
    sales = V.sales_view(clean)
    return clean, sales, sales.toPandas()


def test_price_history(lines):
    _, sales, s = lines
    s = s[~s.is_cancelled].sort_values(["stock_code", "invoice_ts", "src_order"])
    expected = []
    for code, g in s.groupby("stock_code", sort=False):
        periods = []
        for ts, price in zip(g.invoice_ts, g.unit_price):
            if not periods or periods[-1][2] != price:
                periods.append([code, ts, price, 0])
            periods[-1][3] += 1
        for i, (c, ts, price, n) in enumerate(periods):
            nxt = periods[i + 1][1] if i + 1 < len(periods) else None
            expected.append((c, ts.to_pydatetime(), None if nxt is None else nxt.to_pydatetime(), price, n, i + 1))
    ok, why = same_rows(R.product_price_history(sales).collect(), expected)
    assert ok, why


def test_cohorts_and_repeat_share(lines):
    _, sales, s = lines
    s = s[~s.is_cancelled & (s.customer_id != "-1")]
    ym = s.year * 12 + s.month - 1
    act = pd.DataFrame({"c": s.customer_id, "ym": ym}).drop_duplicates()
    act["cohort"] = act.groupby("c").ym.transform("min")
    grid = act.assign(k=act.ym - act.cohort).groupby(["cohort", "k"]).size().rename("n").reset_index()
    size = grid[grid.k == 0].set_index("cohort").n
    expected = [(int(r.cohort // 12), int(r.cohort % 12 + 1), int(r.k), int(size[r.cohort]), int(r.n), r.n / size[r.cohort])
                for r in grid.itertuples()]
    ok, why = same_rows(R.customer_cohort_retention(sales).collect(), expected)
    assert ok, why
    act = act.assign(returning=act.ym > act.cohort, new=act.ym == act.cohort)
    per = act.groupby("ym").agg(a=("c", "size"), r=("returning", "sum"), n=("new", "sum"))
    expected = [(int(k // 12), int(k % 12 + 1), int(v.a), int(v.r), int(v.n), v.r / v.a) for k, v in per.iterrows()]
    ok, why = same_rows(R.repeat_customer_share(sales).collect(), expected)
    assert ok, why


def test_abc_and_top_products(lines):
    clean, sales, s = lines
    rev = s.groupby("stock_code").agg(net=("total_amount", "sum"), q=("quantity", "sum")).reset_index()
    pos = rev[rev.net > 0].sort_values(["net", "stock_code"], ascending=[False, True], kind="mergesort")
    total = pos.net.sum()
    prior, expected = 0, []
    for i, r in enumerate(pos.itertuples()):
        share = float(prior) / float(total)
        cls = "A" if share < 0.8 else "B" if share < 0.95 else "C"
        expected.append((r.stock_code, i + 1, r.net, float(prior + r.net) / float(total), cls))
        prior += r.net
    ok, why = same_rows(R.product_abc_classes(sales).collect(), expected)
    assert ok, why
    top = rev.sort_values(["net", "stock_code"], ascending=[False, True], kind="mergesort").head(20)
    got = R.top_products_by_revenue(sales, D.canonical_description(clean)).orderBy("rank").collect()
    assert [(r["stock_code"], r["net_revenue"], r["quantity"]) for r in got] == list(zip(top.stock_code, top.net, top.q))
    assert [r["rank"] for r in got] == list(range(1, 21))
    per = s.groupby(["country_name", "stock_code"]).total_amount.sum().reset_index()
    per = per.sort_values(["country_name", "total_amount", "stock_code"], ascending=[True, False, True], kind="mergesort")
    per["rank"] = per.groupby("country_name").cumcount() + 1
    expected = [tuple(r) for r in per[per["rank"] <= 5][["country_name", "rank", "stock_code", "total_amount"]].values]
    ok, why = same_rows(R.top_products_per_country(sales).collect(), expected)
    assert ok, why


def test_growth_and_moving_average(lines):
    clean, sales, s = lines
    nr = s.groupby(["country_name", "year", "month"]).total_amount.sum()
    expected = []
    for (c, y, m), v in nr.items():
        py, pm = (y, m - 1) if m > 1 else (y - 1, 12)
        prev = nr.get((c, py, pm))
        growth = None if prev is None or prev == 0 else float(v - prev) / abs(float(prev))
        expected.append((c, y, m, v, prev, growth))
    ok, why = same_rows(R.month_over_month_growth_by_country(R.net_revenue_by_country_month(sales)).collect(), expected)
    assert ok, why
    days = pd.date_range(s.date.min(), s.date.max()).date  # the lines span the calendar here
    daily = s.groupby("date").total_amount.sum()
    values = [daily.get(d, 0) for d in days]
    expected = [(d, values[i], float(sum(values[max(0, i - 6): i + 1])) / len(values[max(0, i - 6): i + 1]))
                for i, d in enumerate(days)]
    got = R.daily_revenue_moving_average(sales, D.dim_date(clean)).collect()
    ok, why = same_rows([g for g in got if g["date"] >= days[0]], expected, rel=1e-6)
    assert ok, why


def _baskets(s):
    b = s[~s.is_cancelled].groupby("invoice_no").stock_code.apply(lambda x: sorted(set(x)))
    return list(b)


def test_frequent_pairs_and_bundles(lines):
    _, sales, s = lines
    baskets = _baskets(s)
    n = len(baskets)
    single = Counter(i for b in baskets for i in b)
    pairs = Counter(p for b in baskets for p in itertools.combinations(b, 2))
    need = max(2, -(-n // 200))
    expected = [(a, b, k, k / n, k / single[a], k / single[b], (k / n) / ((single[a] / n) * (single[b] / n)))
                for (a, b), k in pairs.items() if k >= need]
    ok, why = same_rows(B.frequent_product_pairs(sales).collect(), expected)
    assert ok, why
    need = max(2, -(-n // 500))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b), k in pairs.items():
        if k >= need:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = Counter(find(x) for x in parent)
    expected = [(x, find(x), groups[find(x)]) for x in parent]
    ok, why = same_rows(B.product_bundle_components(sales).collect(), expected)
    assert ok, why


def test_connected_components_on_a_chain(spark):
    links = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(150)] + [("x", "y"), ("x", "x"), ("z", "z")]
    edges = spark.createDataFrame(links, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert set(got.values()) == {"n000", "x", "z"} and got["n150"] == "n000" and got["y"] == "x"


def test_pairs_of_products_always_bought_together(spark):
    rows = [(f"i{i}", f"p{j:02d}", False) for i in range(4) for j in range(25)]
    sales = spark.createDataFrame(rows, "invoice_no string, stock_code string, is_cancelled boolean")
    pairs = B.frequent_product_pairs(sales).collect()
    assert len(pairs) == 25 * 24 // 2 and {r["pair_baskets"] for r in pairs} == {4}


def test_approximate_reports_within_bounds(lines):
    _, sales, s = lines
    exact = s[s.customer_id != "-1"].groupby(["country_name", "year", "month"]).customer_id.nunique()
    for r in A.approx_distinct_customers_by_country_month(sales).collect():
        assert abs(r["approx_customers"] - exact[(r["country_name"], r["year"], r["month"])]) <= 0.05 * exact[
            (r["country_name"], r["year"], r["month"])]
    ns = s[~s.is_cancelled].stock_code.value_counts() / (~s.is_cancelled).sum()
    got = {r["stock_code"]: r["est_share"] for r in A.heavy_hitter_products(sales).collect()}
    assert set(ns[ns >= 0.01].index) <= set(got) and all(ns[k] >= 0.008 for k in got)


def test_invoice_value_percentiles_within_bounds(spark, data_dir, lines):
    import math

    clean, sales, s = lines
    fees = V.fee_view(clean)
    totals = R.invoice_totals(sales, fees).toPandas()
    vals = totals[~totals.invoice_no.str.startswith("C") & (totals.net_amount > 0)].set_index("invoice_no").net_amount
    countries = s[["invoice_no", "country_name"]].drop_duplicates()
    joined = countries[countries.invoice_no.isin(vals.index)].assign(v=lambda d: d.invoice_no.map(vals).astype(float))

    def exact(xs, q):
        xs = sorted(xs)
        return xs[max(0, math.ceil(q * len(xs)) - 1)]

    got = {r["country_name"]: r for r in A.approx_invoice_value_percentiles(R.invoice_totals(sales, fees), sales).collect()}
    for country, g in joined.groupby("country_name"):
        r = got[country]
        assert r["invoices"] == len(g)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            e = exact(list(g.v), q)
            assert abs(r[col] - e) <= 0.05 * abs(e), (country, q, r[col], e)


@pytest.mark.parametrize("job", [report_jobs.daily_revenue_moving_average, report_jobs.weekly_demand_forecast])
def test_reports_with_several_steps_read_the_lines_once(spark, sf001, job):
    report = job(spark, sf001)
    assert report.count() > 0
    assert not [path for path in report.inputFiles() if "invoice_lines" in path]  # they read the stored sums
