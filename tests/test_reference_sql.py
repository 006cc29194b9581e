"""Report jobs against their DuckDB reference statements, on the shared tables and the odd copy."""

import os

import duckdb
import pytest

from compare import same_rows
from starloom.plans import report_jobs, warehouse_jobs
from starloom.plans.reference_sql import names, reference_sql

JOBS = {n: getattr(report_jobs, n, None) or getattr(warehouse_jobs, n) for n in names()}


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("invoice_lines", "dw_customer", "dw_product", "dw_country", "dw_date", "dw_fact_sales"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


# The odd copy has fee lines without a price, which must fail a fee load (SQL cannot say so).
MUST_FAIL = {("fact_invoice_fees", "odd"): "fee or adjustment line without unit_price"}
FEE_WITHOUT_PRICE = "SELECT count(*) FROM routed WHERE in_fees AND unit_price IS NULL"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    if (name, scale) in MUST_FAIL:
        from starloom.plans.reference_sql import reference_sql as _sql
        from starloom.plans.warehouse import LoadValidationError

        prefix = _sql(name)[: _sql(name).index(", dc AS")]
        assert _duck(folder, prefix + FEE_WITHOUT_PRICE)[0][0] > 0
        with pytest.raises(LoadValidationError, match=MUST_FAIL[(name, scale)]):
            JOBS[name](spark, folder).collect()
        return
    actual = JOBS[name](spark, folder).collect()
    expected = _duck(folder, reference_sql(name))
    ok, why = same_rows(actual, expected)
    assert ok, f"{name} at {scale}: {why}"
