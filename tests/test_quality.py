"""Integrity checks and raw-line validation on small made-up rows with injected violations."""
from starloom.operators.cleaning import clean_invoice_lines
from starloom.schemas import RAW_COLUMNS

RAW = "src_order long, src_file string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)
GOOD = ("1001", "100A", "red mug", "6", "12/3/2010 8:26", "2.55", "17.0", "United Kingdom")


def _raw(spark, rows):
    return spark.createDataFrame([(i + 1, "f.csv", *r) for i, r in enumerate(rows)], RAW)


def test_null_tokens_are_looked_up_in_one_set(spark, capsys):
    clean_invoice_lines(_raw(spark, [GOOD])).filter("unit_price > 0 and customer_id <> '-1'").explain()
    plan = capsys.readouterr().out
    assert "INSET" in plan and "IN (NA" not in plan
    raw = _raw(spark, [("", "N/A", "nan", "6", "12/3/2010 8:26", "#N/A", "<NA>", " NA")])
    (line,) = clean_invoice_lines(raw).collect()
    assert (line["invoice_no"], line["stock_code"], line["description"]) == (None, "nan", "UNKNOWN")
    assert (line["unit_price"], line["customer_id"], line["country"]) == (None, "-1", "NA")
