"""Business rules of the retail warehouse: code lists, labels, formats and limits.

The values below decide which fact table a line reaches and how it is labelled, so they
are kept together here and passed on as parameter defaults.
"""

# Stock codes of non-physical products (postage, discounts, samples, bank and platform
# fees).  Matched exactly and case-sensitively: 'post' is an ordinary product.
FEE_CODES = ("POST", "DOT", "C2", "D", "M", "m", "BANK CHARGES", "AMAZONFEE", "CRUK", "S")

# Fee type by fee code; every other fee code is a financial fee.
FEE_TYPE_BY_CODE = {
    "POST": "Shipping",
    "DOT": "Shipping",
    "C2": "Shipping",
    "D": "Discount",
    "S": "Sample",
}
OTHER_FEE_TYPE = "Financial Fee"
SHIPPING_FEE_TYPE = "Shipping"
DISCOUNT_FEE_TYPE = "Discount"

# The discount code, whose positive quantities are negated in the fee fact.
DISCOUNT_CODE = "D"

# Stock code of bad-debt write-offs; it is a physical code and goes to adjustments at any price.
WRITE_OFF_CODE = "B"
WRITE_OFF_TYPE = "Bad Debt Write-off"

# Adjustment types by substring of the line's own cleaned description; first match wins.
ADJUSTMENT_KEYWORDS = (
    ("DAMAGE", "Damaged"),
    ("LOST", "Lost"),
    ("FOUND", "Found"),
    ("DESTROYED", "Destroyed"),
    ("CHECK", "Stock Check"),
)
OTHER_ADJUSTMENT_TYPE = "Warehouse Adjustment"
# Adjustment types that count as shrinkage (stock lost for good).
SHRINK_TYPES = ("Damaged", "Lost", "Destroyed")
FOUND_TYPE = "Found"

# Raw values that mean "no value" in the exports (besides the empty field).
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "nan", "NaN", "None", "n/a", "#N/A", "<NA>")

# Layouts of InvoiceDate in the order they are tried, so month first whenever both fit.  Letters
# are those of Spark's date patterns; a part in brackets may be absent, and so may a time of day.
DATE_LAYOUTS = ("M/d/yyyy H:mm[:ss]", "d/M/yyyy H:mm", "yyyy-MM-dd HH:mm:ss")
# Layouts that deliveries from more than one export program use.
DELIVERY_DATE_LAYOUTS = (
    "M/d/yyyy[ H:mm[:ss]]", "M/d/yyyyTH:mm[:ss]", "d/M/yyyy[ H:mm[:ss]]", "d/M/yyyyTH:mm[:ss]",
    "yyyy-MM-dd[ H:mm[:ss]]", "yyyy-MM-ddTH:mm[:ss]",
)

# Fill values of the cleaning step.
UNKNOWN_DESCRIPTION = "UNKNOWN"
GUEST_CUSTOMER_ID = "-1"
MISSING_TEXT = "nan"

# Parts of the day by hour: (first hour, last hour, label); other hours are night.
# Labels: morning, afternoon, night.
DAY_PARTS = ((5, 11, "Sáng"), (12, 17, "Trưa/Chiều"))
NIGHT_LABEL = "Tối/Đêm"

# Declared text lengths of the warehouse columns, in characters.
TEXT_LIMITS = {
    "invoice_no": 50,
    "customer_id": 50,
    "stock_code": 50,
    "country_name": 100,
    "description": 255,
    "time_of_day": 20,
    "fee_type": 50,
    "adjustment_type": 100,
}

# Declared money columns: precision and scale.
UNIT_PRICE_PRECISION = 10
TOTAL_AMOUNT_PRECISION = 12
MONEY_SCALE = 2

# Batch size of fact inserts over JDBC.
JDBC_FACT_BATCH_ROWS = 20000
