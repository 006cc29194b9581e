"""Schemas and integrity rules of the raw input and of the eight warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

RAW_COLUMNS = (
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("src_order", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DecimalType(18, 6)),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("total_amount", T.DecimalType(29, 6)),
    ]
)


def _s(name, dtype):
    return T.StructField(name, dtype)


LONG, INT, STR, BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
PRICE, AMOUNT = T.DecimalType(10, 2), T.DecimalType(12, 2)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: columns, primary key, unique business key, nullable columns
    and foreign keys (column -> (dimension table, dimension column))."""

    name: str
    schema: T.StructType
    primary_key: str
    business_key: str | None = None
    nullable: tuple = ()
    foreign_keys: dict = field(default_factory=dict)

    @property
    def columns(self):
        return [f.name for f in self.schema.fields]

    @property
    def required(self):
        return [c for c in self.columns if c not in self.nullable]


DIM_DATE = TableSpec(
    "dim_date",
    T.StructType(
        [
            _s("date_key", INT),
            _s("date", T.DateType()),
            _s("day", INT),
            _s("month", INT),
            _s("quarter", INT),
            _s("year", INT),
            _s("day_of_week", INT),
            _s("is_weekend", BOOL),
        ]
    ),
    "date_key",
)
DIM_TIME = TableSpec(
    "dim_time",
    T.StructType([_s("time_key", INT), _s("hour", INT), _s("minute", INT), _s("time_of_day", STR)]),
    "time_key",
)
DIM_COUNTRY = TableSpec(
    "dim_country",
    T.StructType([_s("country_key", LONG), _s("country_name", STR)]),
    "country_key",
    "country_name",
)
DIM_CUSTOMER = TableSpec(
    "dim_customer",
    T.StructType([_s("customer_key", LONG), _s("customer_id", STR), _s("country_name", STR)]),
    "customer_key",
    "customer_id",
    nullable=("country_name",),
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    T.StructType(
        [_s("product_key", LONG), _s("stock_code", STR), _s("description", STR), _s("is_physical", BOOL)]
    ),
    "product_key",
    "stock_code",
)
_FACT_KEYS = {
    "customer_key": ("dim_customer", "customer_key"),
    "product_key": ("dim_product", "product_key"),
    "date_key": ("dim_date", "date_key"),
    "time_key": ("dim_time", "time_key"),
    "country_key": ("dim_country", "country_key"),
}
FACT_SALES = TableSpec(
    "fact_sales",
    T.StructType(
        [
            _s("sales_key", LONG),
            _s("invoice_no", STR),
            _s("customer_key", LONG),
            _s("product_key", LONG),
            _s("date_key", INT),
            _s("time_key", INT),
            _s("country_key", LONG),
            _s("quantity", INT),
            _s("unit_price", PRICE),
            _s("total_amount", AMOUNT),
            _s("is_cancelled", BOOL),
        ]
    ),
    "sales_key",
    foreign_keys=dict(_FACT_KEYS),
)
FACT_INVOICE_FEES = TableSpec(
    "fact_invoice_fees",
    T.StructType(
        [
            _s("fee_key", LONG),
            _s("invoice_no", STR),
            _s("customer_key", LONG),
            _s("product_key", LONG),
            _s("date_key", INT),
            _s("time_key", INT),
            _s("country_key", LONG),
            _s("quantity", INT),
            _s("unit_price", PRICE),
            _s("total_amount", AMOUNT),
            _s("fee_type", STR),
        ]
    ),
    "fee_key",
    foreign_keys=dict(_FACT_KEYS),
)
FACT_INVENTORY_ADJUSTMENTS = TableSpec(
    "fact_inventory_adjustments",
    T.StructType(
        [
            _s("adj_key", LONG),
            _s("invoice_no", STR),
            _s("product_key", LONG),
            _s("date_key", INT),
            _s("time_key", INT),
            _s("quantity", INT),
            _s("unit_price", PRICE),
            _s("total_amount", AMOUNT),
            _s("adjustment_type", STR),
        ]
    ),
    "adj_key",
    foreign_keys={k: v for k, v in _FACT_KEYS.items() if k in ("product_key", "date_key", "time_key")},
)

DIMENSIONS = (DIM_DATE, DIM_TIME, DIM_COUNTRY, DIM_CUSTOMER, DIM_PRODUCT)
FACTS = (FACT_SALES, FACT_INVOICE_FEES, FACT_INVENTORY_ADJUSTMENTS)
TABLES = {t.name: t for t in DIMENSIONS + FACTS}
