"""Explicit schemas for the inputs and the star schema tables. No reader infers types from data."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DOUBLE_ARRAY = ArrayType(DOUBLE)
BOOLEAN = BooleanType()
DATE = DateType()
# Invoice timestamps are the shop's local time, so no result depends on the session time zone.
TIMESTAMP_NTZ = TimestampNTZType()
# Use decimals for money so that sums do not depend on how the rows are partitioned.
MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_line_columns(
    invoice_date: DataType, customer_id: DataType
) -> dict[str, DataType]:
    return {
        "invoice_no": TEXT,
        "stock_code": TEXT,
        "description": TEXT,
        "quantity": LONG,
        "invoice_date": invoice_date,
        "unit_price": DOUBLE,
        "customer_id": customer_id,
        "country": TEXT,
    }


# Raw lines store the date as text and the customer ID as a spreadsheet float; typed lines cast both.
RAW_COLUMNS = _build_line_columns(invoice_date=TEXT, customer_id=DOUBLE)
TYPED_COLUMNS = _build_line_columns(invoice_date=TIMESTAMP_NTZ, customer_id=LONG)

# Maps each column to its header in workbook exports and CSV deliveries.
EXPORT_HEADERS = {
    "invoice_no": "InvoiceNo",
    "stock_code": "StockCode",
    "description": "Description",
    "quantity": "Quantity",
    "invoice_date": "InvoiceDate",
    "unit_price": "UnitPrice",
    "customer_id": "CustomerID",
    "country": "Country",
}

RAW_LINES_SCHEMA = build_schema(row_id=LONG, **RAW_COLUMNS)
STAGED_LINES_SCHEMA = build_schema(row_id=LONG, **TYPED_COLUMNS)
WORKBOOK_LINES_SCHEMA = build_schema(file_name=TEXT, sheet_row=INT, **RAW_COLUMNS)
BINARY_FILES_SCHEMA = build_schema(file_name=TEXT, content=BinaryType())
TEXT_FILES_SCHEMA = build_schema(file_name=TEXT, content=TEXT)

COUNTRY_DIMENSION_SCHEMA = build_schema(country_id=LONG, country=TEXT)
CUSTOMER_DIMENSION_SCHEMA = build_schema(customer_id=LONG, country_id=LONG)
PRODUCT_DIMENSION_SCHEMA = build_schema(
    product_id=LONG, stock_code=TEXT, description=TEXT, unit_price=DOUBLE
)
TIME_DIMENSION_SCHEMA = build_schema(
    time_id=LONG, invoice_date=TIMESTAMP_NTZ, year=INT, month=INT, day=INT
)
SALES_FACT_SCHEMA = build_schema(
    customer_id=LONG,
    country_id=LONG,
    time_id=LONG,
    invoice_no=TEXT,
    product_id=LONG,
    quantity=LONG,
    total_price=MONEY,
)
REJECTED_CUSTOMERS_SCHEMA = build_schema(
    customer_id=LONG, country=TEXT, country_id=LONG, reason=TEXT
)

# Lines with the same key are duplicates, regardless of invoice number. The highest-cardinality
# column comes first so that most sort comparisons are resolved on the first column.
LINE_KEY = ("invoice_date", "customer_id", "stock_code")
VARIANT = ("stock_code", "description", "unit_price")
FACT_KEY = ("customer_id", "country_id", "time_id", "invoice_no", "product_id")


class StarSchema(NamedTuple):
    """DataFrames for the four dimension tables and the fact table."""

    countries: DataFrame
    customers: DataFrame
    products: DataFrame
    times: DataFrame
    facts: DataFrame
