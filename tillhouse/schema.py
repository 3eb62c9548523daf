"""Column names and types of a sales line: one product on one invoice."""

from pyspark.sql import DataFrame

# Maps source CSV header fields to their column names in the lake.
HEADER_NAMES = {
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "UnitPrice": "unit_price",
    "CustomerID": "customer_id",
    "Country": "country",
}
CSV_HEADER = ",".join(HEADER_NAMES)
LINE_COLUMNS = tuple(HEADER_NAMES.values())

# Lines have no ID, so these columns form a composite key, compared with null-safe equality.
LINE_KEY = (
    "invoice_no",
    "stock_code",
    "invoice_date",
    "customer_id",
    "quantity",
    "unit_price",
)

# Columns required for reporting. customer_id is optional so that guest purchases are kept.
REQUIRED_COLUMNS = ("invoice_no", "stock_code", "invoice_date", "country")

TEXT_SCHEMA = ", ".join(f"{name} string" for name in LINE_COLUMNS)
SILVER_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, "
    "invoice_date timestamp_ntz, unit_price double, customer_id string, country string, "
    "ingest_date date, total_price double"
)


def lake_name(name: str) -> str:
    """Map a CSV header field to its lake column name, leaving other names unchanged."""
    return HEADER_NAMES.get(name, name)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename CSV header columns to lake names so that data written by other tools can be read."""
    renames = {name: HEADER_NAMES[name] for name in df.columns if name in HEADER_NAMES}
    return df.withColumnsRenamed(renames) if renames else df


def exactly(name: str) -> str:
    """Quote a column name with backticks, since pass-through column names may contain dots."""
    return "`" + name.replace("`", "``") + "`"
