"""Declared schemas of the input export and of every stored table."""

from __future__ import annotations

from pyspark.sql import types as T

# Money types: four decimals hold every unit price exactly (half pennies
# included); revenue is kept to the penny.
PRICE_TYPE = T.DecimalType(12, 4)
MONEY_TYPE = T.DecimalType(18, 2)

INVOICE_LINES = T.StructType([
    T.StructField("invoice", T.StringType(), True),
    T.StructField("stock_code", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("quantity", T.LongType(), True),
    T.StructField("invoice_date", T.StringType(), True),
    T.StructField("price", T.DoubleType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("loaded_at", T.TimestampType(), True),
])

RAW_COLUMNS = [f.name for f in INVOICE_LINES.fields]
# Every raw column but the load time: the identity of a sale line.
LINE_COLUMNS = [c for c in RAW_COLUMNS if c != "loaded_at"]

ADMIN_CODES = T.StructType([
    T.StructField("code", T.StringType(), True),
    T.StructField("meaning", T.StringType(), True),
])

PRICE_BANDS = T.StructType([
    T.StructField("price_tier", T.StringType(), True),
    T.StructField("lower_price", T.DoubleType(), True),
    T.StructField("upper_price", T.DoubleType(), True),
])

TRANSACTIONS_DDL = (
    "order_id string, sku string, product_name string, quantity bigint, "
    "order_date date, unit_price decimal(12,4), line_revenue decimal(18,2), "
    "customer_id string, country string"
)

SKU_CATALOG_DDL = (
    "sku string, product_name string, avg_unit_price decimal(18,2), "
    "price_tier string, first_seen_date date, last_seen_date date, "
    "active_lifespan_days bigint, total_orders bigint, "
    "total_units_sold bigint, total_revenue decimal(18,2)"
)

SKU_ACTIVITY_DDL = (
    "sku string, month string, orders bigint, revenue decimal(18,2), "
    "is_active int"
)

SKU_CHURN_DDL = (
    SKU_ACTIVITY_DDL
    + ", was_active_last_month int, was_active_2mo_ago int, sku_status string"
)

AT_RISK_DDL = (
    "sku string, oct_orders bigint, nov_orders bigint, dec_orders bigint, "
    "risk_flag string"
)


def ddl_columns(ddl: str) -> list[str]:
    """Column names of a DDL string, in order."""
    return [part.strip().split(" ")[0] for part in ddl.split(",") if part.strip()
            and not part.strip()[0].isdigit()]
