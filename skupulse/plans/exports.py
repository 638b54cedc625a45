"""Writing results for other tools: dashboard extracts and a month-
partitioned copy of the transactions.

Extracts are CSV with a header line, one folder per report. Sorted
reports are written in order: Spark writes a range-sorted result as part
files in key order, so reading the folder's files in name order gives
the report's order. NULL is written as an empty field and empty text as
``""``, so a read-back keeps the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skupulse.functions.expressions import month_label
from skupulse.operators import churn as churn_ops
from skupulse.operators import cleaning as cleaning_ops
from skupulse.operators import risk as risk_ops
from skupulse.plans.stages import Analysis, refresh
from skupulse.plans.store import TableStore
from skupulse.schemas import TRANSACTIONS_DDL
from skupulse.sources.files import CSV_NULL_MARKER

CSV_OPTIONS = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path`` with ``df``."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract back: an empty field is NULL, ``""`` is empty text."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("nullValue", CSV_NULL_MARKER).option("emptyValue", "")
            .option("enforceSchema", "false").csv(path))


def report_extracts(a: Analysis) -> dict[str, DataFrame]:
    """The six dashboard reports, built from the stored tables."""
    churn = a.stored("sku_churn")
    catalog = a.stored("sku_catalog")
    at_risk = a.stored("at_risk_skus")
    return {
        "monthly_retention": churn_ops.monthly_retention(churn),
        "churn_by_price_tier": churn_ops.churn_by_price_tier(churn, catalog),
        "status_distribution": churn_ops.status_distribution(churn),
        "risk_summary": risk_ops.risk_summary(at_risk),
        "risk_watchlist": risk_ops.risk_watchlist(at_risk, catalog),
        "risk_by_price_tier": risk_ops.risk_by_price_tier(at_risk, catalog),
    }


def export_extracts(a: Analysis, target: str) -> DataFrame:
    """Write every extract under ``target``; one row per extract with the
    data rows read back and the column count."""
    rows = []
    for name, report in report_extracts(a).items():
        path = f"{target.rstrip('/')}/{name}"
        write_csv(report, path)
        back = read_csv(a.store.spark, path, report.schema)
        rows.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("extract_name"), "row_count",
            F.lit(len(report.columns)).cast("int").alias("column_count")))
    out = rows[0]
    for part in rows[1:]:
        out = out.unionByName(part)
    return out


def export_report_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored tables, then write the six CSV extracts."""
    a = Analysis.open(spark, folder)
    refresh(a)
    return export_extracts(a, f"{a.store.root}/extracts")


def write_transactions_by_month(store: TableStore, transactions: DataFrame,
                                name: str = "transactions_by_month") -> DataFrame:
    """Store transactions partitioned by ``order_month`` (NULL dates in one
    partition) so month filters read only their folders.

    Rows are not shuffled by month, which would send a whole month to one
    task; each task sorts its own rows by month and writes one file per
    month it holds.
    """
    by_month = transactions.withColumn("order_month", month_label(F.col("order_date")))
    store.write(name, by_month, partition_by=["order_month"], sort_within=["order_month"])
    return store.read(name, TRANSACTIONS_DDL + ", order_month string")


def partitioned_transactions_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean transactions by order month; rows per partition."""
    a = Analysis.open(spark, folder)
    tx = cleaning_ops.clean_transactions(a.tables.invoice_lines, a.tables.admin_codes, a.config)
    stored = write_transactions_by_month(a.store, tx)
    return stored.groupBy("order_month").agg(F.count(F.lit(1)).alias("row_count"))
