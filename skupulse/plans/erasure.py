"""Removing customers from the stored tables when they ask for it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skupulse.plans import stages
from skupulse.plans.stages import TABLE_ORDER, Analysis
from skupulse.session import store_root

TABLES = (*TABLE_ORDER, "quarantine")
# Tables of single lines; the others hold figures derived from transactions.
LINE_TABLES = ("transactions", "quarantine")


def _other_customer_tables(a: Analysis) -> list[str]:
    """Further tables of the store with rows of single customers, such as the lines by month."""
    return [name for name in a.store.tables() if name not in TABLES and "customer_id" in a.store.read(name).columns]


def erase(a: Analysis, customers: Sequence[int]) -> DataFrame:
    """Remove the customers' lines from the stored tables of ``a`` and restate
    every figure that included them; rows of the six tables before and after. Any
    other table that ``a.store`` replaces as a whole loses the customers' rows too.

    The store keeps a table's last version beside the live one, so each
    table is written twice: afterwards neither holds the customers. Every
    step replaces a whole table from what is left, so a removal that stopped
    is simply called again. The raw export is not changed.
    """
    before = {r.table_name: r.row_count for r in stages.table_counts(a, TABLES).collect()}
    listed = F.col("customer_id").cast("string").isin([str(c) for c in customers])
    others = _other_customer_tables(a)
    for name in (*LINE_TABLES, *others):
        a.store.write(name, a.stored(name).where(~F.coalesce(listed, F.lit(False))), a.store.partition_columns(name))
    stages.store_catalog(a)
    stages.run_activity(a)
    stages.run_churn(a)
    stages.run_risk(a)
    for name in (*TABLES, *others):
        a.store.write(name, a.stored(name), a.store.partition_columns(name))
    rows_before = F.create_map(*[F.lit(v) for pair in before.items() for v in pair])
    return stages.table_counts(a, TABLES).select(
        "table_name", rows_before[F.col("table_name")].cast("bigint").alias("rows_before"),
        F.col("row_count").alias("rows_after"))


def erase_customers(spark: SparkSession, folder: str,
                    customers: Sequence[int] = (12117, 12133)) -> DataFrame:
    """Build the tables of the export in a store of their own and remove the
    customers from them. Reports go on reading the export's shared tables;
    ``erase`` takes any store."""
    a = Analysis.open(spark, folder, store_root(spark, folder, "erasure"))
    stages.refresh(a)
    stages.store_quarantine(a)
    return erase(a, customers)
