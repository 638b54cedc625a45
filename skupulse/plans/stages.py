"""The stored analysis: four stages that each write tables and report.

1. cleaning: ``transactions`` and ``sku_catalog`` from the raw export;
2. activity: ``sku_activity`` from the stored ``transactions``;
3. churn: ``sku_churn`` from the stored ``sku_activity``;
4. risk: ``at_risk_skus`` from the stored ``sku_activity``.

Each stage reads what the stage before it stored, so the tables cut the
lineage and a later stage can run alone. A store belongs to one version of
the export, so a changed export never meets tables of the one before. Tables are replaced atomically
(``TableStore``); a refresh records every finished stage, so a run that
stopped can be resumed without redoing them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skupulse.config import DEFAULT_CONFIG, STATUS_OTHER, AnalysisConfig, session_config
from skupulse.functions.expressions import pct
from skupulse.operators import activity as activity_ops
from skupulse.operators import catalog as catalog_ops
from skupulse.operators import churn as churn_ops
from skupulse.operators import cleaning as cleaning_ops
from skupulse.operators import dedupe as dedupe_ops
from skupulse.operators import risk as risk_ops
from skupulse.plans.store import TableStore
from skupulse.schemas import (
    AT_RISK_DDL,
    MONEY_TYPE,
    SKU_ACTIVITY_DDL,
    SKU_CATALOG_DDL,
    SKU_CHURN_DDL,
    TRANSACTIONS_DDL,
)
from skupulse.session import export_version, store_root
from skupulse.sources import Tables, load_tables
from skupulse.sources.files import load_admin_codes, load_price_bands, load_published_csv

TABLE_ORDER = ("transactions", "sku_catalog", "sku_activity", "sku_churn", "at_risk_skus")
TABLE_SCHEMAS = {
    "transactions": TRANSACTIONS_DDL,
    "sku_catalog": SKU_CATALOG_DDL,
    "sku_activity": SKU_ACTIVITY_DDL,
    "sku_churn": SKU_CHURN_DDL,
    "at_risk_skus": AT_RISK_DDL,
}
REFRESH_JOB = "full_refresh"


@dataclass
class Analysis:
    """The inputs, the store and the settings of one analysis."""

    tables: Tables
    store: TableStore
    config: AnalysisConfig = DEFAULT_CONFIG

    @classmethod
    def open(cls, spark: SparkSession, folder: str, store_folder: str | None = None,
             config: AnalysisConfig | None = None) -> "Analysis":
        config = config or session_config(spark)
        root = store_folder or store_root(spark, folder, settings=config)
        return cls(load_tables(spark, folder), TableStore(spark, root), config)

    def stored(self, name: str) -> DataFrame:
        """A stored table; one of the five tables is built first if missing."""
        if name in BUILT_BY and not self.store.exists(name):
            BUILT_BY[name](self)
        return self.store.read(name, TABLE_SCHEMAS.get(name))


def _assert_rows(df: DataFrame, condition, message: str) -> DataFrame:
    """Fail the query when ``condition`` is false on any row."""
    return df.where(F.assert_true(condition, F.lit(message)).isNull())


# Stages

def run_cleaning(a: Analysis) -> None:
    raw = a.tables.invoice_lines
    a.store.write("transactions",
                  cleaning_ops.clean_transactions(raw, a.tables.admin_codes, a.config))
    store_catalog(a)


def store_catalog(a: Analysis) -> None:
    a.store.write("sku_catalog",
                  catalog_ops.sku_catalog(a.stored("transactions"), a.tables.price_bands))


def run_activity(a: Analysis) -> None:
    grid = activity_ops.sku_activity(a.stored("transactions"), a.config)
    a.store.write("sku_activity", grid, sort_within=["sku", "month"])


def run_churn(a: Analysis) -> None:
    a.store.write("sku_churn", churn_ops.sku_churn(a.stored("sku_activity"), a.config),
                  sort_within=["sku", "month"])


def run_risk(a: Analysis) -> None:
    a.store.write("at_risk_skus", risk_ops.at_risk_skus(a.stored("sku_activity"), a.config))


BUILT_BY = {"transactions": run_cleaning, "sku_catalog": run_cleaning, "sku_activity": run_activity,
            "sku_churn": run_churn, "at_risk_skus": run_risk}
STAGES: tuple[tuple[str, Callable[[Analysis], None]], ...] = (
    ("cleaning", run_cleaning),
    ("activity", run_activity),
    ("churn", run_churn),
    ("risk", run_risk),
)


# Stage reports

def cleaning_report(a: Analysis) -> DataFrame:
    """Audit counts of the raw log beside the stored transactions' size and
    distinct products and customers."""
    counts = cleaning_ops.cleaning_counts(a.tables.invoice_lines, a.tables.admin_codes, a.config)
    tx = a.stored("transactions").agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count_distinct("sku").alias("total_skus"),
        F.count_distinct("customer_id").alias("total_customers"))
    clean_rows = tx.select("clean_rows").scalar()
    return counts.select(
        "raw_rows", "missing_customer_id", "return_rows", "bad_price_rows",
        clean_rows.alias("clean_rows"),
        pct(F.col("raw_rows") - clean_rows, F.col("raw_rows")).alias("pct_removed"),
        tx.select("total_skus").scalar().alias("total_skus"),
        tx.select("total_customers").scalar().alias("total_customers"))


def activity_report(a: Analysis) -> DataFrame:
    """Grid size and active share, failing if the grid is not SKUs x 12 or
    holds a cell twice."""
    grid = a.stored("sku_activity")
    cells = grid.groupBy("sku", "month").agg(F.count(F.lit(1)).alias("n"))
    duplicates = cells.agg(F.count_if(F.col("n") > 1)).scalar()
    summary = grid.agg(
        F.count_distinct("sku").alias("skus"),
        F.count(F.lit(1)).alias("grid_rows"),
        F.count_if(F.col("is_active") == 1).alias("active_cells"))
    report = summary.select(
        "skus", "grid_rows", "active_cells",
        pct(F.col("active_cells"), F.col("grid_rows")).alias("pct_active"),
        duplicates.alias("duplicate_cells"))
    return _assert_rows(report, (F.col("grid_rows") == F.col("skus") * 12)
                        & (F.col("duplicate_cells") == 0),
                        "activity grid is not 12 distinct months per product")


def churn_report(a: Analysis) -> DataFrame:
    churn = a.stored("sku_churn")
    checked = _assert_rows(churn, F.col("sku_status") != STATUS_OTHER,
                           "a product-month has no lifecycle status")
    return churn_ops.monthly_retention(checked)


def risk_report(a: Analysis) -> DataFrame:
    return risk_ops.risk_summary(a.stored("at_risk_skus"))


def table_counts(a: Analysis, names: tuple[str, ...] = TABLE_ORDER) -> DataFrame:
    parts = [a.stored(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name in names]
    return reduce(DataFrame.unionByName, parts)


# Jobs

def cleaning_run(spark: SparkSession, folder: str) -> DataFrame:
    """First stage: store transactions and the catalog, report the audit."""
    a = Analysis.open(spark, folder)
    run_cleaning(a)
    return cleaning_report(a)


def activity_run(spark: SparkSession, folder: str) -> DataFrame:
    """Second stage: store the activity grid (cleaning first if needed)."""
    a = Analysis.open(spark, folder)
    run_activity(a)
    return activity_report(a)


def churn_run(spark: SparkSession, folder: str) -> DataFrame:
    """Third stage: store lifecycle statuses, report monthly retention."""
    a = Analysis.open(spark, folder)
    run_churn(a)
    return churn_report(a)


def risk_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fourth stage: store the trend flags, report the risk summary."""
    a = Analysis.open(spark, folder)
    run_risk(a)
    return risk_report(a)


def refresh(a: Analysis, run_id: str | None = None) -> tuple[str, int]:
    """Run the stages not yet finished in ``run_id`` (a new run if None).

    Returns the run id and how many stages ran.
    """
    if run_id is None:
        run_id = a.store.new_run(REFRESH_JOB)
    done = a.store.done_stages(REFRESH_JOB, run_id)
    ran = 0
    for stage, step in STAGES:
        if stage in done:
            continue
        step(a)
        a.store.mark_done(REFRESH_JOB, run_id, stage)
        ran += 1
    a.store.mark_done(REFRESH_JOB, run_id, "_complete")
    return run_id, ran


class RefreshLog:
    """Which of the shared folder's stores hold finished tables of an export, in order.
    The log stays when the export changes or goes."""

    def __init__(self, spark: SparkSession, folder: str, config: AnalysisConfig):
        self.spark = spark
        self.log = TableStore(spark, store_root(spark, folder, "refreshes", config, any_version=True))

    def add(self, a: Analysis) -> None:
        stores = self.log.names("finished")
        place = a.store.root.rpartition("/")[2]
        if not stores or max(stores).partition("-")[2] != place:
            self.log.mkdirs("finished")
            self.log.touch(f"finished/{len(stores):012d}-{place}")

    def latest(self) -> TableStore:
        stores = self.log.names("finished")
        if not stores:
            raise FileNotFoundError("the export is gone and no finished refresh of it is stored")
        return TableStore(self.spark, f"{self.log.root.rsplit('/', 2)[0]}/{max(stores).partition('-')[2]}")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """All four stages in order; one row count per stored table."""
    a = Analysis.open(spark, folder)
    refresh(a)
    RefreshLog(spark, folder, a.config).add(a)
    return table_counts(a)


def refresh_published_csv(spark: SparkSession, csv_folder: str, lookup_folder: str,
                          multiline: bool = True) -> DataFrame:
    """The five tables from the dataset's published CSV files; per table its
    rows and summed revenue. ``lookup_folder`` holds the two lookup tables;
    ``multiline=False`` reads files without line breaks in fields faster."""
    tables = Tables(load_published_csv(spark, csv_folder, multiline),
                    load_admin_codes(spark, f"{lookup_folder}/admin_codes.parquet"),
                    load_price_bands(spark, f"{lookup_folder}/price_bands.parquet"))
    a = Analysis(tables, TableStore(spark, store_root(spark, csv_folder, "published")))
    refresh(a)
    revenue = {"transactions": "line_revenue", "sku_catalog": "total_revenue",
               "sku_activity": "revenue", "sku_churn": "revenue"}
    parts = []
    for name in TABLE_ORDER:
        total = F.coalesce(F.sum(revenue[name]), F.lit(0)) if name in revenue else F.lit(None)
        parts.append(a.stored(name).agg(F.count(F.lit(1)).alias("row_count"),
                                        total.cast(MONEY_TYPE).alias("revenue"))
                     .select(F.lit(name).alias("table_name"), "row_count", "revenue"))
    return reduce(DataFrame.unionByName, parts)


def resume_refresh(a: Analysis) -> int:
    """Finish the latest refresh of this store; returns the stages rerun.

    A run that finished is left as it is (0 stages); with no run at all a
    new one starts.
    """
    run_id = a.store.latest_run(REFRESH_JOB)
    if run_id is not None and "_complete" in a.store.done_stages(REFRESH_JOB, run_id):
        return 0
    _, ran = refresh(a, run_id)
    return ran


def restart_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Resume an interrupted refresh; table counts plus the stages rerun."""
    a = Analysis.open(spark, folder)
    ran = resume_refresh(a)
    RefreshLog(spark, folder, a.config).add(a)
    return table_counts(a).withColumn("stages_rerun", F.lit(ran).cast("int"))


def dashboard_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Store every figure of the headline reports as a row of its own, from
    the stored tables alone; return the stored rows.

    While the raw log is there, its tables are built first if they are missing. Once it
    is gone, the tables of its latest refresh go on serving."""
    log = RefreshLog(spark, folder, session_config(spark))
    if "invoice_lines" in export_version(spark, folder):
        a = Analysis.open(spark, folder)
        for name in TABLE_ORDER:
            a.stored(name)
        log.add(a)
    store = log.latest()
    churn, risk, catalog = (store.read(n, TABLE_SCHEMAS[n]) for n in ("sku_churn", "at_risk_skus", "sku_catalog"))
    reports = {
        "monthly_retention": churn_ops.monthly_retention(churn),
        "status_distribution": churn_ops.status_distribution(churn),
        "churn_by_price_tier": churn_ops.churn_by_price_tier(churn, catalog),
        "risk_summary": risk_ops.risk_summary(risk),
        "risk_by_price_tier": risk_ops.risk_by_price_tier(risk, catalog),
    }
    figures = []
    for name, report in reports.items():
        key, *metrics = report.columns
        figures.append(report.select(key, *[F.col(m).cast("double").alias(m) for m in metrics])
                       .unpivot([key], metrics, "metric", "value")
                       .select(F.lit(name).alias("report"), F.col(key).alias("item"), "metric", "value"))
    return store.write("dashboard_metrics", reduce(DataFrame.unionByName, figures))


def store_quarantine(a: Analysis) -> DataFrame:
    rejected = cleaning_ops.rejected_lines(a.tables.invoice_lines, a.tables.admin_codes,
                                           a.config)
    return a.store.write("quarantine", rejected)


def rejected_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Store every rejected raw line with its reason; return the stored table."""
    return store_quarantine(Analysis.open(spark, folder))


def dedupe_resent_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Store the export without resent lines; return the stored table."""
    a = Analysis.open(spark, folder)
    return a.store.write("deduplicated_lines",
                         dedupe_ops.dedupe_resent_lines(a.tables.invoice_lines))


def duplicate_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_ops.duplicate_line_audit(load_tables(spark, folder).invoice_lines)
