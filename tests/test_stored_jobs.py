"""Jobs that store tables: their reports against the reference SQL, and
the guarantees around storing (atomic replacement, resuming a stopped
refresh, appending a window or a month only once)."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skupulse.config import AnalysisConfig
from skupulse.operators import cleaning as cleaning_ops
from skupulse.plans import exports, stages
from skupulse.plans.stages import Analysis
from skupulse.plans.store import TableStore
from tests.compare import duckdb_for, normalize_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return f"{data_dir()}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_for(folder)


def small_folder() -> str:
    return f"{data_dir()}/sf0.001"


def test_failed_write_leaves_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(5))
    bad = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("id"))
    with pytest.raises(Exception):
        store.write("t", bad)
    assert store.read("t").count() == 5
    store.write("t", spark.range(7))
    assert store.read("t").count() == 7


def test_quarantine_and_clean_lines_add_up_to_raw(spark):
    folder = f"{data_dir()}/odd"
    quarantined = stages.rejected_line_quarantine(spark, folder).count()
    a = Analysis.open(spark, folder)
    clean = cleaning_ops.clean_transactions(a.tables.invoice_lines, a.tables.admin_codes).count()
    assert quarantined + clean == a.tables.invoice_lines.count()


def test_extracts_read_back_as_reports(spark, scratch):
    a = Analysis.open(spark, small_folder(), store_folder=scratch)
    stages.refresh(a)
    target = f"{scratch}/extracts"
    written = {r.extract_name: r.row_count for r in exports.export_extracts(a, target).collect()}
    for name, report in exports.report_extracts(a).items():
        back = exports.read_csv(spark, f"{target}/{name}", report.schema)
        assert normalize_rows(back.collect()) == normalize_rows(report.collect()), name
        assert written[name] == report.count()
        with open(next(os.path.join(f"{target}/{name}", f)
                       for f in sorted(os.listdir(f"{target}/{name}"))
                       if f.endswith(".csv"))) as fh:
            assert fh.readline().strip() == ",".join(report.columns)


def test_partitioned_store_has_one_folder_per_month(spark, scratch):
    a = Analysis.open(spark, small_folder(), store_folder=scratch)
    tx = cleaning_ops.clean_transactions(a.tables.invoice_lines, a.tables.admin_codes)
    stored = exports.write_transactions_by_month(a.store, tx)
    folders = {f for f in os.listdir(a.store.location("transactions_by_month"))
               if f.startswith("order_month=")}
    months = {r.order_month for r in stored.select("order_month").distinct().collect()}
    assert folders == {f"order_month={m if m is not None else '__HIVE_DEFAULT_PARTITION__'}"
                       for m in months}
    assert Counter(normalize_rows(stored.drop("order_month").collect())) == \
        Counter(normalize_rows(tx.collect()))


# Changed exports

def copy_of_export(spark, target: str, keep=None) -> None:
    """The smallest export, or the lines that ``keep`` selects, under ``target``."""
    for name in ("admin_codes", "price_bands", "invoice_lines"):
        table = spark.read.parquet(f"{small_folder()}/{name}.parquet")
        if keep is not None and name == "invoice_lines":
            table = table.where(keep)
        table.write.mode("overwrite").parquet(f"{target}/{name}.parquet")


# Merges that stop between two writes

class Stopped(Exception):
    pass


def test_two_years_have_tables_of_their_own(spark):
    grids = {}
    for year in (2010, 2009):
        a = Analysis.open(spark, small_folder(), config=AnalysisConfig(analysis_year=year))
        grids[year] = {r.month[:4] for r in a.stored("sku_activity").select("month").distinct().collect()}
    assert grids == {2010: {"2010"}, 2009: {"2009"}}
