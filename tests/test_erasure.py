"""Removing customers from the stored tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from skupulse.plans import erasure, stages
from skupulse.plans.stages import Analysis
from skupulse.plans.store import TableStore
from tests.compare import normalize_rows
from tests.conftest import data_dir


def contents(a: Analysis) -> dict[str, Counter]:
    return {name: Counter(normalize_rows(a.stored(name).collect())) for name in erasure.TABLES}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def example(request, spark, tmp_path_factory):
    """A folder, some of its customers and the tables as they are without them."""
    root = str(tmp_path_factory.mktemp("without"))
    folder = f"{data_dir()}/{request.param}"
    a = Analysis.open(spark, folder, root)
    lines = a.tables.invoice_lines
    buyers = lines.groupBy("customer_id").count().where("customer_id is not null")
    customers = [r.customer_id for r in buyers.orderBy(F.desc("count"), "customer_id").limit(2).collect()]
    left = lines.where(F.col("customer_id").isNull() | ~F.col("customer_id").isin(customers))
    a.tables = a.tables._replace(invoice_lines=left)
    stages.refresh(a)
    stages.store_quarantine(a)
    return folder, customers, contents(a)


def test_tables_equal_an_export_without_the_customers(spark, scratch, example):
    folder, customers, expected = example
    a = Analysis.open(spark, folder, scratch)
    stages.refresh(a)
    stages.store_quarantine(a)
    a.store.write("raw_lines", a.tables.invoice_lines)
    a.store.write("by_country", a.stored("transactions"), partition_by=["country"])
    before = {name: a.stored(name).count() for name in erasure.TABLES}
    report = {r.table_name: (r.rows_before, r.rows_after) for r in erasure.erase(a, customers).collect()}
    assert contents(a) == expected
    assert report == {name: (before[name], expected[name].total()) for name in erasure.TABLES}
    assert report["transactions"][0] > report["transactions"][1]
    assert a.stored("by_country").count() == expected["transactions"].total()
    assert a.store.partition_columns("by_country") == ["country"]
    assert a.stored("raw_lines").where("customer_id is null").count() == a.tables.invoice_lines.where(
        "customer_id is null").count()
    for table in (*erasure.LINE_TABLES, "raw_lines", "by_country"):
        for slot in ("slot-a", "slot-b"):
            kept = spark.read.parquet(f"{scratch}/{table}/{slot}")
            assert kept.where(F.col("customer_id").cast("long").isin(customers)).isEmpty()
    again = erasure.erase(a, [*customers, -1]).collect()
    assert all(r.rows_before == r.rows_after for r in again)


def test_a_stopped_removal_can_be_run_again(spark, scratch, example, monkeypatch):
    folder, customers, expected = example
    a = Analysis.open(spark, folder, scratch)
    stages.refresh(a)
    stages.store_quarantine(a)
    write = TableStore.write

    def stop_at_catalog(self, name, *args, **kwargs):
        if name == "sku_catalog":
            raise InterruptedError
        return write(self, name, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "write", stop_at_catalog)
        with pytest.raises(InterruptedError):
            erasure.erase(a, customers)
    erasure.erase(a, customers)
    assert contents(a) == expected
