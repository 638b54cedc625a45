"""The command line lists the report jobs and runs one."""

from __future__ import annotations

from skupulse.__main__ import main, report_jobs
from tests.conftest import data_dir


def test_report_names_are_the_report_jobs():
    names = report_jobs()
    assert {"monthly_retention", "sku_catalog", "risk_watchlist", "clean_transactions"} <= set(names)
    assert all(not n.startswith("_") for n in names)


def test_report_to_csv(spark, scratch):
    target = f"{scratch}/retention"
    main(["report", "monthly_retention", f"{data_dir()}/sf0.001", "--csv", target])
    back = spark.read.option("header", True).csv(target)
    assert back.count() == 12
    assert back.columns[:2] == ["month", "retained"]
