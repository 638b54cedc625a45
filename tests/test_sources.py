"""Loading the export: a CSV copy reads back to the same rows as the
Parquet original, bad fields null only themselves, and a file without a
declared column is refused."""

from __future__ import annotations

from collections import Counter

import pytest

from skupulse.sources import load_invoice_lines, load_tables
from tests.compare import normalize_rows
from tests.conftest import data_dir

CSV_WRITE = {
    "header": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "escapeQuotes": "true",
}


def test_csv_round_trip_keeps_every_row(spark, scratch):
    raw = load_tables(spark, f"{data_dir()}/odd").invoice_lines
    path = f"{scratch}/export_csv"
    raw.write.options(**CSV_WRITE).csv(path)
    back = load_invoice_lines(spark, path, fmt="csv", multiline=True)
    assert back.schema == raw.schema
    assert Counter(normalize_rows(back.collect())) == Counter(normalize_rows(raw.collect()))


def test_bad_numbers_null_only_their_field(spark, scratch):
    path = f"{scratch}/bad.csv"
    # Made-up lines: one well formed, one with a text quantity and price.
    with open(path, "w") as fh:
        fh.write("invoice,stock_code,description,quantity,invoice_date,price,customer_id,"
                 "country,loaded_at\n")
        fh.write("489434,85048, LAMP ,12,12/1/09 7:45,6.95,13085,United Kingdom,"
                 "2009-12-02 03:00:00\n")
        fh.write("489435,22350,CAT BOWL,twelve,12/1/09 7:46,n/a,13085,United Kingdom,"
                 "2009-12-02 03:00:01\n")
    rows = load_invoice_lines(spark, path, fmt="csv").orderBy("invoice").collect()
    assert rows[0].quantity == 12 and rows[0].price == 6.95
    assert rows[0].description == " LAMP "
    assert rows[1].quantity is None and rows[1].price is None
    assert rows[1].description == "CAT BOWL" and rows[1].customer_id == 13085


def test_missing_declared_column_is_refused(spark, scratch):
    path = f"{scratch}/narrow"
    spark.range(3).withColumnRenamed("id", "invoice").write.parquet(path)
    with pytest.raises(ValueError, match="stock_code"):
        load_invoice_lines(spark, path)
