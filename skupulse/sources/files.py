"""Readers for the invoice-line export (CSV or Parquet) and lookup tables.

The export is always read with its declared schema. Parquet files are
checked for every declared column, then cast; CSV files are read as text
with the header validated against the schema, then converted column by
column, so that a malformed number only nulls its own field and raw
whitespace in text fields survives.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skupulse.schemas import ADMIN_CODES, INVOICE_LINES, PRICE_BANDS


class Tables(NamedTuple):
    """The three inputs of the analysis."""

    invoice_lines: DataFrame
    admin_codes: DataFrame
    price_bands: DataFrame


def _check_columns(found: T.StructType, wanted: T.StructType, path: str) -> None:
    names = set(found.fieldNames())
    missing = [f.name for f in wanted.fields if f.name not in names]
    if missing:
        raise ValueError(f"{path} lacks declared column(s): {', '.join(missing)}")


def _cast_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def _read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(path)
    _check_columns(df.schema, schema, path)
    return _cast_to(df, schema)


# An unquoted empty field is NULL and a quoted one (``""``) is empty
# text. Spark's reader gives both the same value unless the marker it
# uses for an unquoted empty field differs from the empty value, so a
# control character that never occurs in the export stands in for it.
CSV_NULL_MARKER = "\u0001"


def _csv_reader(spark: SparkSession, schema: T.StructType, multiline: bool):
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True)
                                for f in schema.fields])
    return (spark.read.schema(text_schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("mode", "FAILFAST")
            .option("nullValue", CSV_NULL_MARKER)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("multiLine", multiline))


def _numeric(text: F.Column, to: T.DataType) -> F.Column:
    """Text field to a number: blank means NULL, junk means NULL."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed.try_cast(to))


def _from_csv_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            out.append(c.alias(f.name))
        else:
            out.append(_numeric(c, f.dataType).alias(f.name))
    return df.select(*out)


def load_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                       multiline: bool = False) -> DataFrame:
    """Load the raw export from ``path`` (a file or a folder of files).

    ``fmt`` is ``"parquet"`` or ``"csv"`` (with a header line). Rows come
    back unchanged with the declared types; repeated rows are kept. Set
    ``multiline`` only for CSV files whose quoted fields hold line breaks,
    since such files cannot be split across tasks.
    """
    if fmt == "parquet":
        return _read_parquet(spark, path, INVOICE_LINES)
    if fmt == "csv":
        text = _csv_reader(spark, INVOICE_LINES, multiline).csv(path)
        return _from_csv_text(text, INVOICE_LINES)
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


# Column names of the dataset as published, with those used here.
PUBLISHED_COLUMNS = {
    "Invoice": "invoice", "StockCode": "stock_code", "Description": "description",
    "Quantity": "quantity", "InvoiceDate": "invoice_date", "Price": "price",
    "Customer ID": "customer_id", "Country": "country",
}


def load_published_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The dataset in its published CSV form as invoice lines without a load time.

    Columns are found by the names in the header. Text is kept as it is,
    line breaks included; an empty field is NULL. Whole numbers may end in
    ``.0``. A file that lacks a column is refused, and so is a folder whose
    files order their columns differently. Without line breaks inside fields,
    ``multiline=False`` lets many tasks read one file.
    """
    text = (spark.read.option("header", True).option("multiLine", multiline).option("escape", '"')
            .option("enforceSchema", False).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    missing = [name for name in PUBLISHED_COLUMNS if name not in text.columns]
    if missing:
        raise ValueError(f"{path} lacks column(s): {', '.join(missing)}")
    kinds = {f.name: f.dataType for f in INVOICE_LINES.fields}
    out = []
    for published, name in PUBLISHED_COLUMNS.items():
        field = F.nullif(F.col(f"`{published}`"), F.lit(""))
        if isinstance(kinds[name], T.LongType):
            field = _numeric(field, T.DecimalType(38, 6)).cast(T.LongType())
        elif not isinstance(kinds[name], T.StringType):
            field = _numeric(field, kinds[name])
        out.append(field.alias(name))
    return text.select(*out, F.lit(None).cast(kinds["loaded_at"]).alias("loaded_at"))


def read_invoice_lines_stream(spark: SparkSession, folder: str,
                              fmt: str = "parquet",
                              max_files_per_trigger: int | None = None,
                              recursive: bool = False) -> DataFrame:
    """The export folder as a stream: each new file is a new arrival batch,
    taken oldest first. ``recursive`` also reads files in subfolders."""
    reader = spark.readStream.schema(INVOICE_LINES).option("recursiveFileLookup", recursive)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(folder)
    if fmt == "csv":
        text_schema = T.StructType([T.StructField(f.name, T.StringType(), True)
                                    for f in INVOICE_LINES.fields])
        text = (spark.readStream.schema(text_schema).option("header", True)
                .option("recursiveFileLookup", recursive)
                .option("nullValue", CSV_NULL_MARKER).option("emptyValue", "")
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False))
        if max_files_per_trigger:
            text = text.option("maxFilesPerTrigger", max_files_per_trigger)
        return _from_csv_text(text.csv(folder), INVOICE_LINES)
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def load_admin_codes(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, ADMIN_CODES)


def load_price_bands(spark: SparkSession, path: str) -> DataFrame:
    return _read_parquet(spark, path, PRICE_BANDS)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Load ``invoice_lines``, ``admin_codes`` and ``price_bands`` Parquet
    files from one folder."""
    folder = folder.rstrip("/")
    return Tables(
        load_invoice_lines(spark, f"{folder}/invoice_lines.parquet"),
        load_admin_codes(spark, f"{folder}/admin_codes.parquet"),
        load_price_bands(spark, f"{folder}/price_bands.parquet"),
    )
