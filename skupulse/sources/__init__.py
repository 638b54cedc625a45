"""Loading the invoice-line export and its lookup tables."""

from skupulse.sources.files import (
    Tables,
    load_admin_codes,
    load_invoice_lines,
    load_price_bands,
    load_tables,
    read_invoice_lines_stream,
)

__all__ = [
    "Tables",
    "load_admin_codes",
    "load_invoice_lines",
    "load_price_bands",
    "load_tables",
    "read_invoice_lines_stream",
]
