"""Structured Streaming jobs over the arriving export.

``export_stream.export_stream`` reads the export's landing folder as a
stream, oldest files first; ``start_clean_transactions``, ``start_monthly_sku_sales``,
``start_raw_audit_counts``, ``start_daily_revenue_cutoff`` and
``start_silent_skus`` start the jobs, and ``drain`` ends a processing-time query once it is idle.
"""

__all__ = [
]
