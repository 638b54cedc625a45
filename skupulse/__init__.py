"""Product churn and catalog health on Spark.

The package turns a raw retail invoice-line export into a cleaned
transactions table, a product catalog, a product-by-month activity grid,
monthly lifecycle statuses and a fourth-quarter risk watchlist, plus the
audit and reconciliation reports around them. Every operator is a
DataFrame transformation built from Spark's own expressions.

Layout:

- ``sources``: loading the export and its lookup tables.
- ``functions``: column expressions shared by the operators.
- ``operators``: the DataFrame transformations, one module per subject.
- ``plans``: jobs that run operators end to end and store tables.
- ``streaming``: Structured Streaming versions of the cleaning and
  aggregation steps.
"""

__version__ = "0.1.0"
