"""Orders in which customers buy products, mined by prefix projection.

A frequent sequence is kept with the customers who bought it and the first day on
which each had completed it. Only what they bought after that day can extend it,
so every round looks at the customers of the sequences found before.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def purchase_sequences(transactions: DataFrame, store: Callable[[str, DataFrame], DataFrame],
                       one_in: int = 4, longest: int = 3) -> DataFrame:
    """Sequences of 2 to ``longest`` products that at least one in ``one_in``
    customers buy one after the other, each on a later day.

    Returns products (in order), customers, the percent of all customers who buy
    them so, and ``follow_pct``: of those who buy all but the last in order, the
    percent who go on to buy the last. Lines without a date are left out;
    repeated lines change nothing. A sequence may name a product twice.
    ``store`` keeps a table under a name and returns it.

    A customer's purchases of frequent products are paired with each other. There
    are at most ``one_in`` times as many such products as a customer buys on
    average, however large the catalog.
    """
    dated = transactions.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
    bought = store("purchase_days", dated.groupBy("customer_id", "sku").agg(
        F.array_sort(F.collect_set("order_date")).alias("days")))
    total = bought.agg(F.count_distinct("customer_id")).scalar()
    held = bought.select(F.array("sku").alias("products"), "customer_id", F.col("days")[0].alias("done"))
    levels = []
    for length in range(1, longest + 1):
        counts = store(f"purchase_sequences_{length}", held.groupBy("products").agg(
            F.count(F.lit(1)).alias("customers")).where(F.col("customers") * one_in >= total))
        levels.append(counts)
        if length == 1:
            bought = bought.join(counts.select(F.col("products")[0].alias("sku")), "sku", "left_semi")
        if length < longest:
            held = store(f"purchase_prefixes_{length}", held.join(counts, "products", "left_semi"))
            later = F.filter("days", lambda day: day > F.col("done"))
            held = (held.join(bought, "customer_id").where(F.array_max("days") > F.col("done"))
                    .select(F.concat("products", F.array("sku")).alias("products"), "customer_id",
                            F.get(later, F.lit(0)).alias("done")))
    begun = reduce(DataFrame.unionByName, levels).select(
        F.col("products").alias("begun"), F.col("customers").alias("began"))
    longer = reduce(DataFrame.unionByName, levels[1:]).withColumn(
        "begun", F.slice("products", F.lit(1), F.size("products") - 1))
    return longer.join(begun, "begun").select(
        "products", "customers", (100 * F.col("customers") / total).alias("customers_pct"),
        (100 * F.col("customers") / F.col("began")).alias("follow_pct"))
