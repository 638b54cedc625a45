"""What buyers do after a product stopped selling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skupulse.functions.expressions import pct

LAST_DAY = date(2010, 12, 9)


def buyers_by_day(visits: DataFrame, days: int) -> DataFrame:
    """day, all_buyers and all_back: customers who bought in the ``days`` that end with
    the day, and those of them who bought in the ``days`` after it.

    ``visits`` holds each customer's sale days once. Between two visits a customer
    counts for one run of days in either figure, so only the changes at the ends of
    these runs are added up, and the window reads one row per calendar day. Days
    without a change have no row; every sale day has one.
    """
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    runs = visits.select("order_date", following.alias("following")).select(
        F.col("order_date").alias("since"),
        F.least(F.date_add("order_date", days), F.col("following")).alias("until"),
        F.when(F.col("following").isNotNull(), F.greatest("order_date", F.date_sub("following", days))).alias("back_since"))
    back = F.when(F.col("back_since") < F.col("until"), 1).otherwise(0)
    changes = runs.select(F.inline(F.array(*[
        F.struct(F.col(day).alias("day"), F.lit(buyers).alias("buyers"), (back * sign).alias("back"))
        for day, buyers, sign in (("since", 1, 0), ("until", -1, 0), ("back_since", 0, 1), ("until", 0, -1))])))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.where(F.col("day").isNotNull()).groupBy("day").agg(F.sum("buyers").alias("buyers"), F.sum("back").alias("back")).select(
        "day", F.sum("buyers").over(so_far).alias("all_buyers"), F.sum("back").over(so_far).alias("all_back"))


def buyers_after_product_exit(transactions: DataFrame, last_day: date = LAST_DAY, days: int = 90) -> DataFrame:
    """Per product without a sale in the ``days`` up to ``last_day``: the customers who
    bought it in its last ``days``, how many of them bought anything in the ``days``
    after, and the same two figures for the customers of all products.

    Lines without a date are left out, and repeated lines change nothing. Customers
    meet products by equal keys, with one row per customer that lists their sale days.
    """
    dated = transactions.where(F.col("order_date").isNotNull())
    visits = dated.select("customer_id", "order_date").distinct()
    bought = dated.groupBy("sku", "customer_id").agg(F.max("order_date").alias("bought"))
    ended = bought.groupBy("sku").agg(F.max("bought").alias("last_sale_date")).where(
        F.col("last_sale_date") <= F.date_sub(F.lit(last_day), days))
    buyers = bought.join(ended, "sku").where(F.col("bought") > F.date_sub("last_sale_date", days))
    calendars = visits.groupBy("customer_id").agg(F.collect_list("order_date").alias("sale_days"))
    came_back = F.exists("sale_days", lambda d: (d > F.col("last_sale_date"))
                         & (d <= F.date_add("last_sale_date", days)))
    own = buyers.join(calendars, "customer_id").groupBy("sku", "last_sale_date").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(came_back).alias("buyers_back"))
    everyone = buyers_by_day(visits, days)
    return own.join(everyone, F.col("last_sale_date") == F.col("day")).select(
        "sku", "last_sale_date", "buyers", "buyers_back",
        pct(F.col("buyers_back"), F.col("buyers")).alias("back_pct"), "all_buyers", "all_back",
        pct(F.col("all_back"), F.col("all_buyers")).alias("all_back_pct"))
