"""Churn of lasting products: codes that follow each other under one name.

A product that moves to a new code looks like one lost and one gained. Codes with
nearly the same name, where one begins after the other ended, are linked; all
codes that hang together are one lasting product.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skupulse.config import DEFAULT_CONFIG, AnalysisConfig
from skupulse.functions.expressions import HASH, row_hash
from skupulse.operators.catalog import likely_duplicate_skus, name_words
from skupulse.operators.churn import sku_churn
from skupulse.schemas import MONEY_TYPE


def successions(catalog: DataFrame, store: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """Links (sku_a, sku_b) from products to likely successors: enough to hold together
    all that hang together, without every pair of products of one name.

    Of the products with the same words, the first to end precedes whatever any of them
    precedes, and the last to begin follows whatever any of them follows. Only these two
    are compared with those of other names. Any other product is linked to the last that
    the one precedes and to the first that the other follows, if it does so itself.
    """
    dated = (catalog.where("first_seen_date IS NOT NULL").withColumn("words", name_words())
             .where(F.size("words") > 0).select("*", *row_hash(["words"])))
    ends = dated.groupBy(*HASH).agg(F.min(F.struct("last_seen_date", "sku")).alias("early"),
                                    F.max(F.struct("first_seen_date", "sku")).alias("late"))
    compared = ends.select(F.explode(F.array("early.sku", "late.sku")).alias("sku"))
    found = store("successions", likely_duplicate_skus(catalog.join(compared, "sku", "left_semi"), min_gap_days=1)
                  .select("sku_a", "sku_b", "gap_days"))
    last = found.groupBy(F.col("sku_a").alias("early_sku")).agg(F.max(F.struct("gap_days", "sku_b")).alias("last"))
    first = found.groupBy(F.col("sku_b").alias("late_sku")).agg(F.max(F.struct("gap_days", "sku_a")).alias("first"))
    each = dated.join(ends, HASH)
    followed = each.join(last, F.col("early.sku") == F.col("early_sku")).where(
        F.col("last_seen_date") < F.date_add("early.last_seen_date", F.col("last.gap_days")))
    preceded = each.join(first, F.col("late.sku") == F.col("late_sku")).where(
        F.col("first_seen_date") > F.date_sub("late.first_seen_date", F.col("first.gap_days")))
    return (found.select("sku_a", "sku_b")
            .unionByName(followed.select(F.col("sku").alias("sku_a"), F.col("last.sku_b").alias("sku_b")))
            .unionByName(preceded.select(F.col("first.sku_a").alias("sku_a"), F.col("sku").alias("sku_b"))))


def lasting_products(links: DataFrame, store: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    """sku and product for every linked sku: the lowest sku that a way along
    ``links`` (sku_a, sku_b) leads to.

    In each round a sku takes the lowest product among its own and its
    neighbours', then the product that this one has by now, so the way left to go
    about halves. ``store`` keeps a table under a name and returns it.
    """
    both = links.select("sku_a", "sku_b").unionByName(
        links.select(F.col("sku_b").alias("sku_a"), F.col("sku_a").alias("sku_b"))).distinct()
    both = store("product_links", both)
    known = store("lasting_products", both.groupBy(F.col("sku_a").alias("sku")).agg(
        F.least(F.first("sku_a"), F.min("sku_b")).alias("product")))
    while True:
        near = (both.join(known, both["sku_b"] == known["sku"]).groupBy("sku_a")
                .agg(F.min("product").alias("near")))
        lower = known.join(near, known["sku"] == near["sku_a"]).select(
            "sku", F.col("product").alias("before"), F.least("product", "near").alias("next"))
        ahead = known.select(F.col("sku").alias("next"), F.col("product").alias("beyond"))
        moved = store("lasting_products", lower.join(ahead, "next").select(
            "sku", F.least("next", "beyond").alias("product"), "before"))
        known = moved.select("sku", "product")
        if moved.where("product != before").isEmpty():
            return known


def product_lineage_churn(activity: DataFrame, catalog: DataFrame, products: DataFrame,
                          config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Monthly sales and lifecycle status of each lasting product sold in the year.

    ``products`` comes from ``lasting_products``; a sku without a link is a product
    of its own. ``codes`` counts a product's skus in the whole catalog.
    """
    linked = catalog.select("sku").join(products, "sku", "left").select(
        "sku", F.coalesce("product", "sku").alias("product"))
    codes = linked.groupBy("product").agg(F.count(F.lit(1)).alias("codes"))
    months = activity.join(linked, "sku").groupBy("product", "month").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.max("is_active").alias("is_active"))
    return sku_churn(months, config, key="product").join(codes, "product").select(
        "product", "month", "codes", "orders", "revenue", "is_active", F.col("sku_status").alias("product_status"))
