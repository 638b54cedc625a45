"""The product catalog: one row per product ever sold cleanly.

The catalog is built in two aggregation levels. The first groups lines by
product and name with plain fixed-width aggregates, so partial
aggregation collapses even the best-selling product before the shuffle.
The second level sees only (product, name) pairs; it picks the usual
name and adds up the totals. The mean price is kept as an exact sum and
count, so tiers and rounding never depend on floating point.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skupulse.config import DEFAULT_CONFIG, AnalysisConfig
from skupulse.functions.expressions import HASH, pct, row_hash
from skupulse.functions.lookups import price_tier_column, with_price_bands
from skupulse.functions.tasks import shared_word_groups
from skupulse.schemas import MONEY_TYPE

CATALOG_COLUMNS = [
    "sku", "product_name", "avg_unit_price", "price_tier", "first_seen_date",
    "last_seen_date", "active_lifespan_days", "total_orders",
    "total_units_sold", "total_revenue",
]


def name_counts(transactions: DataFrame) -> DataFrame:
    """Lines and totals per product and name: the first aggregation level."""
    return transactions.groupBy("sku", "product_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("unit_price").alias("price_sum"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.sum("quantity").alias("units"),
        F.sum("line_revenue").alias("revenue"),
    )


def usual_name_pick() -> Column:
    """Aggregate over name counts: the most frequent name, ties to the
    lowest name by binary order."""
    return F.min(F.struct((-F.col("lines")).alias("neg_lines"),
                          F.col("product_name").alias("name")))["name"]


def exact_mean_cents(price_sum: Column, lines: Column) -> Column:
    """Mean price rounded half up to the penny, as decimal(18,2).

    ``price_sum`` is the exact decimal sum of positive prices.
    """
    cents = F.call_function("div", price_sum * F.lit(200) + lines, lines * F.lit(2))
    return (cents.cast("decimal(38,0)") / F.lit(100)).cast(MONEY_TYPE)


def catalog_from_name_counts(names: DataFrame, price_bands: DataFrame) -> DataFrame:
    per_sku = names.groupBy("sku").agg(
        usual_name_pick().alias("product_name"),
        F.sum("lines").alias("total_orders"),
        F.sum("price_sum").alias("price_sum"),
        F.min("first_date").alias("first_seen_date"),
        F.max("last_date").alias("last_seen_date"),
        F.sum("units").alias("total_units_sold"),
        F.sum("revenue").alias("total_revenue"),
    )
    return with_price_bands(per_sku, price_bands).select(
        "sku",
        "product_name",
        exact_mean_cents(F.col("price_sum"), F.col("total_orders")).alias("avg_unit_price"),
        price_tier_column(F.col("price_sum"), F.col("total_orders"))
        .alias("price_tier"),
        "first_seen_date",
        "last_seen_date",
        F.datediff("last_seen_date", "first_seen_date").cast("bigint")
        .alias("active_lifespan_days"),
        F.col("total_orders").cast("bigint"),
        F.col("total_units_sold").cast("bigint"),
        F.col("total_revenue").cast(MONEY_TYPE),
    )


def sku_catalog(transactions: DataFrame, price_bands: DataFrame) -> DataFrame:
    """Usual name, mean price and tier, first and last sale, lifespan,
    lines, units and revenue per product over all history."""
    return catalog_from_name_counts(name_counts(transactions), price_bands)


def top_skus_by_revenue(catalog: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with most revenue; ties go to the lower code."""
    return catalog.orderBy(F.desc("total_revenue"), F.asc("sku")).limit(n)


def sku_name_variants(transactions: DataFrame) -> DataFrame:
    """Products sold under more than one name, each name with its lines,
    flagging the name the catalog picks."""
    names = transactions.groupBy("sku", "product_name").agg(
        F.count(F.lit(1)).alias("lines"))
    by_sku = Window.partitionBy("sku")
    pick = F.min(F.struct((-F.col("lines")).alias("neg_lines"),
                          F.col("product_name").alias("name"))).over(by_sku)["name"]
    return (names
            .withColumn("_names", F.count(F.lit(1)).over(by_sku))
            .where(F.col("_names") >= 2)
            .select("sku", "product_name", "lines",
                    (F.col("product_name") == pick).cast("int").alias("is_chosen"))
            .orderBy("sku", F.desc("lines"), "product_name"))


def price_tier_distribution(catalog: DataFrame) -> DataFrame:
    """Products, lines and revenue per tier, with each tier's revenue share."""
    tiers = catalog.groupBy("price_tier").agg(
        F.count(F.lit(1)).alias("skus"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("total_revenue").cast(MONEY_TYPE).alias("total_revenue"),
    )
    total = F.sum("total_revenue").over(Window.partitionBy())
    return (tiers.withColumn("pct_of_revenue", pct(F.col("total_revenue"), total))
            .orderBy("price_tier")
            .select("price_tier", "skus", F.col("total_orders").cast("bigint"),
                    "total_revenue", "pct_of_revenue"))


def price_tier_migration(transactions: DataFrame, price_bands: DataFrame,
                         config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Products sold in both halves of the analysis year with their exact
    mean price and tier in each half, and whether the tier moved up, down
    or not at all, to spot repricing that a whole-history tier hides.

    One aggregation per product with the two halves as conditional sums;
    tier labels sort in tier order, so comparing them gives the direction.
    """
    d = F.col("order_date")
    mid = F.lit(dt.date(config.analysis_year, 7, 1))
    in_year = transactions.where((d >= F.lit(config.year_start)) & (d < F.lit(config.year_end)))
    first = d < mid
    halves = in_year.groupBy("sku").agg(
        F.count_if(first).alias("h1_lines"),
        F.sum(F.when(first, F.col("unit_price"))).alias("h1_sum"),
        F.count_if(~first).alias("h2_lines"),
        F.sum(F.when(~first, F.col("unit_price"))).alias("h2_sum"),
    ).where((F.col("h1_lines") > 0) & (F.col("h2_lines") > 0))
    h1_tier = price_tier_column(F.col("h1_sum"), F.col("h1_lines"))
    h2_tier = price_tier_column(F.col("h2_sum"), F.col("h2_lines"))
    out = with_price_bands(halves, price_bands).select(
        "sku",
        F.col("h1_lines").cast("bigint"),
        exact_mean_cents(F.col("h1_sum"), F.col("h1_lines")).alias("h1_avg_unit_price"),
        h1_tier.alias("h1_price_tier"),
        F.col("h2_lines").cast("bigint"),
        exact_mean_cents(F.col("h2_sum"), F.col("h2_lines")).alias("h2_avg_unit_price"),
        h2_tier.alias("h2_price_tier"),
    )
    move = (F.when(F.col("h2_price_tier") > F.col("h1_price_tier"), F.lit("up"))
            .when(F.col("h2_price_tier") < F.col("h1_price_tier"), F.lit("down"))
            .otherwise(F.lit("same")))
    return out.withColumn("tier_change", move).orderBy("sku")


def sku_survival_curve(catalog: DataFrame, data_end: dt.date = dt.date(2010, 12, 9),
                       silent_days: int = 90) -> DataFrame:
    """Share of products per price tier that outlive each length of life
    (Kaplan-Meier estimate).

    A product has ended if it sold nothing in the last ``silent_days`` days
    before ``data_end``. One that still sells counts as at risk up to its
    present age and never as ended.
    """
    ended = F.datediff(F.lit(data_end), "last_seen_date") > silent_days
    lives = (catalog.where(F.col("first_seen_date").isNotNull())
             .groupBy("price_tier", F.col("active_lifespan_days").alias("days"))
             .agg(F.count(F.lit(1)).alias("products"), F.count_if(ended).alias("ended")))
    tier = Window.partitionBy("price_tier")
    at_risk = F.sum("products").over(tier.orderBy(F.desc("days")))
    steps = lives.withColumn("at_risk", at_risk).where(F.col("ended") > 0)
    outlived = F.product(1 - F.col("ended") / F.col("at_risk")).over(tier.orderBy("days"))
    return steps.select("price_tier", "days", "at_risk", "ended",
                        (100 * outlived).alias("survival_pct")).orderBy("price_tier", "days")


def name_words() -> Column:
    """The distinct words of ``product_name`` in upper case, sorted."""
    pieces = F.split(F.upper("product_name"), r"\s+")
    return F.array_sort(F.array_distinct(F.filter(pieces, lambda w: w != "")))


def _words_by_rarity(names: DataFrame) -> DataFrame:
    """Each distinct word set under its hash: its words, rarest first, and when the
    first of its products ended and the last began."""
    sets = names.groupBy(*HASH).agg(F.first("words").alias("words"), F.min("product.last_seen_date").alias("ended"),
                                    F.max("product.first_seen_date").alias("begun"))
    each = sets.select(*HASH, "ended", "begun", F.explode("words").alias("word"))
    counts = each.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return (each.join(counts, "word").groupBy(*HASH, "ended", "begun")
            .agg(F.array_sort(F.collect_list(F.struct("n", "word")))["word"].alias("words")))


def _similar_word_sets(names: DataFrame, threshold: float, min_gap_days: int | None) -> DataFrame:
    """Pairs of word sets (each with itself too) that share ``threshold`` of
    their words, by their hashes ``a`` and ``b``.

    Two such sets have several words in common among the rarest of each, so
    sets are joined on groups of words (``shared_word_groups``): single words
    are in too many names of a large catalog. Only hashes go through that join,
    and the words of a pair are compared once, however many groups it meets in.
    """
    groups = F.udf(partial(shared_word_groups, threshold=threshold),
                   "array<struct<size_a int, size_b int, is_small boolean, shared string>>", useArrow=True)
    # Finding groups is slow for the few bytes that sets take, so a number is given:
    # Spark would join partitions as small as these into one.
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sets = _words_by_rarity(names).select(F.struct(F.size("words").alias("size"), *HASH).alias("set"), "*")
    each = sets.repartition(tasks, *HASH).select(
        "set", "ended", "begun", F.explode(groups("words")).alias("g")).select(
        "set", "ended", "begun", "g.is_small", F.xxhash64("g.size_a", "g.size_b", "g.shared").alias("group"))
    small, large = each.where("is_small").alias("s"), each.where("NOT is_small").alias("l")
    met = small.join(large, "group").where("s.set <= l.set")
    if min_gap_days is not None:
        met = met.where((F.datediff("l.begun", "s.ended") >= min_gap_days)
                        | (F.datediff("s.begun", "l.ended") >= min_gap_days))
    # A pair meets in every group of words that both have.
    met = met.select(F.col("s.set").alias("a"), F.col("l.set").alias("b")).distinct()
    common = F.size(F.array_intersect("words_a", "words_b"))
    return (met.join(sets.select(F.col("set").alias("a"), F.col("words").alias("words_a")), "a")
            .join(sets.select(F.col("set").alias("b"), F.col("words").alias("words_b")), "b")
            .select("a", "b", (common / (F.size("words_a") + F.size("words_b") - common)).alias("similarity"))
            .where(F.col("similarity") >= threshold))


def likely_duplicate_skus(catalog: DataFrame, threshold: float = 0.75,
                          min_gap_days: int | None = None) -> DataFrame:
    """Pairs of products whose names share at least ``threshold`` of their
    words: often one product that moved to a new code.

    ``sku_a`` is the one seen first; ``gap_days`` runs from its last sale to
    the first sale of ``sku_b``. Names are compared once per distinct word
    set, then their products are paired. ``min_gap_days`` leaves out pairs with a
    shorter gap or none before their names are compared.
    """
    names = catalog.select(
        F.struct(F.col("first_seen_date").isNull().alias("undated"), "first_seen_date", "sku",
                 "product_name", "last_seen_date").alias("product"),
        name_words().alias("words"),
    ).where(F.size("words") > 0).select("*", *row_hash(["words"]))
    key = F.struct(F.size("words").alias("size"), *HASH)
    left = names.select(key.alias("a"), F.col("product").alias("x"))
    right = names.select(key.alias("b"), F.col("product").alias("y"))
    pairs = (_similar_word_sets(names, threshold, min_gap_days).join(left, "a").join(right, "b")
             .where((F.col("a") != F.col("b")) | (F.col("x.sku") < F.col("y.sku"))))
    # Products compare by first sale (none: last), then by code.
    x_first = F.col("x") < F.col("y")
    found = pairs.select(
        F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("a"),
        F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("b"), "similarity",
    ).select(
        F.col("a.sku").alias("sku_a"), F.col("b.sku").alias("sku_b"),
        F.col("a.product_name").alias("name_a"), F.col("b.product_name").alias("name_b"),
        "similarity", F.datediff("b.first_seen_date", "a.last_seen_date").alias("gap_days"))
    return found if min_gap_days is None else found.where(F.col("gap_days") >= min_gap_days)
