"""Reconciliation and sales reports over the clean transactions.

Distinct counts are exact (``count_distinct``); per-group keys are
pre-aggregated by Spark's partial aggregation before any shuffle, which
keeps the best-selling product and the wholesale accounts from
concentrating raw lines in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skupulse.config import DEFAULT_CONFIG, AnalysisConfig
from skupulse.functions.expressions import (
    normalize_order_date,
    exact_round_ratio,
    month_label,
    normalize_sku,
    pct,
    share_of_total,
    year_label,
)
from skupulse.operators.cleaning import ADMIN_FLAG, with_admin_flag
from skupulse.schemas import MONEY_TYPE


def clean_row_count(transactions: DataFrame) -> DataFrame:
    return transactions.agg(F.count(F.lit(1)).alias("clean_rows"))


def distinct_entities(transactions: DataFrame) -> DataFrame:
    """Exact distinct products and customers."""
    return transactions.agg(
        F.count_distinct("sku").alias("total_skus"),
        F.count_distinct("customer_id").alias("total_customers"))


def revenue_by_year(transactions: DataFrame) -> DataFrame:
    """Lines, products, customers and revenue per year of the order date."""
    return (transactions.groupBy(year_label(F.col("order_date")).alias("year")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("sku").alias("active_skus"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("line_revenue").cast(MONEY_TYPE).alias("total_revenue"),
    ).orderBy(F.asc_nulls_first("year")))


def order_date_preview(transactions: DataFrame, n: int = 10) -> DataFrame:
    return transactions.select("order_id", "order_date").limit(n)


def country_volume(transactions: DataFrame) -> DataFrame:
    """Lines, customers and revenue per country and its share of lines."""
    per_country = transactions.groupBy("country").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("line_revenue").cast(MONEY_TYPE).alias("revenue"),
    )
    return (share_of_total(per_country, "lines", "pct_of_lines")
            .orderBy(F.desc("lines"), F.asc_nulls_first("country")))


def _dated_months(transactions: DataFrame) -> DataFrame:
    return (transactions.where(F.col("order_date").isNotNull())
            .withColumn("order_month", month_label(F.col("order_date"))))


def monthly_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Exact distinct products, customers and invoices per sale month."""
    return (_dated_months(transactions).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sku").alias("skus"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("order_id").alias("invoices"),
    ).orderBy("order_month"))


def monthly_invoice_counts(transactions: DataFrame) -> DataFrame:
    """Per month, lines against distinct invoices and revenue per invoice."""
    per_month = _dated_months(transactions).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("invoices"),
        F.sum("line_revenue").cast(MONEY_TYPE).alias("revenue"),
    )
    return per_month.select(
        "order_month", "lines", "invoices",
        exact_round_ratio(F.col("lines"), F.col("invoices"), places=2).alias("lines_per_invoice"),
        "revenue",
        exact_round_ratio(F.col("revenue"), F.col("invoices"), places=2)
        .alias("revenue_per_invoice"),
    ).orderBy("order_month")


def customer_concentration(transactions: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` customers with most revenue, their shares and the running
    share. Ranking is a top-k (bounded), and the grand total is a scalar
    subquery, so no step gathers all customers in one task."""
    per_customer = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_revenue").cast(MONEY_TYPE).alias("revenue"))
    total = transactions.agg(F.sum("line_revenue")).scalar()
    top = per_customer.orderBy(F.desc("revenue"), F.asc("customer_id")).limit(n)
    ranked = Window.orderBy(F.desc("revenue"), F.asc("customer_id"))
    running = ranked.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (top.select(
        F.row_number().over(ranked).cast("int").alias("rank"),
        "customer_id", "lines", "revenue",
        pct(F.col("revenue"), total, places=2).alias("pct_of_revenue"),
        pct(F.sum("revenue").over(running), total, places=2).alias("cumulative_pct"),
    ).orderBy("rank"))


def sku_customer_reach(transactions: DataFrame) -> DataFrame:
    """Per product: lines, distinct buyers, countries and invoices, and the
    top buyer's share of the lines."""
    per_buyer = transactions.groupBy("sku", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    buyers = per_buyer.groupBy("sku").agg(
        F.count(F.lit(1)).alias("customers"), F.max("n").alias("top_lines"))
    spread = transactions.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("order_id").alias("invoices"))
    joined = spread.join(buyers, "sku", "inner")
    return joined.select(
        "sku", "lines", "customers", "countries", "invoices",
        pct(F.col("top_lines"), F.col("lines")).alias("top_customer_share_pct"),
    ).orderBy("sku")


def basket_products(transactions: DataFrame) -> DataFrame:
    """One row per invoice and product on it; lines without invoice are left out."""
    return transactions.where(F.col("order_id").isNotNull()).select("order_id", "sku").distinct()


def bought_together(baskets: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of products that at least one in ``one_in`` invoices hold
    together, with their support and lift.

    Takes the rows of ``basket_products``. A product of a frequent pair is
    itself on that many invoices, so all others go before pairs are formed:
    at most ``one_in`` x the mean number of products per invoice are left,
    however large the catalog. Invoices meet themselves in an ordinary join,
    which Spark splits where one of them is very large.
    """
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    frequent = (baskets.groupBy("sku").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") * one_in >= total))
    held = baskets.join(frequent, "sku")
    a = held.select("order_id", F.col("sku").alias("sku_a"), F.col("n").alias("baskets_a"))
    b = held.select("order_id", F.col("sku").alias("sku_b"), F.col("n").alias("baskets_b"))
    pairs = (a.join(b, "order_id").where(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b", "baskets_a", "baskets_b")
             .agg(F.count(F.lit(1)).alias("baskets"))
             .where(F.col("baskets") * one_in >= total))
    both, every = F.col("baskets").cast("double"), total.cast("double")
    return pairs.select(
        "sku_a", "sku_b", "baskets", "baskets_a", "baskets_b",
        (both * 100 / every).alias("support_pct"),
        (both * every / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"))


def _sales_and_returns(raw: DataFrame, admin_codes: DataFrame, config: AnalysisConfig) -> DataFrame:
    """Product lines of known customers with ``is_sale`` and ``is_return``."""
    flagged = with_admin_flag(raw, admin_codes)
    code, description, quantity = F.trim(F.col("stock_code")), F.col("description"), F.col("quantity")
    product_line = (code.isNotNull() & (F.length(code) >= config.min_code_length)
                    & ~F.col(ADMIN_FLAG) & F.col("customer_id").isNotNull()
                    & (F.col("price") > 0))
    named = description.isNotNull() & (F.trim(description) != "")
    return (flagged.where(product_line & (((quantity > 0) & named) | (quantity < 0)))
            .withColumns({"is_sale": quantity > 0, "is_return": quantity < 0}))


def returns_matched_to_sales(raw: DataFrame, admin_codes: DataFrame,
                             config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Returned units per customer, product and day, beside the customer's
    latest purchase of the product up to then and the units bought and
    returned so far.

    Lines are summed per day first; a window then looks back over the days
    of one customer and product.
    """
    units = F.col("quantity")
    days = (_sales_and_returns(raw, admin_codes, config)
            .groupBy(F.col("customer_id").cast("string").alias("customer_id"),
                     normalize_sku(F.col("stock_code")).alias("sku"),
                     normalize_order_date(F.col("invoice_date")).alias("return_date"))
            .agg(F.sum(F.when(F.col("is_sale"), units).otherwise(0)).alias("bought"),
                 F.sum(F.when(F.col("is_return"), -units).otherwise(0)).alias("returned"))
            .where(F.col("return_date").isNotNull()))
    so_far = (Window.partitionBy("customer_id", "sku").orderBy("return_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select(
        "customer_id", "sku", "return_date", F.col("returned").alias("units_returned"),
        F.max(F.when(F.col("bought") > 0, F.col("return_date"))).over(so_far).alias("last_sale_date"),
        F.sum("bought").over(so_far).alias("units_bought_to_date"),
        F.sum("returned").over(so_far).alias("units_returned_to_date"),
    ).where(F.col("units_returned") > 0).select(
        "customer_id", "sku", "return_date", "units_returned", "last_sale_date",
        F.datediff("return_date", "last_sale_date").alias("days_since_sale"),
        "units_bought_to_date", "units_returned_to_date")


def return_lines(raw: DataFrame, admin_codes: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Dated return lines of products and known customers, with positive units."""
    return _sales_and_returns(raw, admin_codes, config).where("is_return").select(
        "invoice", normalize_sku(F.col("stock_code")).alias("sku"), F.col("customer_id").cast("string"),
        normalize_order_date(F.col("invoice_date")).alias("return_date"),
        (-F.col("quantity")).alias("units_returned"), "loaded_at").where(F.col("return_date").isNotNull())


def dated_units(raw: DataFrame, admin_codes: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """customer_id, day and ``over``: units returned (positive) or bought (negative),
    for every dated sale and return line of a product."""
    return _sales_and_returns(raw, admin_codes, config).select(
        F.col("customer_id").cast("string"), normalize_order_date(F.col("invoice_date")).alias("day"),
        (-F.col("quantity")).alias("over")).where(F.col("day").isNotNull())


def price_periods(transactions: DataFrame) -> DataFrame:
    """sku, price_since, price_until and paid_price: the most frequent price of each
    sale day (the lower of two equally frequent ones), in force until the day before
    the product's next sale day. The last period has no end."""
    prices = (transactions.where(F.col("order_date").isNotNull())
              .groupBy("sku", "order_date", "unit_price").agg(F.count(F.lit(1)).alias("n")))
    days = prices.groupBy("sku", F.col("order_date").alias("price_since")).agg(
        F.min(F.struct((-F.col("n")).alias("rank"), "unit_price"))["unit_price"].alias("paid_price"))
    following = F.lead("price_since").over(Window.partitionBy("sku").orderBy("price_since"))
    return days.select("sku", "price_since", F.date_sub(following, 1).alias("price_until"), "paid_price")


def returns_at_paid_price(raw: DataFrame, admin_codes: DataFrame, transactions: DataFrame,
                          config: AnalysisConfig = DEFAULT_CONFIG, bucket_days: int = 32) -> DataFrame:
    """Every dated return line at the price customers were paying on its day,
    whatever price it was booked at; no price before the product's first sale.

    Periods are cut into buckets of ``bucket_days`` days, so a return meets only the
    few periods of its product that touch its bucket. A product's returns are
    never gathered in one task: returns are joined, not windowed.
    """
    returns = return_lines(raw, admin_codes, config)

    def bucket(day: Column) -> Column:
        return F.floor(F.unix_date(day) / bucket_days)

    last = F.greatest(returns.agg(F.max("return_date")).scalar(), F.col("price_since"))
    periods = price_periods(transactions).withColumn("price_until", F.coalesce("price_until", last)).withColumn(
        "bucket", F.explode(F.sequence(bucket(F.col("price_since")), bucket(F.col("price_until")))))
    found = returns.withColumn("bucket", bucket(F.col("return_date"))).alias("r").join(
        periods.alias("p"), (F.col("r.sku") == F.col("p.sku")) & (F.col("r.bucket") == F.col("p.bucket"))
        & F.col("return_date").between(F.col("price_since"), F.col("price_until")), "left")
    return found.select(
        "invoice", "r.sku", "customer_id", "return_date", "units_returned", "price_since", "paid_price",
        F.round(F.col("units_returned") * F.col("paid_price"), 2).cast(MONEY_TYPE).alias("return_value"))


def sales_cube(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lines, revenue and distinct customers for every combination of price tier,
    country and month, with all subtotals.

    ``by_tier``, ``by_country`` and ``by_month`` are 1 where a row stands for one value
    of that column and 0 where it covers all. Lines are added up per product and
    customer before the tiers are joined and the eight levels are formed.
    """
    sums = transactions.groupBy(
        "sku", "customer_id", "country", month_label(F.col("order_date")).alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_revenue").alias("revenue"))
    buyers = sums.join(catalog.select("sku", "price_tier"), "sku").groupBy(
        "price_tier", "country", "order_month", "customer_id").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    levels = {"by_tier": "price_tier", "by_country": "country", "by_month": "order_month"}
    return buyers.cube(*levels.values()).agg(
        *[(1 - F.grouping(c)).cast("int").alias(name) for name, c in levels.items()],
        F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        F.count_distinct("customer_id").alias("customers"))


def sku_returns_netting(raw: DataFrame, admin_codes: DataFrame,
                        config: AnalysisConfig = DEFAULT_CONFIG) -> DataFrame:
    """Units sold against units returned per product, treating returns as
    their own lines rather than dropping them."""
    quantity, is_sale, is_return = F.col("quantity"), F.col("is_sale"), F.col("is_return")
    lines = _sales_and_returns(raw, admin_codes, config)
    per_sku = lines.groupBy(normalize_sku(F.col("stock_code")).alias("sku")).agg(
        F.coalesce(F.sum(F.when(is_sale, quantity)), F.lit(0)).alias("units_sold"),
        F.coalesce(-F.sum(F.when(is_return, quantity)), F.lit(0)).alias("units_returned"),
        F.count_if(is_return).alias("return_lines"),
    )
    return per_sku.select(
        "sku", F.col("units_sold").cast("bigint"), F.col("units_returned").cast("bigint"),
        "return_lines",
        (F.col("units_sold") - F.col("units_returned")).cast("bigint").alias("net_units"),
        pct(F.col("units_returned"), F.col("units_sold")).alias("return_rate_pct"),
    ).orderBy("sku")
