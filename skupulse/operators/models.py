"""Learned companions to the fixed churn and risk rules (Spark MLlib).

All three models learn from per-product monthly histories built with
window functions over the activity grid (twelve rows per product, so a
window never holds more than a year of one product). Training is
distributed by MLlib; scoring is a column expression per row.

- ``next_month_churn``: chance that a product active in a month sells
  nothing the month after, trained on earlier months' outcomes.
- ``quarter_silence``: chance that a product sells nothing in the next
  three months, trained on earlier quarters; scored for October to
  December as a learned alternative to the fourth-quarter trend rule.
- ``december_demand``: a Poisson regression of a month's line count on
  its first nine days and the months before, applied to December, whose
  data stop on the 9th.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skupulse.config import DEFAULT_CONFIG, AnalysisConfig
from skupulse.functions.expressions import month_label

HISTORY_FEATURES = [
    "active_0", "active_1", "active_2", "active_3",
    "log_orders_0", "log_orders_1", "log_orders_2",
    "active_share", "months_since_first", "months_since_last_gap", "log_mean_orders",
]


def _month_index(month: Column) -> Column:
    return month.substr(6, 2).cast("int")


def history_features(activity: DataFrame) -> DataFrame:
    """One row per product-month with the product's history up to and
    including that month: activity flags of the last four months, log
    line counts of the last three, the share of months active so far,
    months since first sale, months since the last inactive month and the
    log mean line count of active months."""
    w = Window.partitionBy("sku").orderBy("month")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idx = _month_index(F.col("month"))
    active = F.col("is_active")
    first_active = F.min(F.when(active == 1, idx)).over(upto)
    last_inactive = F.max(F.when(active == 0, idx)).over(upto)
    active_months = F.sum(active).over(upto)
    orders_active = F.sum(F.when(active == 1, F.col("orders"))).over(upto)
    return activity.select(
        "sku", "month", "is_active", "orders",
        *[F.coalesce(F.lag(active, k).over(w), F.lit(0)).cast("double").alias(f"active_{k}")
          if k else active.cast("double").alias("active_0") for k in range(4)],
        *[F.log1p(F.coalesce(F.lag("orders", k).over(w), F.lit(0))).alias(f"log_orders_{k}")
          if k else F.log1p(F.col("orders")).alias("log_orders_0") for k in range(3)],
        (active_months / idx).alias("active_share"),
        F.coalesce(idx - first_active, F.lit(-1)).cast("double").alias("months_since_first"),
        (idx - F.coalesce(last_inactive, F.lit(0))).cast("double").alias("months_since_last_gap"),
        F.log1p(F.coalesce(orders_active / active_months, F.lit(0.0))).alias("log_mean_orders"),
        F.lead(active, 1).over(w).alias("active_next"),
        (F.lead(active, 1).over(w) + F.lead(active, 2).over(w) + F.lead(active, 3).over(w))
        .alias("active_next3"),
    )


def _classifier(label: str) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=HISTORY_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol=label, maxIter=100,
                           regParam=0.01, elasticNetParam=0.0, standardization=False),
    ])


def _probability(scored: DataFrame) -> Column:
    return vector_to_array(F.col("probability"))[1]


def auc(scored: DataFrame, label: str, score: str) -> float | None:
    """Area under the ROC curve, or None unless both outcomes occur."""
    kinds = scored.agg(F.count_distinct(label)).first()[0]
    if kinds < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                         metricName="areaUnderROC").evaluate(
        scored.select(F.col(score).cast("double").alias(score),
                      F.col(label).cast("double").alias(label)))


def _unscored(targets: DataFrame, column: str) -> DataFrame:
    """The products without a score, where no history is there to learn from."""
    return targets.select("sku", F.lit(None).cast("double").alias(column))


# Next-month churn

def next_month_churn_training(features: DataFrame, last_known: str) -> DataFrame:
    """Active product-months whose next month is no later than
    ``last_known``, labelled 1 when the product sold nothing next month."""
    return (features.where((F.col("is_active") == 1) & (F.col("month") < last_known))
            .withColumn("label", (F.col("active_next") == 0).cast("double")))


def next_month_churn(activity: DataFrame,
                     score_month: str = "2010-10") -> tuple[DataFrame, PipelineModel | None]:
    """Churn probability for next month of every product active in
    ``score_month``, learned from the months up to ``score_month`` only."""
    history = activity.where(F.col("month") <= score_month)
    features = history_features(history)
    targets = features.where((F.col("month") == score_month) & (F.col("is_active") == 1))
    training = next_month_churn_training(features, score_month)
    if training.isEmpty():
        return _unscored(targets, "churn_probability"), None
    model = _classifier("label").fit(training)
    scored = model.transform(targets)
    return scored.select("sku", _probability(scored).alias("churn_probability")), model


# Quarter silence

def quarter_silence(activity: DataFrame, config: AnalysisConfig = DEFAULT_CONFIG
                    ) -> tuple[DataFrame, PipelineModel | None]:
    """Chance of no sales in the three risk months for each product that
    sold before them, learned from earlier three-month spells."""
    first_risk = config.month_label(config.risk_months[0])
    as_of = config.month_label(config.risk_months[0] - 1)
    history = activity.where(F.col("month") < first_risk)
    features = history_features(history).where(F.col("months_since_first") >= 0)
    last_anchor = config.month_label(config.risk_months[0] - 4)
    training = (features.where(F.col("month") <= last_anchor)
                .withColumn("label", (F.col("active_next3") == 0).cast("double")))
    targets = features.where(F.col("month") == as_of)
    if training.isEmpty():
        return _unscored(targets, "silent_probability"), None
    model = _classifier("label").fit(training)
    scored = model.transform(targets)
    return scored.select("sku", _probability(scored).alias("silent_probability")), model


# December demand

def month_day_profile(transactions: DataFrame, cutoff_day: int = 9) -> DataFrame:
    """Lines per product and month: all of them and those dated on or
    before day ``cutoff_day``."""
    dated = transactions.where(F.col("order_date").isNotNull())
    return dated.groupBy("sku", month_label(F.col("order_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.dayofmonth("order_date") <= cutoff_day).alias("lines_early"))


DEMAND_FEATURES = ["log_early", "log_prev_1", "log_prev_2", "log_prev_3", "log_year_ago"]


def demand_features(profile: DataFrame, months: list[str]) -> DataFrame:
    """A dense product-by-month frame over ``months`` (zero-filled) with
    the log counts a month's forecast uses."""
    calendar = F.array(*[F.lit(m) for m in months])
    grid = (profile.select("sku").distinct()
            .select("sku", F.explode(calendar).alias("month"))
            .join(profile, ["sku", "month"], "left").fillna(0, ["lines", "lines_early"]))
    w = Window.partitionBy("sku").orderBy("month")

    def lag(k: int) -> Column:
        return F.coalesce(F.lag("lines", k).over(w), F.lit(0))

    return grid.select(
        "sku", "month", "lines", "lines_early",
        F.log1p("lines_early").alias("log_early"),
        F.log1p(lag(1)).alias("log_prev_1"), F.log1p(lag(2)).alias("log_prev_2"),
        F.log1p(lag(3)).alias("log_prev_3"), F.log1p(lag(12)).alias("log_year_ago"))


def december_demand(transactions: DataFrame, first_month: str = "2009-12",
                    forecast_month: str = "2010-12", train_from: str = "2010-01",
                    cutoff_day: int = 9) -> tuple[DataFrame, PipelineModel | None]:
    """Forecast full-month lines of ``forecast_month`` per product from its
    first ``cutoff_day`` days and earlier months (Poisson regression,
    trained on the complete months from ``train_from`` on)."""
    year, month = int(first_month[:4]), int(first_month[5:7])
    months = []
    while True:
        label = f"{year}-{month:02d}"
        months.append(label)
        if label >= forecast_month:
            break
        month += 1
        if month > 12:
            year, month = year + 1, 1
    features = demand_features(month_day_profile(transactions, cutoff_day), months)
    training = features.where((F.col("month") >= train_from) & (F.col("month") < forecast_month))
    if training.isEmpty():
        targets = features.where(F.col("month") == forecast_month)
        return targets.select("sku", F.col("lines_early").cast("bigint").alias("lines_to_date"),
                              F.lit(None).cast("double").alias("forecast_lines")), None
    model = Pipeline(stages=[
        VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="lines",
                                    maxIter=50, regParam=0.01),
    ]).fit(training)
    target = features.where(F.col("month") == forecast_month)
    forecast = model.transform(target).select(
        "sku", F.col("lines_early").cast("bigint").alias("lines_to_date"),
        F.greatest(F.col("prediction"), F.col("lines_early").cast("double"))
        .alias("forecast_lines"))
    return forecast, model
