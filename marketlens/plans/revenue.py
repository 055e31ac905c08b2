"""Revenue over time and across sellers and products: trend, volatility, concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import DEFAULT, ModelConfig
from marketlens.functions import bands, ratio
from marketlens.operators.analytic import mean_of, pareto, period_trend, volatility
from marketlens.plans.sellers import delivered_item_lines
from marketlens.sources.tables import MarketTables

TREND_COLUMNS = ["order_month", "monthly_revenue", "order_count", "avg_order_value", "mom_change",
                 "mom_growth_pct", "cumulative_revenue", "rolling_3m_avg"]


def monthly_revenue_trend(fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Monthly revenue with change, growth, running total and moving mean over present months.

    The month table has one row per calendar month with orders, so its window runs
    over a few hundred rows at most, whatever the order volume.
    """
    months = fm.groupBy("order_month").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("monthly_revenue"),
        F.count(F.lit(1)).alias("order_count"),
        mean_of("revenue").alias("avg_order_value"),
    )
    return period_trend(months, "order_month", "monthly_revenue", window=config.rolling_window).select(
        *TREND_COLUMNS).orderBy("order_month")


def revenue_volatility(trend: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """One row: dispersion of monthly revenue and a stability rating (NULL CV is Volatile)."""
    v = volatility(trend, "monthly_revenue")
    v = v.withColumns({
        "revenue_range": (F.col("max_monthly_revenue") - F.col("min_monthly_revenue")).cast("decimal(28,2)"),
        "stability_rating": bands(F.col("coefficient_of_variation"), config.stability_bounds,
                                  config.stability_default, "<"),
    })
    return v.select("months_analyzed", "mean_monthly_revenue", "stddev_monthly_revenue",
                    "coefficient_of_variation", "min_monthly_revenue", "max_monthly_revenue", "revenue_range",
                    "stability_rating")


def revenue_concentration(fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Pareto curve of seller revenue: share %, cumulative share % and rank, largest first."""
    sellers = fm.groupBy("seller_id").agg(F.sum("revenue").cast("decimal(28,2)").alias("seller_revenue"))
    out = pareto(sellers, "seller_id", "seller_revenue", share="revenue_share_pct",
                 cumulative="cumulative_share_pct", rank="revenue_rank", buckets=config.order_buckets)
    return out.select("seller_id", "seller_revenue", "revenue_share_pct", "cumulative_share_pct",
                      "revenue_rank")


def top_seller_share(concentration: DataFrame, n: int = 10) -> DataFrame:
    """Revenue and share of total held by the ``n`` largest sellers (ties by seller id)."""
    total = concentration.agg(F.sum("seller_revenue")).scalar()
    top = concentration.orderBy(F.col("seller_revenue").desc_nulls_last(), "seller_id").limit(n)
    out = top.agg(F.count(F.lit(1)).alias("seller_count"),
                  F.sum("seller_revenue").cast("decimal(28,2)").alias("top_revenue"))
    return out.withColumn("top_share_pct", ratio(F.col("top_revenue"), total) * 100.0)


def monthly_revenue_export(trend: DataFrame) -> DataFrame:
    """The monthly trend in the published export shape (month as ``yyyy-MM`` text)."""
    return trend.select(
        F.date_format("order_month", "yyyy-MM").alias("order_month"),
        F.col("monthly_revenue").cast("double").alias("revenue"),
        "order_count",
        "avg_order_value",
    ).orderBy("order_month")


def seller_monthly_revenue_trend(fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Per seller and month with orders: revenue, change, growth, running total, moving mean.

    Windows are partitioned by seller over the seller's months, so even the largest
    seller's window holds one row per month.
    """
    months = fm.groupBy("seller_id", "order_month").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("monthly_revenue"),
        F.count(F.lit(1)).alias("order_count"),
    )
    out = period_trend(months, "order_month", "monthly_revenue", window=config.rolling_window,
                       partition_by=["seller_id"])
    return out.select("seller_id", "order_month", "monthly_revenue", "order_count", "mom_change",
                      "mom_growth_pct", "cumulative_revenue", "rolling_3m_avg")


def seller_revenue_volatility(seller_trend: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Per seller: dispersion of its monthly revenue and a stability rating."""
    v = volatility(seller_trend, "monthly_revenue", partition_by=["seller_id"])
    v = v.withColumn("stability_rating", bands(F.col("coefficient_of_variation"), config.stability_bounds,
                                               config.stability_default, "<"))
    return v.select("seller_id", "months_analyzed", "mean_monthly_revenue", "stddev_monthly_revenue",
                    "coefficient_of_variation", "stability_rating")


def product_revenue_pareto(tables: MarketTables, master: DataFrame | None = None,
                           config: ModelConfig = DEFAULT) -> DataFrame:
    """Pareto curve of item revenue (price + freight) by product over delivered orders."""
    lines = delivered_item_lines(tables, master)
    products = lines.groupBy("product_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0)))
        .cast("decimal(28,2)").alias("product_revenue"))
    out = pareto(products, "product_id", "product_revenue", share="revenue_share_pct",
                 cumulative="cumulative_share_pct", rank="revenue_rank", buckets=config.order_buckets)
    return out.select("product_id", "product_revenue", "revenue_share_pct", "cumulative_share_pct", "revenue_rank")
