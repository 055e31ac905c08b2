"""Approximate analyses built on Spark's mergeable sketches (bounded memory per group)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import DEFAULT, ModelConfig
from marketlens.functions import month_start
from marketlens.plans.sellers import SEGMENTS, seller_totals
from marketlens.sources.tables import MarketTables


def approx_buyers_by_month(tables: MarketTables, rsd: float = 0.01) -> DataFrame:
    """Per purchase month: exact distinct orders and HyperLogLog++ estimate of distinct buyers.

    All statuses count. The estimate's relative standard deviation is ``rsd``; orders of
    unknown customers add no buyer.
    """
    orders = tables.once("market_orders", ["customer_id", "order_purchase_timestamp"], by=["order_id"])
    customers = tables.once("customers", ["customer_unique_id"])
    o = orders.select("order_id", "customer_id", month_start("order_purchase_timestamp").alias("order_month"))
    o = o.join(customers, "customer_id", "left")
    return o.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_buyers"),
    ).orderBy("order_month")


def approx_top_products(tables: MarketTables, n: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``n`` products on the most item lines with approximate line counts.

    A frequent-items sketch holds at most ``tracked`` products at a time, however many there are. Its counts
    are off by at most a few lines in every ``tracked``; with no more products than that, they are exact.
    """
    lines = tables.once("order_items", ["product_id"])
    top = lines.agg(F.call_function("approx_top_k", F.col("product_id"), F.lit(n), F.lit(tracked)).alias("top"))
    top = top.select(F.inline("top")).toDF("product_id", "approx_lines")
    # ``n`` rows: ranking them needs no distribution.
    return top.select(
        F.row_number().over(Window.orderBy(F.col("approx_lines").desc(), F.col("product_id"))).alias("rank"),
        "product_id", "approx_lines").orderBy("rank")


def approx_seller_segments(fm: DataFrame, config: ModelConfig = DEFAULT, accuracy: int = 10000) -> DataFrame:
    """Seller segments split at approximate medians (Greenwald-Khanna sketches)."""
    sellers = seller_totals(fm)
    cuts = sellers.agg(
        F.percentile_approx("total_revenue", 0.5, accuracy).alias("_mx"),
        F.percentile_approx("avg_cm_pct", 0.5, accuracy).alias("_my"),
    )
    row = cuts.select(F.struct("_mx", "_my").alias("s")).scalar()
    mx, my = row.getField("_mx"), row.getField("_my")
    star, risk, growth, exit_ = SEGMENTS
    x, y = F.col("total_revenue"), F.col("avg_cm_pct")
    seg = (F.when((x >= mx) & (y >= my), F.lit(star)).when((x >= mx) & (y < my), F.lit(risk))
           .when((x < mx) & (y >= my), F.lit(growth)).otherwise(F.lit(exit_)))
    return sellers.select("seller_id", seg.alias("seller_segment"))
