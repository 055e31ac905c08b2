"""One row per delivered order, and its financial metrics.

Item, payment and review rows are first counted once and rolled up per order, then
joined to the order. Every roll-up and the order filter share one hash partitioning
on ``order_id``, so the order-level joins need no further shuffle.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.config import DEFAULT, ModelConfig
from marketlens.functions import days_between, month_start, ratio
from marketlens.sources.tables import MarketTables

MASTER_COLUMNS = [
    "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
    "order_estimated_delivery_date", "seller_id", "total_price", "total_freight", "item_count",
    "payment_value", "payment_type", "payment_installments", "customer_state", "customer_city",
    "seller_state", "seller_city", "review_score",
]

FM_COLUMNS = MASTER_COLUMNS + [
    "revenue", "estimated_cogs", "freight_cost", "total_cost", "profit", "contribution_margin_pct",
    "order_month", "order_year", "order_quarter", "delivery_delay_interval", "delivery_delay_days",
    "is_delayed",
]


def delivered_orders(tables: MarketTables, *more: str) -> DataFrame:
    """Orders with status exactly ``delivered`` and both delivery dates, counted once; ``more`` names further columns to keep."""
    delivered = (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull() \
        & F.col("order_estimated_delivery_date").isNotNull()
    columns = ["order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date", *more]
    return tables.once("market_orders", columns, by=["order_id"], where=delivered)


def item_rollup(tables: MarketTables) -> DataFrame:
    """Per order: summed price and freight, line count and the smallest seller id."""
    items = tables.once("order_items", ["seller_id", "price", "freight_value"], by=["order_id"])
    return items.groupBy("order_id").agg(
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
        F.count(F.lit(1)).alias("item_count"),
        F.min("seller_id").alias("seller_id"),
    )


def payment_rollup(tables: MarketTables) -> DataFrame:
    """Per order: summed value, smallest type text and largest installments."""
    pays = tables.once("order_payments", ["payment_type", "payment_installments", "payment_value"],
                       by=["order_id"])
    return pays.groupBy("order_id").agg(
        F.sum("payment_value").alias("payment_value"),
        F.min("payment_type").alias("payment_type"),
        F.max("payment_installments").alias("payment_installments"),
    )


def review_rollup(tables: MarketTables) -> DataFrame:
    """Per order: mean of the non-NULL review scores."""
    revs = tables.once("order_reviews", ["review_score"], by=["order_id"])
    return revs.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def master_orders(tables: MarketTables) -> DataFrame:
    """One row per delivered order with at least one item line.

    The whole order is credited to its smallest ``seller_id``. Orders without
    payments, reviews or a matching customer or seller keep NULLs there.
    """
    customers = tables.dimension("customers", ["customer_state", "customer_city"])
    sellers = tables.dimension("sellers", ["seller_state", "seller_city"])
    m = (
        delivered_orders(tables)
        .join(item_rollup(tables), "order_id", "inner")
        .join(payment_rollup(tables), "order_id", "left")
        .join(review_rollup(tables), "order_id", "left")
        .join(customers, "customer_id", "left")
        .join(sellers, "seller_id", "left")
    )
    return m.select(*MASTER_COLUMNS)


def master_validation(master: DataFrame) -> DataFrame:
    """Order, seller and customer counts of the master table, and orders missing payment."""
    return master.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("seller_id").alias("unique_sellers"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum(F.when(F.col("payment_value").isNull(), 1).otherwise(0)).cast("bigint").alias("null_payments"),
    )


def margin_pct(profit: Column) -> Column:
    """Profit in percent of revenue, 0 where there is no revenue."""
    return F.when(F.col("revenue") > 0, ratio(profit, F.col("revenue")) * 100.0).otherwise(F.lit(0.0))


def order_profit(cogs_rate: Decimal) -> Column:
    """Profit of a financial-metrics row if products cost ``cogs_rate`` of their price."""
    cogs = (F.col("total_price") * F.lit(cogs_rate)).cast("decimal(38,4)")
    return (F.col("revenue") - (cogs + F.col("total_freight")).cast("decimal(38,4)")).cast("decimal(38,4)")


def financial_metrics(master: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Revenue, assumed cost, profit, margin, calendar and delay columns per master order.

    Revenue is the paid amount, or price + freight when nothing was paid; cost is
    ``cogs_rate`` x price + freight. Money stays decimal; the margin is a double.
    """
    price, freight = F.col("total_price"), F.col("total_freight")
    revenue = F.coalesce(F.col("payment_value"), price + freight).cast("decimal(28,2)")
    cogs = (price * F.lit(Decimal(config.cogs_rate))).cast("decimal(38,4)")
    m = master.withColumns({"revenue": revenue, "estimated_cogs": cogs, "freight_cost": freight})
    m = m.withColumn("total_cost", (F.col("estimated_cogs") + F.col("freight_cost")).cast("decimal(38,4)"))
    m = m.withColumn("profit", (F.col("revenue") - F.col("total_cost")).cast("decimal(38,4)"))
    delivered, estimated = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    purchase = F.col("order_purchase_timestamp")
    m = m.withColumns({
        "contribution_margin_pct": margin_pct(F.col("profit")),
        "order_month": month_start(purchase),
        "order_year": F.year(purchase),
        "order_quarter": F.quarter(purchase),
        "delivery_delay_interval": delivered - estimated,
        "delivery_delay_days": days_between(estimated, delivered),
        "is_delayed": F.when(delivered > estimated, F.lit(1)).otherwise(F.lit(0)),
    })
    return m.select(*FM_COLUMNS)


def model_input(tables: MarketTables, config: ModelConfig = DEFAULT) -> DataFrame:
    """Financial metrics straight from the raw tables."""
    return financial_metrics(master_orders(tables), config)
