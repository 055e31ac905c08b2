"""Monthly and quarterly financial summaries and the headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import month_start, ratio
from marketlens.operators.analytic import mean_of


def _money_aggs():
    return [
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("total_cost").cast("decimal(38,4)").alias("total_cost"),
        F.sum("profit").cast("decimal(38,4)").alias("total_profit"),
        F.avg("contribution_margin_pct").alias("avg_cm_pct"),
        F.count(F.lit(1)).alias("order_count"),
        mean_of("revenue").alias("avg_order_value"),
    ]


def monthly_financial_summary(fm: DataFrame) -> DataFrame:
    """Per purchase month present: revenue, cost, profit, unweighted mean margin, orders and order value."""
    return fm.groupBy("order_month").agg(*_money_aggs()).orderBy("order_month")


def quarterly_financial_summary(fm: DataFrame) -> DataFrame:
    """The monthly summary at (year, quarter) grain."""
    return fm.groupBy("order_year", "order_quarter").agg(*_money_aggs()).orderBy("order_year", "order_quarter")


def headline_kpis(fm: DataFrame) -> DataFrame:
    """One row: orders, sellers, revenue, mean order margin, late orders and late rate %."""
    out = fm.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_distinct("seller_id").alias("unique_sellers"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.avg("contribution_margin_pct").alias("avg_cm_pct"),
        F.count(F.when(F.col("is_delayed") == 1, F.lit(1))).alias("delayed_orders"),
    )
    return out.withColumn("delay_rate_pct", ratio(F.col("delayed_orders"), F.col("total_orders")) * 100.0)


def freight_burden_by_state(fm: DataFrame) -> DataFrame:
    """Per buyer state as written: orders, price and freight totals, freight ratio %, mean margin."""
    out = fm.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_price").cast("decimal(28,2)").alias("total_price"),
        F.sum("total_freight").cast("decimal(28,2)").alias("total_freight"),
        F.avg("contribution_margin_pct").alias("avg_cm_pct"),
    )
    out = out.withColumn("freight_ratio_pct", ratio(F.col("total_freight"), F.col("total_price")) * 100.0)
    return out.select("customer_state", "orders", "total_price", "total_freight", "freight_ratio_pct", "avg_cm_pct")


def order_status_by_month(tables) -> DataFrame:
    """Orders per purchase month and raw status (as written), and those with a delivery date."""
    orders = tables.once("market_orders", ["order_status", "order_purchase_timestamp",
                                           "order_delivered_customer_date"])
    return orders.groupBy(
        month_start("order_purchase_timestamp").alias("purchase_month"), "order_status"
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_delivered_customer_date").alias("with_delivery_date"),
    ).orderBy("purchase_month", "order_status")


def month_completeness(fm: DataFrame) -> DataFrame:
    """How many orders of each purchase month, and what revenue and late rate, were known at the end of each later month.

    The model sees an order once it is delivered, and slow deliveries come last: a recent month has too little revenue and too few late
    orders. Completed months tell how much is usually missing. An order is known from the month of its delivery on, or from its own month if
    its delivery is dated before that. Months in which no further order became known have no row.
    """
    known = F.greatest(month_start("order_delivered_customer_date"), F.col("order_month"))
    added = fm.groupBy("order_month", known.alias("as_of_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"), F.sum("is_delayed").alias("late"))
    # One row for each pair of months is left to the windows.
    month = Window.partitionBy("order_month")
    so_far = month.orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    orders = F.sum("orders").over(so_far)
    return added.select(
        "order_month", "as_of_month", orders.alias("known_orders"),
        F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("decimal(28,2)").alias("known_revenue"),
        (F.sum("late").over(so_far) / orders).alias("known_delay_rate"), (orders / F.sum("orders").over(month)).alias("completeness"))
