"""Buyers: repeat-purchase cohorts, lifetime value and city-level summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import clean_code, fold_text, ratio
from marketlens.operators.lineage import materialize
from marketlens.sources.tables import MarketTables


def _orders_with_buyer(fm: DataFrame, tables: MarketTables) -> DataFrame:
    """Financial-metrics orders joined to their customer account (unknown accounts dropped)."""
    customers = tables.once("customers", ["customer_unique_id"])
    return fm.select("order_id", "customer_id", "order_month", "order_purchase_timestamp", "revenue").join(
        customers, "customer_id", "inner")


def buyer_lifetime_value(fm: DataFrame, tables: MarketTables) -> DataFrame:
    """Per person: delivered orders, revenue, first and last purchase, accounts used."""
    return _orders_with_buyer(fm, tables).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.count_distinct("customer_id").alias("accounts"),
    )


def repeat_buyer_cohorts(fm: DataFrame, tables: MarketTables) -> DataFrame:
    """Per month of a buyer's first delivered order: buyers, repeat buyers, rate and lifetime revenue."""
    buyers = _orders_with_buyer(fm, tables).groupBy("customer_unique_id").agg(
        F.min("order_month").alias("cohort_month"),
        F.count(F.lit(1)).alias("_orders"),
        F.sum("revenue").alias("_revenue"),
    )
    out = buyers.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count(F.when(F.col("_orders") >= 2, F.lit(1))).alias("repeat_buyers"),
        F.sum("_revenue").cast("decimal(28,2)").alias("cohort_revenue"),
    )
    out = out.withColumn("repeat_rate", ratio(F.col("repeat_buyers"), F.col("buyers")))
    return out.select("cohort_month", "buyers", "repeat_buyers", "repeat_rate", "cohort_revenue").orderBy(
        "cohort_month")


def city_order_summary(fm: DataFrame) -> DataFrame:
    """Orders, revenue and late rate per buyer (state, city), with spelling variants folded together."""
    out = fm.groupBy(
        clean_code("customer_state").alias("customer_state_norm"),
        fold_text("customer_city").alias("customer_city_norm"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.avg("is_delayed").alias("late_rate"),
    )
    return out


def late_delivery_churn(fm: DataFrame, tables: MarketTables, within_days: int = 180) -> DataFrame:
    """Share of buyers who order again within ``within_days`` of a delivery, for on-time and late orders, and the difference.

    It checks the churn that revenue at risk assumes. A buyer is a person with all accounts, and any order counts as a return, whatever became of it. Only deliveries
    count that the latest purchase leaves that much time. One row; a rate without orders is null.

    No two orders of a buyer are compared. Each delivery asks how many orders its buyer had placed by then and by the end of the time; the answers are running counts,
    within a day and over a buyer's days, so that a buyer with very many orders spreads over many groups.
    """
    span = F.expr(f"interval {int(within_days)} days")
    orders = tables.once("market_orders", ["customer_id", "order_purchase_timestamp"])
    latest = orders.agg(F.max("order_purchase_timestamp")).scalar()
    people = materialize(tables.once("customers", ["customer_unique_id"]).select("customer_id", F.col("customer_unique_id").alias("buyer")))
    placed = orders.join(people, "customer_id").select("buyer", F.col("order_purchase_timestamp").alias("at"))
    counted = fm.where(F.col("order_delivered_customer_date") + span <= latest).join(people, "customer_id").select(
        "buyer", "order_id", "is_delayed", F.col("order_delivered_customer_date").alias("delivered"), F.col("order_purchase_timestamp").alias("own"))
    asked = counted.select("buyer", "order_id", "is_delayed", F.explode(F.array(
        # An order bought after its own delivery, by a wrong clock, isn't a return.
        F.struct(F.col("delivered").alias("at"), (-F.when((F.col("own") > F.col("delivered")) & (F.col("own") <= F.col("delivered") + span), 1).otherwise(0)).alias("more"), F.lit(-1).alias("sign")),
        F.struct((F.col("delivered") + span).alias("at"), F.lit(0).alias("more"), F.lit(1).alias("sign")))).alias("ask")).select("*", "ask.*").drop("ask")
    events = materialize(placed.withColumn("order", F.lit(1)).unionByName(asked.withColumn("order", F.lit(0)), allowMissingColumns=True)
                         .withColumn("day", F.to_date("at")))

    same_day = Window.partitionBy("buyer", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    days = events.groupBy("buyer", "day").agg(F.sum("order").alias("n"))
    earlier = days.select("buyer", "day", F.coalesce(F.sum("n").over(Window.partitionBy("buyer").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    answers = events.withColumn("by_then", F.sum("order").over(same_day)).where("sign is not null").join(earlier, ["buyer", "day"])
    returned = answers.groupBy("order_id", "is_delayed").agg((F.sum(F.col("sign") * (F.col("before") + F.col("by_then")) + F.col("more")) > 0).cast("int").alias("returned"))
    late = F.col("is_delayed") == 1
    rates = returned.agg(F.count(F.when(~late, 1)).alias("on_time_orders"), F.count(F.when(late, 1)).alias("late_orders"),
                         F.avg(F.when(~late, F.col("returned"))).alias("on_time_return_rate"), F.avg(F.when(late, F.col("returned"))).alias("late_return_rate"))
    return rates.withColumn("measured_churn", F.col("on_time_return_rate") - F.col("late_return_rate"))
