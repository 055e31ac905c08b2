"""Payments of delivered orders: mix by type and reconciliation against item totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import ratio
from marketlens.operators.lineage import materialize
from marketlens.sources.tables import MarketTables


def _delivered_payments(tables: MarketTables, master: DataFrame) -> DataFrame:
    pays = tables.once("order_payments", ["payment_type", "payment_installments", "payment_value"],
                       by=["order_id"])
    return pays.join(master.select("order_id"), "order_id", "left_semi")


def payment_mix(tables: MarketTables, master: DataFrame) -> DataFrame:
    """Per payment type as written: rows, orders, value, mean installments and value share %."""
    out = _delivered_payments(tables, master).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(28,2)").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    out = materialize(out)  # one row a type, read twice
    total = out.agg(F.sum("total_value")).scalar()
    return out.withColumn("value_share_pct", ratio(F.col("total_value"), total) * 100.0).orderBy("payment_type")


def payment_reconciliation(tables: MarketTables, master: DataFrame) -> DataFrame:
    """Delivered orders whose payments differ from item price plus freight."""
    items_total = (F.col("total_price") + F.col("total_freight")).cast("decimal(28,2)")
    m = master.select("order_id", "payment_value", items_total.alias("items_total")).where(
        F.col("payment_value").isNotNull() & F.col("items_total").isNotNull()
        & (F.col("payment_value") != F.col("items_total")))
    counts = tables.once("order_payments", [], by=["order_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"))
    out = m.join(counts, "order_id", "left").withColumn(
        "difference", (F.col("payment_value") - F.col("items_total")).cast("decimal(28,2)"))
    return out.select("order_id", "payment_value", "items_total", "difference",
                      F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"))
