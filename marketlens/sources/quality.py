"""Input quality checks with a quarantine of failing rows, and curated de-duplicated copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.sources.outputs import publish, write_table
from marketlens.sources.tables import MarketTables

CHECKS = [
    "repeated_rows", "unknown_customer", "unknown_seller", "order_without_items", "order_without_payment",
    "status_variant", "delivered_before_purchase", "delivered_missing_dates",
]


def _blank_trim(c: F.Column) -> F.Column:
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def failing_rows(tables: MarketTables) -> dict[str, DataFrame]:
    """Distinct failing rows per check (``repeated_rows`` gives one row per repeated row
    with its number of ``copies``, per table)."""
    orders = tables.once("market_orders")
    items = tables.once("order_items")
    out: dict[str, DataFrame] = {}
    repeated = []
    for name in schemas.TABLES:
        df = tables.table(name)
        dup = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        repeated.append((name, dup))
    out["repeated_rows"] = repeated
    out["unknown_customer"] = orders.join(tables.once("customers", []), "customer_id", "left_anti")
    out["unknown_seller"] = items.join(tables.once("sellers", []), "seller_id", "left_anti")
    out["order_without_items"] = orders.join(items.select("order_id"), "order_id", "left_anti")
    out["order_without_payment"] = orders.join(tables.once("order_payments", []).select("order_id"),
                                               "order_id", "left_anti")
    out["status_variant"] = orders.where(
        (F.col("order_status") != "delivered") & (F.lower(_blank_trim(F.col("order_status"))) == "delivered"))
    out["delivered_before_purchase"] = orders.where(
        F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp"))
    out["delivered_missing_dates"] = orders.where(
        (F.col("order_status") == "delivered")
        & (F.col("order_delivered_customer_date").isNull() | F.col("order_estimated_delivery_date").isNull()))
    return out


def input_quality_report(tables: MarketTables, quarantine: str) -> DataFrame:
    """Write each check's failing rows under ``quarantine/<check>`` and count them.

    Source tables are only read. The returned counts are read back from the quarantine,
    so the checks run once.
    """
    spark = tables.market_orders.sparkSession
    parts = []
    for check, rows in failing_rows(tables).items():
        if check == "repeated_rows":
            for name, dup in rows:
                path = write_table(dup, f"{quarantine}/{check}/{name}")
                parts.append(spark.read.parquet(path).agg(
                    F.lit(check).alias("check_name"),
                    F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("failing_rows")))
        else:
            path = write_table(rows, f"{quarantine}/{check}")
            parts.append(spark.read.parquet(path).agg(
                F.lit(check).alias("check_name"), F.count(F.lit(1)).cast("bigint").alias("failing_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("check_name").agg(F.sum("failing_rows").cast("bigint").alias("failing_rows"))


def curated_raw_tables(tables: MarketTables, target: str) -> DataFrame:
    """Publish the distinct rows of each extract at ``target/<table>``, in place of those of an earlier run.

    All tables are written before the first is published. Returns rows read (repeats included) and rows written per table.
    """
    spark = tables.market_orders.sparkSession
    written, counts = [], []
    for name in schemas.TABLES:
        df = tables.table(name)
        version = write_table(df.repartition(*schemas.IDENTITY[name]).distinct(), f"{target}/{name}")
        written.append((version, f"{target}/{name}"))
        counts.append((name, df.count(), spark.read.parquet(version).count()))
    for version, path in written:
        publish(spark, version, path)
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")
