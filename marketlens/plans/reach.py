"""How many different sellers and buyers were active in any range of months, from small stored summaries.

Distinct counts of single months can't be added up, as whoever is active in two of them would count twice. So each month keeps two
HyperLogLog sketches, which can be merged: of its sellers and of its buyers. A sketch has a fixed largest size, however many orders
a month has, and a range is answered without reading any order again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.sources.tables import MarketTables

#: Sketches have 2**15 registers in as many bytes. The standard error of an estimate is then about 0.6%.
SKETCH_BITS = 15


def monthly_reach(fm: DataFrame, tables: MarketTables) -> DataFrame:
    """One summary per purchase month: exact orders, and sketches of its sellers and buyers.

    A buyer is a person with all accounts. Orders of unknown customers add no buyer.
    """
    customers = tables.once("customers", ["customer_unique_id"]).hint("rebalance")
    orders = fm.select("order_month", "seller_id", "customer_id").join(customers, "customer_id", "left")
    return orders.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.hll_sketch_agg("seller_id", SKETCH_BITS).alias("sellers"),
        F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("buyers"),
    )


def reach_by_month_range(summaries: DataFrame) -> DataFrame:
    """Orders, and estimates of distinct sellers and buyers, for every range between two months that occur.

    ``summaries`` are rows of ``monthly_reach``. A month may have several, for instance one for each batch of new orders; they are merged first.
    Ranges with the same first month grow by one month at a time, so each range merges one more summary instead of all of its months.
    """
    months = summaries.groupBy("order_month").agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("sellers").alias("sellers"), F.hll_union_agg("buyers").alias("buyers"))
    known = summaries.agg(F.collect_set("order_month")).scalar()  # calendar months, so only a few hundred
    reached = months.withColumn("first_month", F.explode(known)).where("first_month <= order_month")
    growing = Window.partitionBy("first_month").orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return reached.select(
        "first_month", F.col("order_month").alias("last_month"),
        F.sum("orders").over(growing).alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("sellers").over(growing)).cast("double").alias("approx_sellers"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(growing)).cast("double").alias("approx_buyers"))
