"""Delivery delay: per seller, per state, per route, by lateness bucket, and their review impact."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import DEFAULT, ModelConfig
from marketlens.functions import bands, clean_code, days_between, ratio, strip_blanks
from marketlens.operators.analytic import mean_of
from marketlens.operators.lineage import materialize
from marketlens.operators.ordering import join_small, exact_percentiles
from marketlens.plans.master import delivered_orders
from marketlens.sources.tables import MarketTables

REGIONAL_COLUMNS = [
    "seller_state", "avg_delay_days", "delay_rate", "total_orders", "delayed_orders", "avg_revenue",
    "total_revenue", "avg_review_score", "delay_risk_level",
]


def delay_level(avg_delay: F.Column, config: ModelConfig = DEFAULT) -> F.Column:
    """Risk level from mean signed delay days: strictly above 7, 3, 0, else LOW."""
    return bands(avg_delay, config.delay_level_bounds, config.delay_level_default, ">")


def delay_bucket(days: F.Column, config: ModelConfig = DEFAULT) -> F.Column:
    """Lateness bucket: (-inf, 0], (0, 3], (3, 7], over 7 days."""
    return bands(days, config.bucket_bounds, config.bucket_default, "<=")


def _late_count():
    return F.count(F.when(F.col("is_delayed") == 1, F.lit(1)))


OPERATIONS_COLUMNS = ["seller_id", "seller_state", "avg_delay_days", "delay_frequency", "total_orders",
                      "delayed_orders", "avg_revenue", "total_revenue", "estimated_revenue_at_risk"]


def operations_from_stats(stats: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Per (seller, state): delay statistics and revenue at risk from late orders, from ``sellers.seller_stats``."""
    return stats.select(
        "seller_id", "seller_state", "avg_delay_days",
        ratio(F.col("delayed_orders"), F.col("order_count")).alias("delay_frequency"),
        F.col("order_count").alias("total_orders"), "delayed_orders",
        ratio(F.col("total_revenue"), F.col("revenue_orders")).alias("avg_revenue"),
        "total_revenue",
        (F.coalesce("late_revenue", F.lit(Decimal("0.00"))) * F.lit(Decimal(config.churn_factor)))
        .cast("decimal(38,4)").alias("estimated_revenue_at_risk"),
    )


def _regional(fm: DataFrame, state: F.Column, config: ModelConfig) -> DataFrame:
    out = fm.groupBy(state.alias("seller_state")).agg(
        F.avg("delivery_delay_days").alias("avg_delay_days"),
        F.count(F.lit(1)).alias("total_orders"),
        _late_count().alias("delayed_orders"),
        mean_of("revenue").alias("avg_revenue"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.avg("review_score").alias("avg_review_score"),
    )
    out = out.withColumns({
        "delay_rate": ratio(F.col("delayed_orders"), F.col("total_orders")),
        "delay_risk_level": delay_level(F.col("avg_delay_days"), config),
    })
    return out.select(*REGIONAL_COLUMNS).orderBy(F.col("avg_delay_days").desc_nulls_last(), "seller_state")


def regional_delay(fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Delay statistics and risk level per seller state as written (NULL is its own state)."""
    return _regional(fm, F.col("seller_state"), config)


def regional_delay_clean_states(fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """As ``regional_delay``, with state codes trimmed and upper-cased first."""
    return _regional(fm, clean_code("seller_state"), config)


def delay_bucket_impact(fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Orders, mean margin, review and revenue per lateness bucket."""
    return fm.groupBy(delay_bucket(F.col("delivery_delay_days"), config).alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("contribution_margin_pct").alias("avg_margin_pct"),
        F.avg("review_score").alias("avg_review_score"),
        mean_of("revenue").alias("avg_revenue"),
    ).orderBy("delay_bucket")


def delay_review_impact(fm: DataFrame) -> DataFrame:
    """Mean review of on-time and late orders, and the relative drop in %."""
    out = fm.agg(
        F.avg(F.when(F.col("is_delayed") == 0, F.col("review_score"))).alias("on_time_review_score"),
        F.avg(F.when(F.col("is_delayed") == 1, F.col("review_score"))).alias("delayed_review_score"),
    )
    return out.withColumn(
        "review_drop_pct",
        (F.lit(1.0) - ratio(F.col("delayed_review_score"), F.col("on_time_review_score"))) * 100.0)


def above_average_delay_regions(regional: DataFrame, min_orders: int = 1) -> DataFrame:
    """States whose late rate exceeds the order-weighted platform rate (taken over all states)."""
    regional = materialize(regional)  # one row a state, read twice
    platform = regional.agg(ratio(F.sum("delayed_orders"), F.sum("total_orders"))).scalar()
    out = regional.withColumn("platform_delay_rate", platform)
    return out.where((F.col("total_orders") >= min_orders) & (F.col("delay_rate") > F.col("platform_delay_rate")))


def region_operations_export(regional: DataFrame) -> DataFrame:
    """Regional delay in the published export shape: no revenue total, rate named frequency."""
    return regional.select(
        "seller_state", "avg_delay_days", F.col("delay_rate").alias("delay_frequency"), "total_orders",
        "delayed_orders", "avg_revenue", "avg_review_score", "delay_risk_level",
    ).orderBy(F.col("avg_delay_days").desc_nulls_last(), "seller_state")


def customer_state_delay(fm: DataFrame) -> DataFrame:
    """Late rate, mean delay and review per buyer state as written."""
    out = fm.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        _late_count().alias("delayed_orders"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
        F.avg("review_score").alias("avg_review_score"),
    )
    out = out.withColumn("delay_rate", ratio(F.col("delayed_orders"), F.col("orders")))
    return out.select("customer_state", "orders", "delayed_orders", "delay_rate", "avg_delay_days",
                      "avg_review_score")


def state_to_state_flows(fm: DataFrame) -> DataFrame:
    """Orders, revenue and lateness per (seller state, buyer state) route."""
    out = fm.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        _late_count().alias("delayed_orders"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
    )
    out = out.withColumn("delay_rate", ratio(F.col("delayed_orders"), F.col("orders")))
    return out.select("seller_state", "customer_state", "orders", "total_revenue", "delayed_orders",
                      "delay_rate", "avg_delay_days")


def state_monthly_delay_trend(fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Monthly late rate, mean delay and risk level per seller state."""
    out = fm.groupBy("seller_state", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        _late_count().alias("delayed_orders"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
    )
    out = out.withColumns({
        "delay_rate": ratio(F.col("delayed_orders"), F.col("orders")),
        "delay_risk_level": delay_level(F.col("avg_delay_days"), config),
    })
    return out.select("seller_state", "order_month", "orders", "delayed_orders", "delay_rate",
                      "avg_delay_days", "delay_risk_level")


def _with_delivery_days(fm: DataFrame) -> DataFrame:
    return fm.select(
        "order_id", "seller_state",
        days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"))


def delivery_time_percentiles(fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Exact 50th/90th/99th percentiles and mean of purchase-to-delivery days per seller state."""
    d = _with_delivery_days(fm)
    base = d.groupBy("seller_state").agg(F.count(F.lit(1)).alias("orders"),
                                         F.avg("delivery_days").alias("mean_days"))
    p = exact_percentiles(d, "delivery_days", "order_id", {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99},
                          partition_by=["seller_state"], buckets=config.order_buckets)
    out = join_small(base, p, ["seller_state"])
    return out.select("seller_state", "orders", "p50_days", "p90_days", "p99_days", "mean_days")


def approx_delivery_percentiles(fm: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th/90th/99th percentiles of delivery days per seller state (mergeable sketches)."""
    d = _with_delivery_days(fm)
    out = d.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return out.select("seller_state", "orders", F.col("_p")[0].alias("p50_days"),
                      F.col("_p")[1].alias("p90_days"), F.col("_p")[2].alias("p99_days"))


def review_score_distribution(fm: DataFrame, tables: MarketTables, config: ModelConfig = DEFAULT) -> DataFrame:
    """Individual review scores per lateness bucket, with each score's share of its bucket."""
    reviews = tables.once("order_reviews", ["review_score"], by=["order_id"]).where(
        F.col("review_score").isNotNull())
    orders = fm.select("order_id", delay_bucket(F.col("delivery_delay_days"), config).alias("delay_bucket"))
    counts = reviews.join(orders, "order_id", "inner").groupBy("delay_bucket", "review_score").agg(
        F.count(F.lit(1)).alias("reviews"))
    per_bucket = F.sum("reviews").over(Window.partitionBy("delay_bucket"))
    return counts.withColumn("share_pct", ratio(F.col("reviews"), per_bucket) * 100.0).orderBy(
        "delay_bucket", "review_score")


CAUSES = ["hand-over", "last mile", "unknown"]


def late_delivery_root_cause(fm: DataFrame, orders: DataFrame) -> DataFrame:
    """Late orders by what made them late: a slow hand-over to the carrier or a slow last mile.

    Either leg of a late order is held against its median over on-time orders, and the leg with the larger excess is the cause
    (hand-over on a tie). Orders without an approval or carrier date in ``orders`` are 'unknown'. Always one row
    per cause; the rates, taken over all orders, add up to the late rate.
    """
    dates = orders.select("order_id", "order_approved_at", "order_delivered_carrier_date")
    legs = fm.select("order_id", "is_delayed", "delivery_delay_days", "order_delivered_customer_date").join(dates, "order_id", "left")
    # Whole microseconds, so that ties are exact.
    legs = materialize(legs.select(
        "order_id", "is_delayed", "delivery_delay_days",
        F.timestamp_diff("MICROSECOND", F.col("order_approved_at"), F.col("order_delivered_carrier_date")).cast("double").alias("hand_over"),
        F.timestamp_diff("MICROSECOND", F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date"))
        .cast("double").alias("last_mile")))
    on_time = legs.where("is_delayed = 0 and hand_over is not null and last_mile is not null")
    late = legs.where("is_delayed = 1")
    for leg in ("hand_over", "last_mile"):
        typical = exact_percentiles(on_time, leg, "order_id", {f"typical_{leg}": 0.5}, checkpoint=False)
        late = late.crossJoin(F.broadcast(typical))  # one row
    excess = {leg: F.col(leg) - F.coalesce(f"typical_{leg}", F.lit(0.0)) for leg in ("hand_over", "last_mile")}
    cause = (F.when(F.col("hand_over").isNull(), CAUSES[2])
             .when(excess["hand_over"] >= excess["last_mile"], CAUSES[0]).otherwise(CAUSES[1]))
    found = late.groupBy(cause.alias("cause")).agg(F.count("*").alias("n"), F.avg("delivery_delay_days").alias("avg_delay_days"))
    total = legs.agg(F.count("*")).scalar()
    causes = fm.sparkSession.createDataFrame([(c,) for c in CAUSES], "cause string")
    return causes.join(found, "cause", "left").select(
        "cause", F.coalesce("n", F.lit(0)).alias("late_orders"), ratio(F.coalesce("n", F.lit(0)), total).alias("late_rate"), "avg_delay_days")


def overdue_open_orders(tables: MarketTables) -> DataFrame:
    """Orders past their promised date that no one has received, with who holds them and what they are worth.

    Time stands at the latest purchase. Canceled and unavailable orders aren't open, nor are those with the status delivered. The carrier holds
    what was handed over, else the seller (the order's smallest ``seller_id``). An order is worth its payments, or price and freight if it has none.
    """
    orders = tables.once("market_orders", ["order_status", "order_delivered_carrier_date", "order_delivered_customer_date",
                                           "order_estimated_delivery_date"])
    now = tables.market_orders.agg(F.max("order_purchase_timestamp")).scalar()
    overdue = orders.where(
        F.col("order_delivered_customer_date").isNull() & (F.col("order_estimated_delivery_date") < now)
        & ~F.lower(strip_blanks(F.col("order_status"))).isin("delivered", "canceled", "unavailable"))
    lines = tables.once("order_items", ["seller_id", "price", "freight_value"]).groupBy("order_id").agg(
        F.min("seller_id").alias("seller_id"), (F.sum("price") + F.sum("freight_value")).alias("goods"))
    paid = tables.once("order_payments", ["payment_value"]).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    return overdue.join(lines, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id", "order_status", "seller_id",
        F.when(F.col("order_delivered_carrier_date").isNotNull(), "carrier").otherwise("seller").alias("held_by"),
        days_between(F.col("order_estimated_delivery_date"), now).alias("days_overdue"),
        F.coalesce("paid", "goods").cast("decimal(28,2)").alias("order_value"))


def seller_deadline_compliance(tables: MarketTables) -> DataFrame:
    """How often each seller hands its parcels over after its own deadline, and how many of its late deliveries happened although it didn't.

    Delivered orders count, once for each of their sellers. A seller misses its deadline if the carrier gets the order after the shipping limit of at least one
    of the seller's lines in it. Lines without a limit and orders without a date of hand-over are left out.
    """
    orders = delivered_orders(tables, "order_delivered_carrier_date").where("order_delivered_carrier_date is not null")
    lines = tables.once("order_items", ["seller_id", "shipping_limit_date"], by=["order_id"], where=F.col("shipping_limit_date").isNotNull())
    due = lines.groupBy("order_id", "seller_id").agg(F.min("shipping_limit_date").alias("due"))
    missed = F.col("order_delivered_carrier_date") > F.col("due")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return due.join(orders, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(missed).alias("missed_orders"), (F.count_if(missed) / F.count(F.lit(1))).alias("missed_rate"),
        F.count_if(late).alias("late_orders"), F.count_if(late & ~missed).alias("late_without_fault"))


def seller_freight_benchmark(tables: MarketTables, products: DataFrame) -> DataFrame:
    """What each seller's freight costs against the mean freight of other sellers for the same product line on the same route.

    A route leads from the seller's state to the buyer's. Blanks around states and product lines and their case don't matter, and all that are
    missing count as one. Item lines of delivered orders are compared; those without freight, or that no other seller has any like of, are left out.

    Sums are enough for a mean without the seller's own lines, so no line meets another: lines shrink to one row per seller, product and buyer's
    state before sellers and products are looked up.
    """
    def code(name: str) -> Column:
        return F.coalesce(clean_code(name), F.lit("")).alias(name)

    items = tables.once("order_items", ["seller_id", "product_id", "freight_value"], by=["order_id"], where=F.col("freight_value").isNotNull())
    buyers = tables.once("customers", ["customer_state"]).hint("rebalance")
    shipped = items.join(delivered_orders(tables).select("order_id", "customer_id"), "order_id").join(buyers, "customer_id", "left")
    sums = [F.sum("lines").alias("lines"), F.sum("freight").alias("freight")]
    shipped = shipped.groupBy("seller_id", "product_id", code("customer_state")).agg(F.count(F.lit(1)).alias("lines"), F.sum("freight_value").alias("freight"))
    shipped = shipped.join(tables.once("sellers", ["seller_state"]).hint("rebalance"), "seller_id", "left").join(
        products.select("product_id", "product_category").hint("rebalance"), "product_id", "left")
    route = ["seller_state", "customer_state", "product_category"]
    own = materialize(shipped.groupBy("seller_id", *map(code, route)).agg(*sums))
    everyone = own.groupBy(*route).agg(F.sum("lines").alias("all_lines"), F.sum("freight").alias("all_freight"))
    usual = F.col("lines") * (F.col("all_freight") - F.col("freight")).cast("double") / (F.col("all_lines") - F.col("lines"))
    return own.join(everyone, route).where("all_lines > lines").groupBy("seller_id").agg(
        F.sum("lines").alias("compared_lines"), F.sum("freight").cast("decimal(28,2)").alias("freight"), F.sum(usual).alias("usual_freight"),
    ).withColumn("excess_freight", F.col("freight").cast("double") - F.col("usual_freight"))
