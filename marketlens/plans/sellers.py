"""Seller profitability, segments, renegotiation targets and margin uplift."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import DEFAULT, EXIT, GROWTH, RISK, SEGMENT_ACTIONS, STAR, ModelConfig
from marketlens.functions import ratio, strip_blanks
from marketlens.operators.analytic import mean_of, median_split, quadrant, share_of_total
from marketlens.operators.lineage import materialize
from marketlens.operators.ordering import global_order, join_small, percentile_at
from marketlens.plans.master import margin_pct, master_orders, order_profit
from marketlens.sources.tables import MarketTables

SEGMENTS = (STAR, RISK, GROWTH, EXIT)

PROFITABILITY_COLUMNS = [
    "seller_id", "seller_state", "seller_city", "total_revenue", "total_cost", "total_profit",
    "avg_cm_pct", "order_count", "avg_review_score", "revenue_share", "revenue_rank", "margin_rank",
    "seller_segment",
]


TOTALS_COLUMNS = ["seller_id", "seller_state", "seller_city", "total_revenue", "total_cost", "total_profit",
                  "avg_cm_pct", "order_count", "avg_review_score"]


def seller_stats(fm: DataFrame) -> DataFrame:
    """Every seller-grain statistic of the model, from one aggregation of the order table.

    Profitability and delivery operations both group the orders by credited seller
    (state and city come from the seller row, so they follow the id); computing them
    together shuffles the order table once.
    """
    late = F.col("is_delayed") == 1
    return fm.groupBy("seller_id", "seller_state", "seller_city").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.sum("total_cost").cast("decimal(38,4)").alias("total_cost"),
        F.sum("profit").cast("decimal(38,4)").alias("total_profit"),
        F.avg("contribution_margin_pct").alias("avg_cm_pct"),
        F.count(F.lit(1)).alias("order_count"),
        F.count("revenue").alias("revenue_orders"),
        F.avg("review_score").alias("avg_review_score"),
        F.avg("delivery_delay_days").alias("avg_delay_days"),
        F.count(F.when(late, F.lit(1))).alias("delayed_orders"),
        F.sum(F.when(late, F.col("revenue")).otherwise(F.lit(Decimal("0.00")))).alias("late_revenue"),
    )


def seller_totals(fm: DataFrame) -> DataFrame:
    """Per credited seller: money totals, unweighted mean margin and review, order count."""
    return seller_stats(fm).select(*TOTALS_COLUMNS)


def profitability_from_stats(stats: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Seller totals with revenue share, revenue and margin ranks and the median-split segment, from ``seller_stats``.

    Shares, ranks and medians describe all sellers. The sellers are ordered once by revenue and once by
    margin; both ranks and both medians come from these two orders.
    """
    k = config.order_buckets
    sellers = materialize(share_of_total(stats.select(*TOTALS_COLUMNS), "total_revenue", "revenue_share"))
    sellers = global_order(sellers, "total_revenue", "seller_id", rank_col="revenue_rank", position_col="_by_revenue", buckets=k,
                           checkpoint=False)
    sellers = materialize(global_order(sellers, "avg_cm_pct", "seller_id", rank_col="margin_rank", position_col="_by_margin", buckets=k))
    medians = percentile_at(sellers, "total_revenue", "_by_revenue"), percentile_at(sellers, "avg_cm_pct", "_by_margin")
    segment = quadrant(F.col("total_revenue"), F.col("avg_cm_pct"), *medians, SEGMENTS)
    return sellers.withColumn("seller_segment", segment).select(*PROFITABILITY_COLUMNS)


def renegotiation_candidates(profitability: DataFrame) -> DataFrame:
    """Risk-segment sellers, largest revenue first (ties by seller id)."""
    return profitability.where(F.col("seller_segment") == RISK).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("seller_id"))


def segment_summary(profitability: DataFrame) -> DataFrame:
    """Sellers per segment with the segment's standing action."""
    action = None
    for seg, act in SEGMENT_ACTIONS.items():
        cond = F.col("seller_segment") == seg
        action = F.when(cond, F.lit(act)) if action is None else action.when(cond, F.lit(act))
    return (profitability.groupBy("seller_segment").agg(F.count(F.lit(1)).alias("seller_count"))
            .withColumn("action", action).orderBy("seller_segment"))


def margin_uplift(profitability: DataFrame) -> DataFrame:
    """Profit recoverable if each Risk seller reached the mean margin of Star sellers."""
    target = profitability.where(F.col("seller_segment") == STAR).agg(F.avg("avg_cm_pct")).scalar()
    risk = profitability.where(F.col("seller_segment") == RISK).select(
        "seller_id", "total_revenue", "avg_cm_pct")
    risk = risk.withColumn("target_cm_pct", target)
    risk = risk.withColumn("margin_gap_pct", F.col("target_cm_pct") - F.col("avg_cm_pct"))
    risk = risk.withColumn("uplift", F.col("total_revenue").cast("double") * F.col("margin_gap_pct") / 100.0)
    total = risk.agg(F.sum("uplift")).scalar()
    return risk.withColumn("total_uplift", total)


def priority_renegotiation_list(uplift: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` Risk sellers with the most revenue (ties by seller id)."""
    return uplift.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("seller_id")).limit(n)


def delivered_item_lines(tables: MarketTables, master: DataFrame | None = None) -> DataFrame:
    """Item lines (counted once) of orders present in the master table."""
    master = master if master is not None else master_orders(tables)
    items = tables.once("order_items", ["product_id", "seller_id", "price", "freight_value"], by=["order_id"])
    return items.join(master.select("order_id", F.col("seller_id").alias("credited_seller_id")),
                      "order_id", "inner")


def seller_item_revenue(tables: MarketTables, master: DataFrame | None = None) -> DataFrame:
    """Credit each seller with its own item lines of delivered orders."""
    lines = delivered_item_lines(tables, master)
    agg = lines.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("item_lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("price").cast("decimal(28,2)").alias("price_total"),
        F.sum("freight_value").cast("decimal(28,2)").alias("freight_total"),
    )
    agg = agg.withColumn("item_revenue", (F.coalesce("price_total", F.lit(0)) + F.coalesce(
        "freight_total", F.lit(0))).cast("decimal(28,2)"))
    sellers = tables.once("sellers", ["seller_state"])
    return agg.join(sellers, "seller_id", "left").select(
        "seller_id", "seller_state", "item_lines", "orders", "price_total", "freight_total", "item_revenue")


def multi_seller_orders(tables: MarketTables, master: DataFrame | None = None) -> DataFrame:
    """How much item value the whole-order attribution moves away from the lines' sellers."""
    lines = delivered_item_lines(tables, master)
    line_value = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    per_order = lines.groupBy("order_id").agg(
        F.count_distinct("seller_id").alias("_sellers"),
        F.sum(F.when(F.col("seller_id") != F.col("credited_seller_id"), line_value).otherwise(F.lit(0)))
        .alias("_moved"),
    )
    out = per_order.agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("_sellers") > 1, F.lit(1))).alias("multi_seller_orders"),
        F.coalesce(F.sum("_moved"), F.lit(0)).cast("decimal(28,2)").alias("misattributed_value"),
    )
    return out.select(
        "delivered_orders", "multi_seller_orders",
        (ratio(F.col("multi_seller_orders"), F.col("delivered_orders")) * 100.0).alias("multi_seller_pct"),
        "misattributed_value")


def _period_segments(fm: DataFrame, periods: list[str], config: ModelConfig) -> DataFrame:
    totals = fm.groupBy(*periods, "seller_id").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"),
        F.avg("contribution_margin_pct").alias("avg_cm_pct"),
    )
    return median_split(totals, "total_revenue", "avg_cm_pct", "seller_id", SEGMENTS, "seller_segment",
                        partition_by=periods, buckets=config.order_buckets)


def seller_segment_by_quarter(fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """The four segments recomputed within every calendar quarter of purchase."""
    return _period_segments(fm, ["order_year", "order_quarter"], config).select(
        "order_year", "order_quarter", "seller_id", "total_revenue", "avg_cm_pct", "seller_segment")


def seller_segment_transitions(fm: DataFrame, first_year: int = 2019, second_year: int = 2020,
                               config: ModelConfig = DEFAULT) -> DataFrame:
    """Sellers moving between segments from one purchase year to the next."""
    years = fm.where(F.col("order_year").isin(first_year, second_year))
    seg = _period_segments(years, ["order_year"], config)
    a = seg.where(F.col("order_year") == first_year).select("seller_id", F.col("seller_segment").alias("from_segment"))
    b = seg.where(F.col("order_year") == second_year).select("seller_id", F.col("seller_segment").alias("to_segment"))
    return (a.join(b, "seller_id", "inner").groupBy("from_segment", "to_segment")
            .agg(F.count(F.lit(1)).alias("sellers")).orderBy("from_segment", "to_segment"))


def seller_cohort_retention(fm: DataFrame) -> DataFrame:
    """Share of each first-sale month's sellers that sell in that and every later month, idle months included."""
    months = materialize(fm.select("seller_id", "order_month").distinct())
    active = months.where(F.col("seller_id").isNotNull())
    first = active.groupBy("seller_id").agg(F.min("order_month").alias("cohort_month"))
    cells = active.join(first, "seller_id").groupBy("cohort_month", "order_month").agg(F.count("*").alias("active_sellers"))
    last = months.agg(F.max("order_month")).scalar()
    cohorts = first.groupBy("cohort_month").agg(F.count("*").alias("sellers"))
    grid = cohorts.withColumn("order_month", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))))
    found = grid.join(cells, ["cohort_month", "order_month"], "left").withColumn(
        "active_sellers", F.coalesce("active_sellers", F.lit(0).cast("long")))
    return found.select("cohort_month", F.months_between("order_month", "cohort_month").cast("int").alias("months_since_first"),
                        "sellers", "active_sellers", (F.col("active_sellers") / F.col("sellers")).alias("retention_rate"))


def profit_growth_bridge(fm: DataFrame, first_year: int = 2019, second_year: int = 2020) -> DataFrame:
    """Each seller's change of profit from one year to the next, split into what more orders, larger orders and a better margin did.

    ``volume_effect`` is the profit of the added orders if each earned as much as before, ``order_value_effect`` that of the change in revenue per
    order at the old margin, and ``margin_effect`` the rest. They add up to the change. Sellers with orders in one of the years only are ``new``
    or ``lost`` and have no effects. Orders without a known profit don't count.
    """
    years = fm.where(F.col("order_year").isin(first_year, second_year) & F.col("profit").isNotNull())

    def of(year: int, column: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("order_year") == year, F.col(column))), F.lit(0))

    found = years.groupBy("seller_id").agg(*(
        column.alias(f"{name}{k}") for k, year in enumerate((first_year, second_year))
        for name, column in (("n", F.count_if(F.col("order_year") == year)), ("r", of(year, "revenue").cast("double")), ("p", of(year, "profit").cast("decimal(38,4)")))))
    n0, n1, r0, r1 = (F.col(c) for c in ("n0", "n1", "r0", "r1"))
    before, change = F.col("p0").cast("double"), (F.col("p1") - F.col("p0")).cast("decimal(38,4)")
    kept = (n0 > 0) & (n1 > 0)
    found = found.select(
        "seller_id", F.when(n0 == 0, "new").when(n1 == 0, "lost").otherwise("kept").alias("status"),
        F.col("p0").alias("profit_before"), F.col("p1").alias("profit_after"), change.alias("profit_change"),
        F.when(kept, (n1 - n0) * before / n0).alias("volume_effect"),
        F.when(kept & (r0 == 0), 0.0).when(kept, (r1 - r0 * n1 / n0) * before / r0).alias("order_value_effect"))
    return found.withColumn("margin_effect", F.col("profit_change").cast("double") - F.col("volume_effect") - F.col("order_value_effect"))


def _earned(profit: str = "profit", revenue: str = "revenue") -> Column:
    """Profit in percent of revenue; 0 where nothing was earned, null without lines."""
    return F.when(F.col(revenue) > 0, F.col(profit) / F.col(revenue) * 100).when(F.col(revenue).isNotNull(), 0.0)


def product_line_profits(fm: DataFrame, items: DataFrame, products: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Each item line (order_id, seller_id, seller_state, product_line, price, freight, revenue, profit) of the orders with a known profit.

    Each order's revenue is split over its lines by price plus freight, or evenly where these are 0, so that profits add up to the
    model's. ``seller_id`` is the seller credited with the order. ``items`` and ``products`` hold each line and product once. States and product lines
    are trimmed and folded to one case; unknown ones are null.
    """
    def folded(name: str, fold) -> Column:
        return F.nullif(fold(strip_blanks(F.col(name))), F.lit(""))

    orders = fm.where("profit is not null").select("order_id", "seller_id", folded("seller_state", F.upper).alias("seller_state"),
                                                   F.col("revenue").cast("double").alias("order_revenue"))
    nothing = F.lit(0).cast("decimal(18,2)")
    lines = items.select("order_id", "product_id", F.coalesce("price", nothing).alias("price"), F.coalesce("freight_value", nothing).alias("freight"))
    order = Window.partitionBy("order_id")
    value = F.col("price") + F.col("freight")
    lines = lines.withColumn("share", F.coalesce(ratio(value, F.sum(value).over(order)), 1 / F.count("*").over(order)))
    # Written first, so that the join can be split where a product sells very often.
    known = materialize(products.select("product_id", folded("product_category", F.lower).alias("product_line")))
    lines = lines.join(orders, "order_id").join(known, "product_id", "left").withColumn("revenue", F.col("order_revenue") * F.col("share"))
    return lines.withColumn("profit", F.col("revenue") - float(config.cogs_rate) * F.col("price").cast("double") - F.col("freight").cast("double"))


def seller_state_margin_mix(fm: DataFrame, items: DataFrame, products: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Margin and freight share per seller state and product line, to see where freight is worth renegotiating.

    Lines, states and product lines are those of ``product_line_profits``; unknown states and lines are groups of their own.
    """
    lines = product_line_profits(fm, items, products, config)
    by_order = lines.groupBy("seller_state", "product_line", "order_id").agg(
        F.count("*").alias("item_lines"), F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"), F.sum("profit").alias("profit"))
    mix = by_order.groupBy("seller_state", "product_line").agg(
        F.count("*").alias("orders"), F.sum("item_lines").alias("item_lines"), F.sum("revenue").alias("revenue"),
        F.sum("freight").cast("decimal(28,2)").alias("freight"), F.sum("profit").alias("profit"))
    earned = F.col("revenue") > 0
    return mix.withColumns({
        "contribution_margin_pct": _earned(),
        "freight_share_pct": F.when(earned, F.col("freight").cast("double") / F.col("revenue") * 100)})


def renegotiation_packs(listed: DataFrame, profitability: DataFrame, lines: DataFrame) -> DataFrame:
    """For each seller to renegotiate with, its margin in every product line against that of all Star sellers there.

    ``listed`` names the sellers (a short list), ``lines`` are those of ``product_line_profits``. One row per seller and product line, the unknown line included;
    uplift is what the seller would earn more at the Stars' margin.
    """
    groups = profitability.select("seller_id", (F.col("seller_segment") == STAR).alias("star")).join(
        F.broadcast(listed.select("seller_id", F.lit(True).alias("listed"))), "seller_id", "left")
    wanted = materialize(groups.where("star or listed"))
    # All Star sellers are one group; the listed ones are groups of their own.
    sums = materialize(lines.join(wanted, "seller_id").groupBy(F.when(F.col("listed"), F.col("seller_id")).alias("seller_id"), "product_line", "star").agg(
        F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")))
    stars = sums.where("star").groupBy("product_line").agg(F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")).select(
        "product_line", _earned().alias("star_margin_pct"))
    packs = join_small(sums.where("seller_id is not null").withColumn("contribution_margin_pct", _earned()), stars, ["product_line"])
    packs = packs.withColumn("margin_gap_pct", F.col("star_margin_pct") - F.col("contribution_margin_pct"))
    return packs.select("seller_id", "product_line", "revenue", "contribution_margin_pct", "star_margin_pct", "margin_gap_pct",
                        (F.col("revenue") * F.col("margin_gap_pct") / 100).alias("uplift"))


def cost_rate_sensitivity(fm: DataFrame, config: ModelConfig = DEFAULT, rates: tuple[Decimal, ...] = tuple(Decimal(n) / 100 for n in range(50, 95, 5))) -> DataFrame:
    """Profit, loss-making orders, Risk sellers and their margin uplift if products cost another share of their price than assumed.

    One row per rate. All rates come from one pass over the orders, which leaves a few sums for each seller; segments and uplift are then worked
    out for each rate as in the model. risk_sellers_kept counts the Risk sellers that are so at the model's own rate too.
    """
    models = {f"r{k}": order_profit(rate) for k, rate in enumerate(rates)}
    base = f"r{rates.index(config.cogs_rate)}"
    orders = fm.select("seller_id", "revenue", *(F.struct(profit.alias("profit"), margin_pct(profit).alias("cm")).alias(name) for name, profit in models.items()))
    sums = orders.groupBy("seller_id").agg(F.sum("revenue").cast("decimal(28,2)").alias("total_revenue"), *(F.struct(
        F.sum(f"{name}.profit").alias("profit"), F.avg(f"{name}.cm").alias("avg_cm_pct"), F.sum(f"{name}.cm").alias("cm"), F.count(f"{name}.cm").alias("n"),
        F.count(F.when(F.col(f"{name}.profit") < 0, 1)).alias("losses")).alias(name) for name in models))
    each = sums.select("seller_id", "total_revenue", F.explode(F.array(*(F.struct(F.lit(name).alias("rate"), f"{name}.*") for name in models))).alias("at")).select(
        "seller_id", "total_revenue", "at.*")
    each = median_split(each, "total_revenue", "avg_cm_pct", "seller_id", SEGMENTS, "segment", partition_by=["rate"], buckets=config.order_buckets)
    risk = F.col("segment") == RISK
    at_base = F.max(F.when(F.col("rate") == base, risk)).over(Window.partitionBy("seller_id"))  # one row per rate
    revenue = F.col("total_revenue").cast("double")
    found = each.withColumn("kept", risk & at_base).groupBy("rate").agg(
        F.sum("profit").cast("decimal(38,4)").alias("total_profit"), ratio(F.sum("cm"), F.sum("n")).alias("avg_cm_pct"), F.sum("losses").alias("loss_orders"),
        F.count(F.when(risk, 1)).alias("risk_sellers"), F.count(F.when(F.col("kept"), 1)).alias("risk_sellers_kept"),
        ((F.avg(F.when(F.col("segment") == STAR, F.col("avg_cm_pct"))) * F.sum(F.when(risk, revenue)) - F.sum(F.when(risk, revenue * F.col("avg_cm_pct")))) / 100).alias("total_uplift"))
    names = fm.sparkSession.createDataFrame([(name, rate) for name, rate in zip(models, rates, strict=True)], "rate string, cogs_rate decimal(3,2)")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("loss_orders", "risk_sellers", "risk_sellers_kept")]
    return names.join(found, "rate", "left").select("cogs_rate", "total_profit", "avg_cm_pct", *counts, "total_uplift")
