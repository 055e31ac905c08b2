"""Composite seller margin-risk score, the leadership report, weight sensitivity and history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.config import DEFAULT, DEFAULT_RISK_ACTION, RISK_ACTIONS, ModelConfig
from marketlens.functions import bands, ratio, round_half_away
from marketlens.operators.analytic import minmax_normalize, weighted_score
from marketlens.operators.lineage import materialize
from marketlens.operators.ordering import global_order, join_small

COMPONENTS = ["risk_margin_norm", "risk_delay_norm", "risk_conc_norm"]

SCORE_COLUMNS = [
    "seller_id", "seller_state", "seller_segment", "total_revenue", "total_profit", "avg_cm_pct",
    "order_count", "avg_review_score", "revenue_share", "avg_delay_days", "delay_frequency",
    "risk_margin_norm", "risk_delay_norm", "risk_conc_norm", "margin_risk_score", "risk_category", "risk_rank",
]


def risk_category(score: F.Column, config: ModelConfig = DEFAULT) -> F.Column:
    """Critical / High / Medium at or above 70 / 50 / 30, else (and for NULL) Low."""
    return bands(score, config.risk_bounds, config.risk_default, ">=")


def margin_risk_scores(profitability: DataFrame, operations: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """0-100 risk score per seller from inverted margin, delay frequency and revenue share.

    Each component is min-max scaled over all sellers; the category uses the unrounded
    score; the rank (ties equal, then a gap, NULLs last) runs on the bucketed global order.
    """
    ops = operations.select("seller_id", "avg_delay_days", "delay_frequency")
    base = profitability.select(
        "seller_id", "seller_state", "seller_segment", "total_revenue", "total_profit", "avg_cm_pct",
        "order_count", "avg_review_score", "revenue_share",
    ).join(ops, "seller_id", "left").withColumns({
        "avg_delay_days": F.coalesce("avg_delay_days", F.lit(0.0)),
        "delay_frequency": F.coalesce("delay_frequency", F.lit(0.0)),
    })
    scaled = minmax_normalize(
        base,
        {"avg_cm_pct": "risk_margin_norm", "delay_frequency": "risk_delay_norm",
         "revenue_share": "risk_conc_norm"},
        invert=("avg_cm_pct",),
    )
    scored = scaled.withColumn("margin_risk_score", weighted_score(COMPONENTS, config.risk_weights))
    scored = scored.withColumn("risk_category", risk_category(F.col("margin_risk_score"), config))
    scored = global_order(scored, "margin_risk_score", "seller_id", rank_col="risk_rank",
                          buckets=config.order_buckets)
    return scored.select(*SCORE_COLUMNS)


def recommended_action(category: F.Column) -> F.Column:
    expr = None
    for cat, act in RISK_ACTIONS.items():
        expr = F.when(category == cat, F.lit(act)) if expr is None else expr.when(category == cat, F.lit(act))
    return expr.otherwise(F.lit(DEFAULT_RISK_ACTION))


def leadership_risk_report(scores: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` riskiest sellers by rank (ties by seller id), rounded for executives.

    Top-k is a per-partition partial limit then one merge of at most ``n`` rows per
    partition; rounding happens after the category was chosen.
    """
    top = scores.orderBy(F.col("risk_rank").asc_nulls_last(), F.col("seller_id")).limit(n)
    return top.select(
        "risk_rank", "seller_id", "seller_state", "seller_segment",
        round_half_away(F.col("margin_risk_score"), 1).alias("margin_risk_score"),
        "risk_category",
        round_half_away(F.col("avg_cm_pct"), 1).alias("margin_pct"),
        round_half_away(F.col("delay_frequency") * 100.0, 1).alias("delay_rate_pct"),
        round_half_away(F.col("revenue_share") * 100.0, 2).alias("revenue_share_pct"),
        F.round("total_revenue", 0).cast("decimal(28,0)").alias("total_revenue"),
        F.round("total_profit", 0).cast("decimal(38,0)").alias("total_profit"),
        recommended_action(F.col("risk_category")).alias("recommended_action"),
    ).orderBy(F.col("risk_rank").asc_nulls_last(), F.col("seller_id"))


def weight_grid(step: Decimal = Decimal("0.05")) -> list[tuple[Decimal, Decimal, Decimal]]:
    """All (margin, delay, concentration) weights that are positive multiples of ``step`` summing to 1."""
    units = int(Decimal(1) / step)
    return [(step * a, step * b, step * (units - a - b))
            for a in range(1, units) for b in range(1, units - a)]


def risk_weight_sensitivity(scores: DataFrame, config: ModelConfig = DEFAULT,
                            step: Decimal = Decimal("0.05"), n: int = 100) -> DataFrame:
    """Sellers per risk category and overlap with the default top-``n``, for every weight triple.

    Each seller row is expanded by the fixed grid (171 triples at step 0.05) with
    ``inline`` over a literal array, so no join is involved. Category counts aggregate
    partially before the shuffle; the top-``n`` per triple uses a row-number limit that
    Spark applies per partition before shuffling (at most ``n`` rows per triple and
    partition move).
    """
    grid = weight_grid(step)
    triples = F.array(*[
        F.struct(F.lit(a).cast("decimal(3,2)").alias("w_margin"), F.lit(b).cast("decimal(3,2)").alias("w_delay"),
                 F.lit(c).cast("decimal(3,2)").alias("w_conc"))
        for a, b, c in grid
    ])
    comp = scores.select("seller_id", *COMPONENTS, F.inline(triples))
    comp = comp.withColumn("_score", (
        F.col("w_margin") * F.col("risk_margin_norm") + F.col("w_delay") * F.col("risk_delay_norm")
        + F.col("w_conc") * F.col("risk_conc_norm")) * F.lit(100.0))
    comp = comp.withColumn("_cat", risk_category(F.col("_score"), config))
    keys = ["w_margin", "w_delay", "w_conc"]
    counts = comp.groupBy(*keys).agg(*[
        F.count(F.when(F.col("_cat") == label, F.lit(1))).alias(name)
        for label, name in (("Critical", "critical_sellers"), ("High", "high_sellers"),
                            ("Medium", "medium_sellers"), (config.risk_default, "low_sellers"))
    ])
    w = Window.partitionBy(*keys).orderBy(F.col("_score").desc_nulls_last(), F.col("seller_id"))
    top = comp.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).select(*keys, "seller_id")
    default_top = (scores.orderBy(F.col("margin_risk_score").desc_nulls_last(), F.col("seller_id")).limit(n)
                   .select("seller_id"))
    overlap = top.join(F.broadcast(default_top), "seller_id", "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("top100_overlap"))
    out = join_small(counts, overlap, keys).withColumn("top100_overlap", F.coalesce("top100_overlap", F.lit(0)))
    return out.select(*keys, "critical_sellers", "high_sellers", "medium_sellers", "low_sellers",
                      F.col("top100_overlap").cast("bigint")).orderBy(*keys)


def risk_score_history(fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """Monthly snapshots of the risk score, each over all orders purchased up to that month.

    Orders are reduced to per (seller, month) sums first, accumulated per seller over
    months, then carried to every later snapshot month: the expansion is one row per
    (snapshot, seller) - the output size. Shares, min-max scaling, medians and ranks are
    then computed per snapshot month.
    """
    per = materialize(fm.groupBy("seller_id", "order_month").agg(
        F.sum("revenue").alias("_rev"),
        F.sum("contribution_margin_pct").alias("_cm_sum"),
        F.count("contribution_margin_pct").alias("_cm_n"),
        F.count(F.lit(1)).alias("_orders"),
        F.count(F.when(F.col("is_delayed") == 1, F.lit(1))).alias("_late"),
    ))
    bounds = per.agg(F.min("order_month").alias("_first"), F.max("order_month").alias("_last"))
    months = bounds.select(F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("as_of_month"))
    w = Window.partitionBy("seller_id").orderBy("order_month")
    run = Window.partitionBy("seller_id").orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    cum = per.select(
        "seller_id", "order_month",
        F.lead("order_month").over(w).alias("_next"),
        F.sum("_rev").over(run).alias("_rev"),
        F.sum("_cm_sum").over(run).alias("_cm_sum"),
        F.sum("_cm_n").over(run).alias("_cm_n"),
        F.sum("_orders").over(run).alias("_orders"),
        F.sum("_late").over(run).alias("_late"),
    )
    # Each cumulative row holds from its month until the seller's next month with orders.
    last = months.agg(F.max("as_of_month")).scalar()
    snap = cum.select(
        "*", F.explode(F.sequence(
            "order_month",
            F.coalesce(F.add_months("_next", -1), last),
            F.expr("INTERVAL 1 MONTH"))).alias("as_of_month"))
    snap = snap.select(
        "as_of_month", "seller_id",
        F.col("_rev").cast("decimal(28,2)").alias("total_revenue"),
        ratio(F.col("_cm_sum"), F.col("_cm_n")).alias("avg_cm_pct"),
        ratio(F.col("_late"), F.col("_orders")).alias("delay_frequency"),
    )
    totals = snap.groupBy("as_of_month").agg(F.sum("total_revenue").alias("_total"))
    snap = join_small(snap, totals, ["as_of_month"]).withColumn(
        "revenue_share", ratio(F.col("total_revenue"), F.col("_total"))).drop("_total")
    stats = snap.groupBy("as_of_month").agg(*[
        e for c in ("avg_cm_pct", "delay_frequency", "revenue_share")
        for e in (F.min(c).alias(f"_{c}_lo"), F.max(c).alias(f"_{c}_hi"))
    ])
    snap = join_small(snap, stats, ["as_of_month"])

    def scaled(c: str, invert: bool = False) -> F.Column:
        lo, hi = F.col(f"_{c}_lo"), F.col(f"_{c}_hi")
        v = (F.col(c) - lo) / (hi - lo)
        v = (F.lit(1.0) - v) if invert else v
        return F.when(hi == lo, F.lit(0.0)).otherwise(v)

    snap = snap.withColumns({
        "risk_margin_norm": scaled("avg_cm_pct", invert=True),
        "risk_delay_norm": scaled("delay_frequency"),
        "risk_conc_norm": scaled("revenue_share"),
    })
    snap = snap.withColumn("margin_risk_score", weighted_score(COMPONENTS, config.risk_weights))
    snap = snap.withColumn("risk_category", risk_category(F.col("margin_risk_score"), config))
    snap = global_order(snap, "margin_risk_score", "seller_id", partition_by=["as_of_month"],
                        rank_col="risk_rank", buckets=config.order_buckets)
    return snap.select("as_of_month", "seller_id", "margin_risk_score", "risk_category", "risk_rank")


def risk_category_changes(history: DataFrame) -> DataFrame:
    """Sellers whose category differs from the previous snapshot month they were in."""
    w = Window.partitionBy("seller_id").orderBy("as_of_month")
    h = history.select(
        "seller_id", "as_of_month", "risk_category", "margin_risk_score",
        F.lag("as_of_month").over(w).alias("_prev_month"),
        F.lag("risk_category").over(w).alias("previous_category"),
        F.lag("margin_risk_score").over(w).alias("_prev_score"),
    )
    months = history.select("as_of_month").distinct()
    prev = months.select("as_of_month", F.lag("as_of_month").over(Window.orderBy("as_of_month")).alias("_expected"))
    h = join_small(h, prev, ["as_of_month"])
    out = h.where(F.col("_prev_month").isNotNull() & (F.col("_prev_month") == F.col("_expected"))
                  & (F.col("previous_category") != F.col("risk_category")))
    return out.select("seller_id", "as_of_month", "previous_category", "risk_category",
                      (F.col("margin_risk_score") - F.col("_prev_score")).alias("score_change"))


def risk_score_drivers(scores: DataFrame, n: int = 100) -> DataFrame:
    """What makes the ``n`` riskiest sellers risky: each component's points of the score, and the largest.

    Points that differ by less than a billionth are tied; margin goes before delay, and delay before revenue.
    """
    top = scores.orderBy(F.col("risk_rank").asc_nulls_last(), F.col("seller_id")).limit(n)
    points = {"margin": ("margin_points", "risk_margin_norm", 40), "delay": ("delay_points", "risk_delay_norm", 35),
              "revenue": ("revenue_points", "risk_conc_norm", 25)}
    top = top.withColumns({name: F.col(norm) * F.lit(float(weight)) for name, norm, weight in points.values()})
    most = F.greatest(*[name for name, *_ in points.values()]) - F.lit(1e-9)
    driver = F.coalesce(*[F.when(F.col(name) > most, F.lit(driver)) for driver, (name, *_) in points.items()])
    return top.select("risk_rank", "seller_id", "margin_risk_score", *[name for name, *_ in points.values()],
                      F.when(F.col("margin_risk_score").isNotNull(), driver).alias("main_driver"))


def seller_exit_impact(scores: DataFrame, fm: DataFrame, config: ModelConfig = DEFAULT) -> DataFrame:
    """What the platform keeps as its riskiest sellers leave one after another, by rank and then by seller id.

    One row per seller: its place in that order and the orders, revenue, profit, mean margin and late rate of the sellers that remain once it has left. These are
    running sums from the end of the order, over range buckets.
    """
    sums = {"orders": F.count(F.lit(1)), "revenue": F.sum(F.coalesce("revenue", F.lit(0))), "profit": F.sum(F.coalesce("profit", F.lit(0))),
            "cm": F.coalesce(F.sum("contribution_margin_pct"), F.lit(0.0)), "rated": F.count("contribution_margin_pct"), "late": F.sum("is_delayed")}
    own = fm.groupBy("seller_id").agg(*(value.alias(name) for name, value in sums.items()))
    sellers = materialize(scores.select("seller_id", "risk_rank", "risk_category", (-F.col("seller_id")).alias("_last_first")).join(own, "seller_id"))
    ordered = global_order(sellers, "risk_rank", "_last_first", running=list(sums), position_col="_from_end", buckets=config.order_buckets, checkpoint=False)
    left = {name: F.col(f"{name}_running") - F.col(name) for name in sums}
    return ordered.select(
        (sellers.agg(F.count(F.lit(1))).scalar() + 1 - F.col("_from_end")).alias("exits"), "seller_id", "risk_category",
        left["orders"].alias("remaining_orders"), left["revenue"].cast("decimal(38,2)").alias("remaining_revenue"),
        left["profit"].cast("decimal(38,4)").alias("remaining_profit"), ratio(left["cm"], left["rated"]).alias("remaining_cm_pct"),
        (ratio(left["late"], left["orders"]) * 100.0).alias("remaining_delay_rate_pct"))
