"""Reusable analytic operators: shares, median splits, trends, dispersion, Pareto curves,
min-max scaling and weighted scores.

Whole-table statistics (a total, a min and max) are attached as scalar subqueries: Spark
computes the one-row aggregate once and inlines the value, so no join is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import ratio
from marketlens.operators.lineage import materialize
from marketlens.operators.ordering import exact_percentile, global_order, join_small


def mean_of(c: str | Column) -> Column:
    """Mean as DOUBLE from the exact sum (decimals stay exact until the one division)."""
    col = F.col(c) if isinstance(c, str) else c
    return ratio(F.sum(col), F.count(col))


def share_of_total(df: DataFrame, value: str, name: str, scale: float = 1.0) -> DataFrame:
    """Each row's share of the grand total of ``value`` (times ``scale``); NULL if the total is 0."""
    total = df.agg(F.sum(value)).scalar()
    return df.withColumn(name, ratio(F.col(value), total) * F.lit(scale))


def quadrant(x: Column, y: Column, x_median: Column, y_median: Column, labels: tuple[str, str, str, str]) -> Column:
    """One of four labels (high x & high y, high x & low y, low x & high y, otherwise); a value equal to its median is high."""
    both, only_x, only_y, other = labels
    return (F.when((x >= x_median) & (y >= y_median), F.lit(both)).when((x >= x_median) & (y < y_median), F.lit(only_x))
            .when((x < x_median) & (y >= y_median), F.lit(only_y)).otherwise(F.lit(other)))


def median_split(
    df: DataFrame,
    x: str,
    y: str,
    key: str,
    labels: tuple[str, str, str, str],
    name: str,
    *,
    partition_by=(),
    buckets: int = 32,
) -> DataFrame:
    """Label rows four ways at the exact medians of ``x`` and ``y`` (NULLs ignored).

    ``labels`` are (high x & high y, high x & low y, low x & high y, otherwise). A value
    equal to its median counts as high; a NULL falls through to the last label.
    """
    parts = list(partition_by)
    df = materialize(df)
    mx = exact_percentile(df, x, key, 0.5, partition_by=parts, name="_mx", buckets=buckets, checkpoint=False)
    my = exact_percentile(df, y, key, 0.5, partition_by=parts, name="_my", buckets=buckets, checkpoint=False)
    if parts:
        out = join_small(join_small(df, mx, parts), my, parts)
        mxc, myc = F.col("_mx"), F.col("_my")
    else:
        out = df
        mxc, myc = mx.scalar(), my.scalar()
    out = out.withColumn(name, quadrant(F.col(x), F.col(y), mxc, myc, labels))
    return out.drop("_mx", "_my") if parts else out


def period_trend(
    df: DataFrame,
    period: str,
    value: str,
    *,
    window: int = 3,
    partition_by=(),
    change: str = "mom_change",
    growth: str = "mom_growth_pct",
    running: str = "cumulative_revenue",
    moving: str = "rolling_3m_avg",
) -> DataFrame:
    """Change from the previous row, growth %, running total and moving mean over rows.

    Rows, not calendar periods: a missing period is skipped, so "previous" is the
    previous row present. The input has one row per (partition, period), so each
    window partition holds at most one row per period.
    """
    w = Window.partitionBy(*partition_by).orderBy(period)
    prev = F.lag(value).over(w)
    return df.withColumns({
        change: (F.col(value) - prev).cast(dict(df.dtypes)[value]),
        growth: ratio(F.col(value) - prev, prev) * 100.0,
        running: F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(dict(df.dtypes)[value]),
        moving: ratio(F.sum(value).over(w.rowsBetween(-(window - 1), 0)),
                      F.count(value).over(w.rowsBetween(-(window - 1), 0))),
    })


def volatility(df: DataFrame, value: str, *, partition_by=(), count_name: str = "months_analyzed",
               prefix: str = "monthly_revenue") -> DataFrame:
    """Count, mean, sample deviation, CV, min, max and range of ``value``.

    Without ``partition_by`` the result is exactly one row, also for empty input.
    """
    v = F.col(value)
    aggs = [
        F.count(F.lit(1)).alias(count_name),
        mean_of(v).alias(f"mean_{prefix}"),
        F.stddev_samp(v.cast("double")).alias(f"stddev_{prefix}"),
        F.min(v).alias(f"min_{prefix}"),
        F.max(v).alias(f"max_{prefix}"),
    ]
    out = df.groupBy(*partition_by).agg(*aggs) if partition_by else df.agg(*aggs)
    return out.withColumn("coefficient_of_variation",
                          ratio(F.col(f"stddev_{prefix}"), F.col(f"mean_{prefix}")))


def pareto(df: DataFrame, key: str, value: str, *, share: str, cumulative: str, rank: str,
           buckets: int = 32) -> DataFrame:
    """Share %, cumulative share % (largest first, ties by ``key``) and rank of ``value``.

    The running total is summed exactly (decimal) and divided once by the grand total.
    """
    df = materialize(df)
    total = df.agg(F.sum(value)).scalar()
    ordered = global_order(df, value, key, descending=True, running=value, running_col="_cum",
                           rank_col=rank, buckets=buckets, checkpoint=False)
    return ordered.withColumns({
        share: ratio(F.col(value), total) * 100.0,
        cumulative: ratio(F.col("_cum"), total) * 100.0,
    }).drop("_cum")


def minmax_normalize(df: DataFrame, columns: dict[str, str], invert=()) -> DataFrame:
    """Scale each ``source -> target`` column to 0..1 over all rows.

    A constant column gives 0, also when inverted (``1 - scaled``). NULL stays NULL.
    """
    stats = {}
    for src in columns:
        stats[f"{src}_min"] = F.min(src)
        stats[f"{src}_max"] = F.max(src)
    row = df.agg(F.struct(*[e.alias(n) for n, e in stats.items()]).alias("s")).scalar()
    out = df
    for src, dst in columns.items():
        lo, hi = row.getField(f"{src}_min"), row.getField(f"{src}_max")
        scaled = (F.col(src) - lo) / (hi - lo)
        if src in invert:
            scaled = F.lit(1.0) - scaled
        out = out.withColumn(dst, F.when(hi == lo, F.lit(0.0)).otherwise(scaled.cast("double")))
    return out


def weighted_score(components: list[str], weights, scale: float = 100.0) -> Column:
    """Weighted sum of component columns, summed left to right, times ``scale``."""
    expr = None
    for c, w in zip(components, weights):
        term = F.lit(float(w)) * F.col(c)
        expr = term if expr is None else expr + term
    return expr * F.lit(scale)
