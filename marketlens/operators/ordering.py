"""Global ordering without a single-partition window.

``Window.orderBy`` with no ``partitionBy`` moves every row to one task. The operators
here give the same ranks, positions, running sums and exact percentiles with the work
spread over range buckets:

1. Approximate quantiles of the sort value give bucket cut points. Rows are placed in
   buckets by value, so equal values share a bucket and the result stays exact; the
   cut points only affect balance.
2. A value that fills more than one bucket on its own (a hot tie group, e.g. a third of
   all sellers at exactly the same margin) is split again by quantiles of the
   tie-break column, which keeps the tie-break order. NULL values are split the same way.
3. Each (bucket, sub-bucket) is ordered by its own window. Row counts and sums per
   sub-bucket form a small table (at most ``k + k * (k / 2 + 1)`` rows per group, ``k``
   buckets), whose prefix sums are broadcast back as offsets.

All intermediate small tables have a size bound that depends only on ``k`` and the
number of groups, never on the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.lineage import materialize

_GROUP = "_og_group"


def join_small(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join ``right`` (small, broadcast) on ``keys`` with NULL-safe equality."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(F.broadcast(renamed), cond, how)
    return out.drop(*[f"_r_{k}" for k in keys])


def global_order(
    df: DataFrame,
    value: str,
    tiebreak: str,
    *,
    descending: bool = True,
    partition_by=(),
    running: str | list[str] | None = None,
    position_col: str | None = None,
    rank_col: str | None = None,
    running_col: str | None = None,
    buckets: int = 32,
    checkpoint: bool = True,
) -> DataFrame:
    """Add order statistics over ``value`` (NULLs last), ties broken by ``tiebreak``.

    - ``position_col``: 1-based position in the total order ``(value, tiebreak)``.
    - ``rank_col``: rank with gaps on ``value`` alone (SQL ``RANK``), NULLs last.
    - ``running_col``: running sum of ``running`` in that total order, NULL until the
      first non-NULL term (SQL ``SUM ... ROWS UNBOUNDED PRECEDING``). For a list of columns each
      sum is named ``<column>_running``.

    ``percentile_at`` reads any percentile from the positions, so one ordering serves all of them.

    ``tiebreak`` must be numeric, non-NULL and unique within a group.
    ``partition_by`` restarts the order per group; groups should be few (each gets its
    own cut points). The input is read several times, so it is first checkpointed
    unless ``checkpoint=False`` (the caller already materialized it).
    """
    summed = {c: f"{c}_running" for c in running} if isinstance(running, list) else {running: running_col or f"{running}_running"} if running else {}
    k = max(2, int(buckets))
    probs = [i / k for i in range(1, k)]
    parts = list(partition_by)
    base = materialize(df) if checkpoint else df
    if not parts:
        base = base.withColumn(_GROUP, F.lit(0))
        parts = [_GROUP]
    key = (-F.col(value)) if descending else F.col(value)
    base = base.withColumn("_ok", key)

    # 1. Cut points per group, and values that fill more than one bucket.
    cuts = (
        base.where(F.col("_ok").isNotNull())
        .groupBy(*parts)
        .agg(F.percentile_approx("_ok", probs, 10000).alias("_cuts"))
        .withColumn("_hot", F.array_distinct(F.filter(
            "_cuts", lambda c: F.size(F.filter("_cuts", lambda d: d == c)) > 1)))
    )
    b1 = join_small(base, cuts, parts)
    b1 = (
        b1.withColumn(
            "_b",
            F.when(F.col("_ok").isNull(), F.lit(k)).otherwise(
                F.coalesce(F.size(F.filter("_cuts", lambda c: c < F.col("_ok"))), F.lit(0))),
        )
        .withColumn("_split", F.col("_ok").isNull()
                    | F.coalesce(F.array_contains("_hot", F.col("_ok")), F.lit(False)))
        .drop("_cuts", "_hot")
    )

    # 2. Hot values and NULLs are split by quantiles of the tie-break column.
    tcuts = (
        b1.where("_split")
        .groupBy(*parts, "_ok")
        .agg(F.percentile_approx(tiebreak, probs, 10000).alias("_tcuts"))
    )
    b2 = join_small(b1, tcuts, parts + ["_ok"])
    b2 = b2.withColumn(
        "_s",
        F.when(F.col("_tcuts").isNull(), F.lit(0)).otherwise(
            F.lit(1) + F.size(F.filter("_tcuts", lambda c: c < F.col(tiebreak)))),
    ).drop("_tcuts", "_split")

    # 3. Small per-sub-bucket table with prefix counts and sums.
    aggs = [F.count(F.lit(1)).alias("_cnt")]
    aggs += [F.sum(c).alias(f"_sum_{c}") for c in summed]
    stats = b2.groupBy(*parts, "_b", "_s").agg(*aggs)
    before = Window.partitionBy(*parts).orderBy("_b", "_s").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_pre_n", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    for c in summed:
        stats = stats.withColumn(f"_pre_{c}", F.sum(f"_sum_{c}").over(before))
    stats = stats.withColumn(
        "_tie0", F.min(F.when(F.col("_s") >= 1, F.col("_pre_n"))).over(Window.partitionBy(*parts, "_b"))
    ).drop("_cnt", *(f"_sum_{c}" for c in summed))

    # 4. Order within each sub-bucket, then add the offsets.
    inner = Window.partitionBy(*parts, "_b", "_s").orderBy(F.col("_ok").asc_nulls_last(), F.col(tiebreak).asc())
    out = b2
    if position_col:
        out = out.withColumn("_rn", F.row_number().over(inner))
    if rank_col:
        out = out.withColumn(
            "_rk", F.rank().over(Window.partitionBy(*parts, "_b", "_s").orderBy(F.col("_ok").asc_nulls_last())))
    for c in summed:
        out = out.withColumn(f"_cs_{c}", F.sum(c).over(inner.rowsBetween(Window.unboundedPreceding, 0)))
    out = join_small(out, stats, parts + ["_b", "_s"])
    if position_col:
        out = out.withColumn(position_col, (F.col("_pre_n") + F.col("_rn")).cast("int"))
    if rank_col:
        out = out.withColumn(
            rank_col,
            F.when(F.col("_s") >= 1, F.col("_tie0") + 1).otherwise(F.col("_pre_n") + F.col("_rk")).cast("int"),
        )
    for c, name in summed.items():
        before_c, own = F.col(f"_pre_{c}"), F.col(f"_cs_{c}")
        out = out.withColumn(name, F.when(before_c.isNull() & own.isNull(), F.lit(None)).otherwise(
            F.coalesce(before_c, F.lit(0)) + F.coalesce(own, F.lit(0))))
    drop = ["_ok", "_b", "_s", "_pre_n", "_tie0", "_rn", "_rk", *(f"{x}_{c}" for c in summed for x in ("_pre", "_cs"))]
    if not partition_by:
        drop.append(_GROUP)
    return out.drop(*[c for c in drop if c in out.columns])


def _between(low: Column, high: Column, share: Column, *, decimal: bool) -> Column:
    """The value ``share`` of the way from ``low`` to ``high``; decimals stay exact."""
    return low + (high - low) * (share.cast("decimal(10,9)") if decimal else share)


def percentile_at(ordered: DataFrame, value: str, position: str, fraction: float = 0.5, *, descending: bool = True) -> Column:
    """Exact continuous percentile of ``value`` as a scalar, read from the positions that ``global_order`` gave.

    ``ordered`` should be written already, as it is read twice. NULLs are ignored; without values the result is NULL.
    """
    n = ordered.agg(F.count(value)).scalar()
    h = (n - 1).cast("double") * F.lit(float(fraction))
    places = [(n - x if descending else x + 1) for x in (F.floor(h), F.ceil(h))]
    low, high = (F.max(F.when(F.col(position) == place, F.col(value))) for place in places)
    return ordered.agg(_between(low, high, h - F.floor(h), decimal=dict(ordered.dtypes)[value].startswith("decimal"))).scalar()


def exact_percentiles(
    df: DataFrame,
    value: str,
    tiebreak: str,
    fractions: dict[str, float],
    *,
    partition_by=(),
    buckets: int = 32,
    checkpoint: bool = True,
) -> DataFrame:
    """Exact continuous percentiles (SQL ``PERCENTILE_CONT``) of ``value``, NULLs ignored.

    ``fractions`` maps output column -> fraction in [0, 1]. Returns one row per group
    (exactly one row overall without ``partition_by``); a group without non-NULL values
    gets NULLs. Decimal inputs stay exact. No task holds more than its bucket: the rows
    around each percentile are found by their position in the bucketed global order.
    """
    parts = list(partition_by)
    df = df.select(*parts, value, tiebreak)
    df = materialize(df) if checkpoint else df
    ordered = global_order(df, value, tiebreak, descending=False, partition_by=parts, position_col="_pos",
                           buckets=buckets, checkpoint=False)
    decimal = dict(df.dtypes)[value].startswith("decimal")

    names = list(fractions)
    if parts:
        n = F.col("_n")
    else:
        # One-value count, inlined as a scalar subquery.
        n = df.agg(F.count(value)).scalar()
    hs = {name: (n - 1).cast("double") * F.lit(float(fractions[name])) for name in names}
    los = {name: F.floor(h) + 1 for name, h in hs.items()}
    his = {name: F.ceil(h) + 1 for name, h in hs.items()}
    if parts:
        counts = df.groupBy(*parts).agg(F.count(value).alias("_n"))
        counts = counts.select(*parts, *[los[x].alias(f"_lo_{i}") for i, x in enumerate(names)],
                               *[his[x].alias(f"_hi_{i}") for i, x in enumerate(names)],
                               *[(hs[x] - F.floor(hs[x])).alias(f"_fr_{i}") for i, x in enumerate(names)])
        picked = join_small(ordered, counts, parts, how="inner")
        lo_c = {x: F.col(f"_lo_{i}") for i, x in enumerate(names)}
        hi_c = {x: F.col(f"_hi_{i}") for i, x in enumerate(names)}
        fr_c = {x: F.col(f"_fr_{i}") for i, x in enumerate(names)}
    else:
        picked = ordered
        lo_c, hi_c = los, his
        fr_c = {x: hs[x] - F.floor(hs[x]) for x in names}
    wanted = None
    for x in names:
        c = (F.col("_pos") == lo_c[x]) | (F.col("_pos") == hi_c[x])
        wanted = c if wanted is None else wanted | c
    picked = picked.where(wanted)
    aggs = []
    for i, x in enumerate(names):
        aggs += [
            F.max(F.when(F.col("_pos") == lo_c[x], F.col(value))).alias(f"_vlo_{i}"),
            F.max(F.when(F.col("_pos") == hi_c[x], F.col(value))).alias(f"_vhi_{i}"),
        ]
        if parts:
            aggs.append(F.max(fr_c[x]).alias(f"_fr_{i}"))
    if not parts:
        agg = picked.agg(*aggs)
        return agg.select(*[_between(F.col(f"_vlo_{i}"), F.col(f"_vhi_{i}"), fr_c[x], decimal=decimal).alias(x)
                            for i, x in enumerate(names)])
    agg = picked.groupBy(*parts).agg(*aggs)
    result = agg.select(*parts, *[_between(F.col(f"_vlo_{i}"), F.col(f"_vhi_{i}"), F.col(f"_fr_{i}"), decimal=decimal).alias(x)
                                  for i, x in enumerate(names)])
    return join_small(df.select(*parts).distinct(), result, parts)


def exact_percentile(
    df: DataFrame,
    value: str,
    tiebreak: str,
    fraction: float = 0.5,
    *,
    partition_by=(),
    name: str = "percentile",
    buckets: int = 32,
    checkpoint: bool = True,
) -> DataFrame:
    """One exact continuous percentile; see ``exact_percentiles``."""
    return exact_percentiles(df, value, tiebreak, {name: fraction}, partition_by=partition_by, buckets=buckets,
                             checkpoint=checkpoint)
