"""Distinct sellers and buyers over ranges of months, against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import duckdb_over
from marketlens.plans import reach


def test_summaries_merge_and_stay_small(spark):
    """Two batches of a month, people active in both months, and a month without known buyers."""
    def month(n, first, last, known=True):
        people = f"hll_sketch_agg({'id' if known else 'cast(null as bigint)'}, {reach.SKETCH_BITS})"
        return spark.range(first, last).selectExpr(f"date'2020-0{n}-01' order_month", "id").groupBy("order_month").agg(
            F.count("*").alias("orders"), F.expr(f"hll_sketch_agg(id % 100, {reach.SKETCH_BITS})").alias("sellers"), F.expr(people).alias("buyers"))

    summaries = month(1, 0, 100_000).union(month(1, 50_000, 200_000)).union(month(3, 100_000, 400_000)).union(month(4, 0, 5, known=False))
    assert summaries.selectExpr("max(length(buyers))").first()[0] < 40_000
    got = {(r.first_month.month, r.last_month.month): tuple(r)[2:] for r in reach.reach_by_month_range(summaries).collect()}
    want = {(1, 1): (250_000, 100, 200_000), (1, 3): (550_000, 100, 400_000), (1, 4): (550_005, 100, 400_000),
            (3, 3): (300_000, 100, 300_000), (3, 4): (300_005, 100, 300_000), (4, 4): (5, 5, 0)}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=0.03) for k in want)


def test_no_orders(spark):
    none = spark.createDataFrame([], "order_month date, orders long, sellers binary, buyers binary")
    assert reach.reach_by_month_range(none).collect() == []
