"""The bucketed global order (the path taken beyond the single-task size bound) gives the
same positions, ranks, running sums and percentiles as plain windows and as a brute-force
computation, including a hot tie group holding a third of the rows, NULL values and
per-group ordering."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import exact_percentiles, global_order, percentile_at


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(17)
    out = []
    for i in range(1500):
        group = 0 if i % 4 else 1
        if i % 3 == 0:
            value = Decimal("5.00")                      # hot tie group: a third of the rows
        elif i % 50 == 1:
            value = None                                 # NULL values sort last
        else:
            value = Decimal(rng.randint(-20000, 20000)) / 100
        out.append((i * 7 + 3, group, value, Decimal(rng.randint(0, 1000)) / 10))
    return out


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, g int, v decimal(12,2), amount decimal(12,1)")


def _collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("partition_by", [(), ("g",)])
def test_bucketed_order_equals_windows(frame, descending, partition_by):
    kwargs = dict(descending=descending, partition_by=partition_by, running="amount", position_col="pos",
                  rank_col="rnk", running_col="run", buckets=8)
    bucketed = global_order(frame, "v", "id", **kwargs)
    key = (F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last())
    groups = Window.partitionBy(*(partition_by or (F.lit(0),)))
    total = groups.orderBy(key, "id")
    windows = frame.select("id", F.row_number().over(total).alias("pos"), F.rank().over(groups.orderBy(key)).alias("rnk"),
                           F.sum("amount").over(total.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    cols = ["id", "pos", "rnk", "run"]
    assert _collect(bucketed, cols) == _collect(windows, cols)


def test_bucketed_order_equals_brute_force(frame, rows):
    got = {r["id"]: (r["pos"], r["rnk"]) for r in global_order(
        frame, "v", "id", descending=True, position_col="pos", rank_col="rnk", buckets=8).collect()}
    present = sorted((r for r in rows if r[2] is not None), key=lambda r: (-r[2], r[0]))
    nulls = sorted((r for r in rows if r[2] is None), key=lambda r: r[0])
    for pos, r in enumerate(present + nulls, start=1):
        if r[2] is None:
            rank = len(present) + 1
        else:
            rank = 1 + sum(1 for x in present if x[2] > r[2])
        assert got[r[0]] == (pos, rank)


def test_bucketed_percentiles_equal_numpy(frame, rows):
    fractions = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = exact_percentiles(frame, "v", "id", fractions, partition_by=["g"], buckets=8).collect()
    assert len(got) == 2
    for r in got:
        values = np.array([float(x[2]) for x in rows if x[1] == r["g"] and x[2] is not None])
        for name, f in fractions.items():
            assert float(r[name]) == pytest.approx(np.percentile(values, f * 100), abs=1e-6)


@pytest.mark.parametrize("descending", [True, False])
@pytest.mark.parametrize("fraction", [0.0, 0.3, 0.5, 1.0])
def test_percentiles_from_positions(frame, rows, descending, fraction):
    ordered = global_order(frame, "v", "id", descending=descending, position_col="pos", buckets=8).cache()
    got = ordered.limit(1).select(percentile_at(ordered, "v", "pos", fraction, descending=descending)).first()[0]
    assert float(got) == pytest.approx(np.quantile([float(r[2]) for r in rows if r[2] is not None], fraction))


def test_several_running_sums(frame):
    total = Window.partitionBy(F.lit(0)).orderBy(F.col("v").desc_nulls_last(), "id").rowsBetween(Window.unboundedPreceding, 0)
    want = frame.select("id", F.sum("amount").over(total).alias("amount_running"), F.sum("g").over(total).alias("g_running"))
    cols = ["id", "amount_running", "g_running"]
    assert _collect(global_order(frame, "v", "id", running=["amount", "g"], buckets=8), cols) == _collect(want, cols)
