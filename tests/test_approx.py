"""The top-products sketch against exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.plans import approx
from marketlens.sources.tables import load_tables


def test_top_products_with_few_tracked(spark, small_dir):
    tables = load_tables(spark, small_dir)
    exact = {r.product_id: r.n for r in tables.once("order_items", ["product_id"]).groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    total, twentieth = sum(exact.values()), sorted(exact.values(), reverse=True)[19]
    for tracked, slack in ((10_000, 0), (100, 0.05 * total)):
        got = approx.approx_top_products(tables, tracked=tracked).collect()
        assert [r["rank"] for r in got] == list(range(1, 21))
        assert all(abs(r.approx_lines - exact[r.product_id]) <= slack for r in got)
        assert {p for p, n in exact.items() if n > twentieth + 2 * slack} <= {r.product_id for r in got}
