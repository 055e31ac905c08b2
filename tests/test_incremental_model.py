"""The stored model after large and small batches."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens import jobs, schemas
from marketlens.plans import incremental
from marketlens.sources.outputs import file_names
from marketlens.sources import tables as sources


def _sorted(df, columns):
    return sorted(map(str, df.select(*columns).collect()))


def test_large_batches_rebuild_the_model_and_small_ones_are_merged(spark, small_dir, scratch_dir, monkeypatch):
    tables = sources.load_tables(spark, small_dir).as_dict()
    model = incremental.IncrementalModel(spark, f"{scratch_dir}/model")
    odd = F.col("order_id") % 2 == 1
    merged = []
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "merge_by_key", lambda *args: merged.append(args))
        for name, part in (("odd", odd), ("even", ~odd)):
            batch = {table: rows.where(part) if "order_id" in rows.columns else rows for table, rows in tables.items()}
            model.apply_batch(batch, name, aggregates=True)
    assert not merged
    want = jobs.financial_metrics(spark, small_dir)
    assert _sorted(model.financial_metrics(), want.columns) == _sorted(want, want.columns)
    orders = want.count()
    assert model.monthly_summary().agg(F.sum("order_count")).first()[0] == orders
    assert model.seller_daily_revenue().agg(F.sum("orders")).first()[0] == orders

    # A repeated order is merged and changes nothing.
    monkeypatch.setattr(model, "_rebuild", None)
    model.apply_batch({"market_orders": tables["market_orders"].limit(1)}, "small", aggregates=True)
    assert _sorted(model.financial_metrics(), want.columns) == _sorted(want, want.columns)


def test_a_large_batch_of_repeated_rows_leaves_the_tables_and_one_new_row_is_taken_in(spark, scratch_dir):
    # Made-up orders, each with one line, payment and review.
    day, orders = datetime(2021, 3, 5), range(20)
    rows = {"market_orders": [(k, k, "delivered", day, day, day, day, day) for k in orders],
            "order_items": [(k, 1, 7, 1, day, Decimal(10), Decimal(2)) for k in orders],
            "order_payments": [(k, 1, "card", 1, Decimal(12)) for k in orders],
            "order_reviews": [(k, k, 4, None, None, day, day) for k in orders]}
    model = incremental.IncrementalModel(spark, f"{scratch_dir}/model")

    def apply(batch_id):
        model.apply_batch({name: spark.createDataFrame(found, schemas.TABLES[name]) for name, found in rows.items()}, batch_id, aggregates=True)
        scores = {r.order_id: r.review_score for r in model.financial_metrics().collect()}
        return scores, [file_names(spark, f"{path}/_states") for path in (model.fm_path, model.monthly_path, model.seller_daily_path)]

    first = apply("first")
    assert first[0] == dict.fromkeys(orders, 4.0)
    assert apply("again") == first
    rows["order_reviews"].append((99, 3, 1, None, None, day, day))
    assert apply("one more")[0] == first[0] | {3: 2.5}
