"""The order model over extracts stored in buckets."""

from __future__ import annotations

import re

import pytest

from marketlens import jobs, schemas
from marketlens.plans import master
from marketlens.sources import buckets, tables as sources


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_orders_are_joined_where_they_lie(spark, request, folder, scratch_dir):
    raw = sources.load_tables(spark, request.getfixturevalue(folder))
    for number in (3, 5):  # a later run may choose another number
        stored = buckets.store_tables(raw, f"{scratch_dir}/it's here", number)
    orders = master.master_orders(stored)
    assert sorted(map(str, orders.collect())) == sorted(map(str, master.master_orders(raw).collect()))
    assert not any(t.name.startswith(("reading_", "writing_")) for t in spark.catalog.listTables())

    def shuffled(tables):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            plan = master.master_orders(tables)._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        return re.findall(r"hashpartitioning\((order_id|customer_id|seller_id)", plan)

    assert "order_id" in shuffled(raw)
    assert "order_id" not in shuffled(stored) and "seller_id" in shuffled(stored)


def test_stored_tables_hold_each_row_once(spark, odd_dir):
    jobs.bucketed_master_orders(spark, odd_dir)
    stored = buckets.read_stored(spark, jobs.output_dir(spark, odd_dir, "stored"))
    for name in schemas.TABLES:
        raw = sources.read_table(spark, odd_dir, name)
        assert stored.once(name).columns == raw.columns
        assert sorted(map(str, stored.once(name).collect())) == sorted(map(str, raw.distinct().collect()))


def test_buckets_stay_small_enough_for_one_task(spark, scratch_dir):
    with open(f"{scratch_dir}/table", "wb") as file:
        file.truncate(200 << 20)
    assert buckets.buckets_for(spark, [f"{scratch_dir}/table"]) == 13
