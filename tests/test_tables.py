"""Reading the extracts with their declared schemas, and publishing relations as views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.plans import master
from marketlens.sources.tables import SchemaMismatch, from_frames, load_tables, partitions_for, read_table
from marketlens.sources.views import register_views


def test_missing_and_mistyped_columns_are_named(spark, scratch_dir):
    spark.createDataFrame([("1", "SP", 0)], "seller_id string, seller_state string, more int").write.parquet(f"{scratch_dir}/sellers.parquet")
    with pytest.raises(SchemaMismatch) as found:
        read_table(spark, scratch_dir, "sellers")
    assert all(text in str(found.value) for text in ("seller_id is string, declared bigint", "missing column seller_zip_code_prefix", "missing column seller_city"))
    assert "more" not in str(found.value)


def test_csv_gives_the_rows_of_parquet(spark, small_dir, scratch_dir):
    for name in schemas.TABLES:
        rows = read_table(spark, small_dir, name)
        # Columns in another order, and one that isn't declared.
        rows.select(F.lit("x").alias("more"), *reversed(rows.columns)).write.options(
            header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(f"{scratch_dir}/{name}")
    parquet, csv = load_tables(spark, small_dir), load_tables(spark, scratch_dir, "csv")
    for name in ("market_orders", "order_items", "order_payments", "sellers"):
        assert csv.table(name).schema == parquet.table(name).schema
        assert sorted(map(str, csv.table(name).collect())) == sorted(map(str, parquet.table(name).collect()))


def test_csv_with_missing_column_or_bad_value_fails(spark, scratch_dir):
    spark.createDataFrame([(1, "SP")], "seller_id long, seller_state string").write.option("header", True).csv(f"{scratch_dir}/sellers")
    with pytest.raises(SchemaMismatch, match="seller_zip_code_prefix, seller_city"):
        read_table(spark, scratch_dir, "sellers", "csv")
    spark.createDataFrame([("one", "1", "x", "SP")], "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string").write.option(
        "header", True).csv(f"{scratch_dir}/bad/sellers")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_table(spark, f"{scratch_dir}/bad", "sellers", "csv").collect()


def test_views_answer_sql_and_are_replaced(spark):
    for n in (2, 3):
        counts = register_views({"some_orders": spark.range(n), "no_orders": spark.range(0)})
        assert {tuple(r) for r in counts.collect()} == {("some_orders", n), ("no_orders", 0)}
        assert spark.sql("select sum(id) from some_orders").first()[0] == n * (n - 1) // 2


def test_orders_are_joined_in_parts_that_do_not_grow_with_the_tables(spark, small_dir, scratch_dir):
    with open(f"{scratch_dir}/table", "wb") as file:
        file.truncate(8000 << 20)
    parts = partitions_for(spark, [f"{scratch_dir}/table"])
    assert parts == 1000
    tables = load_tables(spark, small_dir)
    assert tables.partitions is None
    plan = master.item_rollup(from_frames(tables.as_dict(), partitions=parts))._jdf.queryExecution().executedPlan().toString()
    assert ", 1000)" in plan
