"""Written results survive failed writes and interrupted merges, and the order model splits a very large seller."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import master
from marketlens.sources import store, tables as sources
from marketlens.sources.exports import export_reports
from marketlens.sources.outputs import latest, write_csv_report, write_table
from marketlens.sources.store import merge_by_key, read_store


def test_csv_report_keeps_blanks_and_can_be_rewritten(spark, scratch_dir):
    rows = [(" São Paulo ", 1), ('a "quoted", city', 2)]
    for _ in range(2):
        write_csv_report(spark.createDataFrame(rows, "city string, n int"), f"{scratch_dir}/report")
    got = spark.read.csv(latest(spark, f"{scratch_dir}/report"), header=True, schema="city string, n int", escape="\\")
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)


def test_failed_write_keeps_the_last_result(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    assert latest(spark, path) is None
    first = spark.read.parquet(write_table(spark.range(3), path))
    with pytest.raises(PySparkException):
        write_table(spark.range(3).selectExpr("assert_true(id < 1)"), path)
    assert spark.read.parquet(latest(spark, path)).count() == 3
    write_table(spark.range(4), path)
    assert spark.read.parquet(latest(spark, path)).count() == 4 and first.count() == 3


def test_interrupted_merge_loses_nothing(spark, scratch_dir):
    path = f"{scratch_dir}/store"

    def rows(*values):
        return spark.createDataFrame(values, "id int, v string, _part string")

    def stored():
        return sorted(tuple(r) for r in read_store(spark, path).collect())

    merge_by_key(path, rows((1, "a", "2020-01"), (2, "b", "2020-01"), (3, "c", "2020-02")), ["id"])
    before = read_store(spark, path)
    change = rows((1, "new", "2020-01"))
    with pytest.raises(PySparkException):
        merge_by_key(path, change.selectExpr("id", "string(raise_error('stopped')) v", "_part"), ["id"])
    assert stored() == [(1, "a"), (2, "b"), (3, "c")]
    for _ in range(2):
        merge_by_key(path, change, ["id"], change.select("id", "_part").union(spark.sql("select 3, '2020-02'")))
        assert stored() == [(1, "new"), (2, "b")]
    assert before.count() == 3


def test_earlier_result_stays_readable(spark, small_dir):
    orders = jobs.master_orders(spark, small_dir)
    n = orders.count()
    jobs.master_orders(spark, small_dir)
    assert orders.count() == n


def test_large_seller_is_split_in_the_order_join(spark, small_dir):
    tables = sources.load_tables(spark, small_dir)
    frames = tables.as_dict()
    # Made up for the test: every order is sold by one seller.
    seller = frames["sellers"].agg({"seller_id": "min"}).first()[0]
    frames["order_items"] = frames["order_items"].selectExpr(*(
        f"{seller}L seller_id" if c == "seller_id" else c for c in frames["order_items"].columns))
    wanted = sorted(map(str, master.master_orders(sources.from_frames(frames)).collect()))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8KB"}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        joined = master.master_orders(sources.from_frames(frames))
        assert sorted(map(str, joined.collect())) == wanted
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in conf:
            spark.conf.unset(key)


def test_published_reports_hold_the_last_run_only(spark, scratch_dir):
    path = f"{scratch_dir}/exports"
    schema = "city string, total decimal(10,2), rate double"
    first = spark.createDataFrame([("Berlin", None, 0.5), (None, Decimal(1), None), (" São Paulo", Decimal("2.50"), 1.5)], schema)
    second = spark.createDataFrame([("Graz", Decimal(3), 0.25)], schema)
    for report in (first, second):
        counts = export_reports({"cities": report}, path, ("csv", "parquet"))
        assert [tuple(r) for r in counts.collect()] == [("cities", report.count())]
        for back in (spark.read.csv(f"{path}/cities", header=True, schema=schema), spark.read.parquet(f"{path}/cities_parquet")):
            assert back.columns == report.columns
            assert sorted(map(str, back.collect())) == sorted(map(str, report.collect()))
    with pytest.raises(PySparkException):
        export_reports({"cities": first, "other": first.selectExpr("raise_error('stopped') as city")}, path)
    assert spark.read.csv(f"{path}/cities", header=True).count() == 1


def test_reruns_replace_curated_tables_and_model_outputs(spark, small_dir):
    for _ in range(2):
        counts = jobs.curated_raw_tables(spark, small_dir).collect()
        report = jobs.revenue_model_refresh(spark, small_dir)
    for name, read, written in counts:
        back = spark.read.parquet(jobs.output_dir(spark, small_dir, "curated", name))
        source = spark.read.parquet(f"{small_dir}/{name}.parquet")
        assert (read, written) == (source.count(), source.distinct().count())
        assert back.columns == source.columns and back.count() == written
    orders = spark.read.parquet(jobs.output_dir(spark, small_dir, "model", "tables", "financial_metrics"))
    assert orders.count() == orders.select("order_id").distinct().count() == jobs.master_orders(spark, small_dir).count()
    scores = spark.read.csv(jobs.output_dir(spark, small_dir, "model", "exports", "seller_risk_scores"), header=True)
    assert scores.count() >= report.count() > 0
    assert spark.sql("select count(*) from financial_metrics").first()[0] == orders.count()


def _written(path, before=()):
    """Parquet files under a local folder that weren't there before, with their sizes."""
    return {f: f.stat().st_size for f in Path(path).rglob("*.parquet") if f not in before}


def test_a_late_row_writes_no_month_and_merges_dont_slow_reading(spark, scratch_dir):
    path, columns = f"{scratch_dir}/store", ["id", "concat('v', id * 7919 % 100003) v", "concat('2020-0', id % 4 + 1) _part"]
    merge_by_key(path, spark.range(40_000).selectExpr(*columns), ["id"])
    first = _written(path)
    want = {r.id: r.v for r in read_store(spark, path).collect()}
    for k in range(2 * store.MOST_CHANGES + 3):
        before = _written(path)
        merge_by_key(path, spark.createDataFrame([(k, f"new{k}", f"2020-0{k % 4 + 1}")], "id long, v string, _part string"), ["id"])
        want[k] = f"new{k}"
        new = _written(path, before)
        assert sum(new.values()) < min(first.values()) / 4
        read = read_store(spark, path)
        assert len(read.inputFiles()) <= len(first) + 8 * store.MOST_CHANGES
    assert {r.id: r.v for r in read.collect()} == want


def test_large_changes_move_into_their_partitions(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(store, "MOST_CHANGES", 1)
    path, schema = f"{scratch_dir}/store", "id int, v string, _part string"
    merge_by_key(path, spark.createDataFrame([(1, "a", "x"), (2, "b", "y"), (None, "c", "y"), (3, "d", "z")], schema), ["id"])
    merge_by_key(path, spark.createDataFrame([(None, "new", "y")], schema), ["id"])
    gone = spark.createDataFrame([(1, "x"), (9, "z")], "id int, _part string")  # 9 was never stored
    merge_by_key(path, spark.createDataFrame([], schema), ["id"], gone)
    assert store._state(spark, path)[1]["changes"] == []
    assert sorted(map(str, read_store(spark, path, with_part=True).collect())) == sorted(
        map(str, spark.createDataFrame([(2, "b", "y"), (None, "new", "y"), (3, "d", "z")], schema).collect()))


def test_of_two_merges_at_once_one_fails(spark, scratch_dir, monkeypatch):
    path, rows = f"{scratch_dir}/store", spark.createDataFrame([(1, "a", "x")], "id int, v string, _part string")
    merge_by_key(path, rows, ["id"])
    started = store._state(spark, path)
    merge_by_key(path, rows.selectExpr("id", "'b' v", "_part"), ["id"])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="exists"):
        patch.setattr(store, "_state", lambda *_: started)
        merge_by_key(path, rows.selectExpr("id", "'c' v", "_part"), ["id"])
    assert [r.v for r in read_store(spark, path).collect()] == ["b"]


def test_a_merge_computes_its_rows_once_and_folds_changes_that_outweigh_the_table(spark, scratch_dir):
    path, computed = f"{scratch_dir}/once", spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        computed.add(1)
        return True

    rows = spark.range(100).selectExpr("id", "'a' v", "'x' _part")
    merge_by_key(path, rows, ["id"])
    merge_by_key(path, rows.where("id < 99").withColumn("v", F.lit("b")).where(seen("id")), ["id"], rows.select("id", "_part"))
    assert computed.value == 99
    assert store._state(spark, path)[1]["changes"] == []
    assert sorted(map(tuple, read_store(spark, path).collect())) == [(k, "b") for k in range(99)]
