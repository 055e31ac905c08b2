"""Keeping the stored model current as raw rows arrive: batch upserts and month backfills.

``IncrementalModel`` owns a folder with

- ``raw/<table>``: an append log of the raw rows, one partition per batch id. Writing a
  batch replaces only its own partition, so a batch costs its own size however large the
  log grows, and replaying a batch id rewrites the same partition. Repeated rows (within
  and across batches) are counted once when the log is read;
- ``dimensions/<table>``: customers and sellers once each, written anew when some arrive;
- ``financial_metrics``: the financial metrics table, partitioned by purchase month;
- ``monthly_summary`` and ``seller_daily_revenue``: aggregates of it, partitioned by month.

``apply_batch`` appends a batch of raw rows of any tables (items may come before their
order, reviews long after it, rows may repeat) and recomputes only the orders the batch
can change: those named by its order-table rows, those of its customers, and those
holding lines of its sellers. Their new metrics replace the stored rows; an order that
no longer qualifies is removed. The aggregates are recomputed for the months of those
orders only. Because every step is a keyed merge of recomputed rows, replaying a batch
(after a failure, or twice) leaves every table unchanged.

A batch that is large against the log can change most orders. The tables are then built anew from the log: looking for
the changed orders and merging them would move all rows between machines several times. If it only repeats rows that
the tables hold already, as when files are delivered twice, they stay as they are.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.config import DEFAULT, ModelConfig
from marketlens.plans import finance, master
from marketlens.sources.outputs import file_names, latest, read_partitions, read_text, versions_folder, write_table, write_text
from marketlens.sources.store import COMPRESSED, PART, merge_by_key, read_store, replace_store
from marketlens.sources.tables import from_frames, partitions_for

ORDER_TABLES = ("market_orders", "order_items", "order_payments", "order_reviews")
DIMENSIONS = ("customers", "sellers")
BUCKETS = 32
BATCH = "_batch"
#: A batch with more rows than this share of the logged orders is large.
LARGE_BATCH = 0.5
#: A large batch is first searched for new rows among one in so many orders. Most have some there, and few keys are moved to find them.
FIRST_LOOK = 64


def bucket_of(key: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def month_part(ts_or_date):
    return F.date_format(F.trunc(F.to_date(ts_or_date), "month"), "yyyy-MM")


def _empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


class IncrementalModel:
    """The stored raw tables and model tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, config: ModelConfig = DEFAULT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.config = config

    def raw_path(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    @property
    def fm_path(self) -> str:
        return f"{self.root}/financial_metrics"

    @property
    def monthly_path(self) -> str:
        return f"{self.root}/monthly_summary"

    @property
    def seller_daily_path(self) -> str:
        return f"{self.root}/seller_daily_revenue"

    @property
    def backfilled_path(self) -> str:
        """Holds a file for each month that was backfilled."""
        return f"{self.root}/backfilled"

    @property
    def built_path(self) -> str:
        """Holds a file for each build of the tables from the whole log."""
        return f"{self.root}/built"

    def raw(self, name: str) -> DataFrame:
        """Every logged row of ``name``; repeats are left for the model build to count once."""
        logged = read_partitions(self.spark, self.raw_path(name))
        return _empty(self.spark, name) if logged is None else logged.drop(BATCH)

    def financial_metrics(self) -> DataFrame:
        df = read_store(self.spark, self.fm_path)
        return self._no_metrics() if df is None else df

    def _no_metrics(self) -> DataFrame:
        return master.model_input(from_frames({n: _empty(self.spark, n) for n in schemas.TABLES}), self.config)

    def _dimension(self, name: str) -> DataFrame:
        """Customers or sellers once each."""
        path = f"{self.root}/dimensions/{name}"
        if latest(self.spark, path) is None:
            self._write_dimension(name)
        return self.spark.read.schema(schemas.TABLES[name]).parquet(latest(self.spark, path))

    def _write_dimension(self, name: str) -> None:
        write_table(self.raw(name).dropDuplicates(list(schemas.IDENTITY[name])), f"{self.root}/dimensions/{name}", options=COMPRESSED)

    def monthly_summary(self) -> DataFrame | None:
        return read_store(self.spark, self.monthly_path)

    def seller_daily_revenue(self) -> DataFrame | None:
        return read_store(self.spark, self.seller_daily_path)

    # Merging raw rows -------------------------------------------------------------

    def _append_raw(self, batch: dict[str, DataFrame], batch_id: str) -> None:
        for name, df in batch.items():
            rows = df.select(*schemas.TABLES[name].names).withColumn(BATCH, F.lit(batch_id))
            write_table(rows, self.raw_path(name), partition_by=[BATCH], options=COMPRESSED)
            if name in DIMENSIONS:
                self._write_dimension(name)

    def _affected_orders(self, batch: dict[str, DataFrame]) -> DataFrame:
        """``order_id`` and purchase-month partition of every order the batch may change."""
        ids = None
        for name in ORDER_TABLES:
            if name in batch:
                part = batch[name].select("order_id")
                ids = part if ids is None else ids.unionByName(part)
        if "customers" in batch:
            part = self.raw("market_orders").join(batch["customers"].select("customer_id").distinct(),
                                                  "customer_id", "left_semi").select("order_id")
            ids = part if ids is None else ids.unionByName(part)
        if "sellers" in batch:
            part = self.raw("order_items").join(batch["sellers"].select("seller_id").distinct(),
                                                "seller_id", "left_semi").select("order_id")
            ids = part if ids is None else ids.unionByName(part)
        if ids is None:
            return self.spark.createDataFrame([], "order_id bigint, _part string")
        return (self.raw("market_orders").join(ids.distinct(), "order_id", "left_semi")
                .dropDuplicates(["order_id"])
                .select("order_id", month_part("order_purchase_timestamp").alias(PART)))

    # Recomputing the model for some orders -------------------------------------------

    def _logged_rows(self, batch_id: str) -> dict[str, tuple[int, int]]:
        """For each order table the rows logged under ``batch_id`` and under all other ids."""
        found = {}
        for name in ORDER_TABLES:
            logged = read_partitions(self.spark, self.raw_path(name))
            rows = {} if logged is None else dict(logged.groupBy(F.col(BATCH) == batch_id).count().collect())
            found[name] = rows.get(True, 0), rows.get(False, 0)
        return found

    def _is_large(self, batch: dict[str, DataFrame], rows: dict[str, tuple[int, int]]) -> bool:
        """Whether a logged batch may change so many orders that all are recomputed; months that were replaced from other tables must stay."""
        if file_names(self.spark, self.backfilled_path):
            return False
        return sum(rows[name][0] for name in ORDER_TABLES if name in batch) > LARGE_BATCH * sum(rows["market_orders"])

    def _only_repeats(self, batch: dict[str, DataFrame], batch_id: str, rows: dict[str, tuple[int, int]], aggregates: bool) -> bool:
        """Whether the tables were built from all that was logged before a batch, and it adds no row to that."""
        builds = file_names(self.spark, self.built_path)
        if not builds or any(name in batch for name in DIMENSIONS):
            return False
        built = json.loads(read_text(self.spark, f"{self.built_path}/{builds[-1]}"))
        if built["rows"] != {name: others for name, (_, others) in rows.items()} or aggregates > built["aggregates"]:
            return False
        for orders in (F.pmod(F.xxhash64("order_id"), F.lit(FIRST_LOOK)) == 0, F.lit(True)):
            for name in ORDER_TABLES:
                if rows[name][0]:
                    keys = list(schemas.IDENTITY[name])
                    logged = read_partitions(self.spark, self.raw_path(name)).where(orders).select(*keys, BATCH)
                    own, others = logged.where(F.col(BATCH) == batch_id), logged.where(F.col(BATCH) != batch_id)
                    if not own.select(*keys).join(others.select(*keys), keys, "left_anti").isEmpty():
                        return False
        return True

    def _rebuild(self, aggregates: bool) -> None:
        """Build the stored tables anew from all logged rows."""
        replace_store(self.fm_path, self._metrics_for().withColumn(PART, month_part("order_month")), ["order_id"])
        if aggregates:
            fm = read_store(self.spark, self.fm_path)
            replace_store(self.monthly_path, finance.monthly_financial_summary(fm).withColumn(PART, month_part("order_month")), ["order_month"])
            replace_store(self.seller_daily_path, seller_daily_revenue(fm).withColumn(PART, month_part("order_date")), ["seller_id", "order_date"])

    def _note_build(self, rows: dict[str, tuple[int, int]], aggregates: bool) -> None:
        """Note that the tables hold all logged ``rows``."""
        number = len(file_names(self.spark, self.built_path)) + 1
        built = {"rows": {name: sum(both) for name, both in rows.items()}, "aggregates": aggregates}
        write_text(self.spark, f"{self.built_path}/{number:09d}.json", json.dumps(built))

    def _metrics_for(self, orders: DataFrame | None = None) -> DataFrame:
        """Financial metrics of ``orders`` (ids; default: all) from the stored raw tables."""
        if orders is not None and orders.isEmpty():
            return self._no_metrics()
        parts = partitions_for(self.spark, [versions_folder(self.raw_path(name)) for name in ORDER_TABLES])

        def dealt(rows: DataFrame) -> DataFrame:
            return rows.repartition(parts, "order_id") if parts else rows

        frames = {name: self.raw(name) for name in ORDER_TABLES}
        if orders is not None:
            ids = dealt(orders.select("order_id"))
            frames = {name: dealt(rows).join(ids, "order_id", "left_semi") for name, rows in frames.items()}
        frames |= {name: self._dimension(name) for name in DIMENSIONS}
        return master.model_input(from_frames(frames, partitions=parts, unique=frozenset(DIMENSIONS)), self.config)

    def _refresh_orders(self, affected: DataFrame) -> None:
        fm = self._metrics_for(affected).withColumn(PART, month_part("order_month"))
        merge_by_key(self.fm_path, fm, ["order_id"], affected)

    def _refresh_aggregates(self, months: DataFrame) -> None:
        """Recompute the monthly summary and seller-day revenue of ``months`` (``_part`` values)."""
        stored = read_store(self.spark, self.fm_path, with_part=True)
        if stored is None:
            return
        fm = stored.join(F.broadcast(months), PART, "left_semi")
        monthly = finance.monthly_financial_summary(fm).withColumn(PART, month_part("order_month"))
        old_months = self._stored_keys(self.monthly_path, ["order_month"], months)
        merge_by_key(self.monthly_path, monthly, ["order_month"], old_months)
        daily = seller_daily_revenue(fm).withColumn(PART, month_part("order_date"))
        old_days = self._stored_keys(self.seller_daily_path, ["seller_id", "order_date"], months)
        merge_by_key(self.seller_daily_path, daily, ["seller_id", "order_date"], old_days)

    def _stored_keys(self, path: str, keys: list[str], months: DataFrame) -> DataFrame | None:
        stored = read_store(self.spark, path, with_part=True)
        if stored is None:
            return None
        return stored.join(F.broadcast(months), PART, "left_semi").select(*keys, PART)

    # Public operations ------------------------------------------------------------

    def apply_batch(self, batch: dict[str, DataFrame], batch_id: str, *, aggregates: bool = False) -> None:
        """Log a batch of raw rows (table name -> rows) under ``batch_id`` and bring the model
        up to date. Applying the same id again (after a failure, or twice) changes nothing."""
        batch = {name: df for name, df in batch.items() if df is not None}
        self._append_raw(batch, batch_id)
        rows = self._logged_rows(batch_id) if any(name in batch for name in ORDER_TABLES) else None
        if rows and self._is_large(batch, rows):
            if not self._only_repeats(batch, batch_id, rows, aggregates):
                self._rebuild(aggregates)
            self._note_build(rows, aggregates)
            return
        affected = _checkpointed(self._affected_orders(batch))
        self._refresh_orders(affected)
        if aggregates:
            self._refresh_aggregates(affected.select(PART).distinct())

    def backfill_month(self, tables: dict[str, DataFrame], month: str) -> DataFrame:
        """Replace the stored rows of purchase month ``month`` (``yyyy-MM-01``) with metrics
        recomputed from ``tables``; other months stay as stored.

        Only orders purchased in that month are read from the order tables (the filter
        reaches the scan of market_orders; the other order tables are semi-joined to
        those orders).
        """
        start = F.to_timestamp_ntz(F.lit(f"{month} 00:00:00"))
        end = F.to_timestamp_ntz(F.lit(f"{month} 00:00:00")) + F.expr("INTERVAL 1 MONTH")
        orders = tables["market_orders"].where(
            (F.col("order_purchase_timestamp") >= start) & (F.col("order_purchase_timestamp") < end))
        ids = orders.select("order_id").distinct()
        frames = {"market_orders": orders}
        for name in ("order_items", "order_payments", "order_reviews"):
            frames[name] = tables[name].join(ids, "order_id", "left_semi")
        frames["customers"] = tables["customers"]
        frames["sellers"] = tables["sellers"]
        fm = master.model_input(from_frames(frames), self.config).withColumn(PART, month_part("order_month"))
        part = month[:7]
        old = read_store(self.spark, self.fm_path, with_part=True)
        affected = None if old is None else old.where(F.col(PART) == part).select("order_id", PART)
        if month not in file_names(self.spark, self.backfilled_path):
            write_text(self.spark, f"{self.backfilled_path}/{month}", "")
        merge_by_key(self.fm_path, fm, ["order_id"], affected)
        return self.financial_metrics().where(F.col("order_month") == F.to_date(F.lit(month)))


def seller_daily_revenue(fm: DataFrame) -> DataFrame:
    """Per credited seller and purchase date: orders, revenue and late orders."""
    return fm.groupBy("seller_id", F.to_date("order_purchase_timestamp").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("is_delayed").cast("bigint").alias("late_orders"),
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    from marketlens.operators.lineage import materialize
    return materialize(df)


def upsert_dimension(spark: SparkSession, path: str, batch: DataFrame, name: str) -> DataFrame:
    """Merge a batch of ``customers`` or ``sellers`` rows into the stored dimension by key.

    The dimension is stored in hash buckets of its key. A batch of scattered keys touches
    most buckets, so a merge rewrites most of the dimension; dimensions are far smaller
    than the order tables, which are never rewritten this way.
    """
    key = schemas.IDENTITY[name][0]
    cols = [f.name for f in schemas.TABLES[name].fields]
    rows = batch.select(*cols).dropDuplicates([key]).withColumn(PART, bucket_of(key))
    merge_by_key(path, rows, [key])
    return read_store(spark, path)
