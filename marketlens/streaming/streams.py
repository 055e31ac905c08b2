"""Streaming jobs over raw extracts that arrive as files.

Every job reads its source folders with the declared schemas (``readStream``), keeps its
progress in a checkpoint folder and writes to an exactly-once sink, so a stopped job
started again with the same checkpoint resumes where it stopped: nothing is lost and
nothing is written twice. Two sinks are used:

- append-only results (curated copies, alerts, review flags) go to Spark's file sink,
  whose commit log makes each micro-batch visible exactly once;
- results that change as rows arrive (running counts, the financial model) are merged
  by key into a stored table from ``foreachBatch``; a replayed micro-batch merges the
  same rows again and leaves the table as it was.

Repeated rows are dropped with streaming de-duplication on the row identity. No
watermark bounds that state: the jobs must accept rows however late they arrive, so the
state holds every key seen, spread over the state store's partitions (use the RocksDB
state store provider for large key counts).

Each ``start_*`` function returns the running ``StreamingQuery``. Pass
``available_now=True`` to process what has arrived and stop (a scheduled catch-up run),
or ``False`` to keep running with ``processing_time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.functions.columns import days_between
from marketlens.plans.incremental import IncrementalModel, month_part
from marketlens.sources.store import PART, merge_by_key, read_store

ORDER_TABLES = ("market_orders", "order_items", "order_payments", "order_reviews")


def read_stream(spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of the extract ``name`` as they arrive under the folder ``source`` (Parquet files)."""
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def _late_delivered(orders: DataFrame) -> DataFrame:
    """Delivered orders that reached the buyer strictly after the promised date."""
    delivered = F.col("order_delivered_customer_date")
    promised = F.col("order_estimated_delivery_date")
    return orders.where((F.col("order_status") == "delivered") & delivered.isNotNull()
                        & promised.isNotNull() & (delivered > promised))


def delay_days():
    """Signed, fractional days from the promised date to delivery."""
    return days_between("order_estimated_delivery_date", "order_delivered_customer_date")


# Curated copies -------------------------------------------------------------------

def start_ingest(spark: SparkSession, source: str, name: str, target: str, checkpoint: str, *,
                 available_now: bool = True, processing_time: str = "1 minute",
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct row of ``name`` (by its row identity) to the curated table ``target``."""
    rows = read_stream(spark, source, name, max_files_per_trigger).dropDuplicates(list(schemas.IDENTITY[name]))
    writer = rows.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


# Running counts ---------------------------------------------------------------------

def start_daily_order_volume(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                             available_now: bool = True, processing_time: str = "1 minute",
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Orders and delivered orders per purchase date, merged by date into ``target``.

    Each micro-batch emits the new totals of the dates it changed (update mode); a late
    row revises its own date however late it comes.
    """
    orders = read_stream(spark, source, "market_orders", max_files_per_trigger).dropDuplicates(["order_id"])
    counts = orders.groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("order_status") == "delivered", 1)).alias("delivered_orders"),
    )

    def merge(batch: DataFrame, _epoch: int) -> None:
        merge_by_key(target, batch.withColumn(PART, month_part("purchase_date")), ["purchase_date"])

    writer = counts.writeStream.outputMode("update").foreachBatch(merge)
    return _start(writer, checkpoint, available_now, processing_time)


def read_daily_order_volume(spark: SparkSession, target: str) -> DataFrame:
    return read_store(spark, target).select("purchase_date", "orders", "delivered_orders")


# Alerts -------------------------------------------------------------------------------

def start_late_delivery_alerts(spark: SparkSession, source: str, target: str, checkpoint: str, *,
                               available_now: bool = True, processing_time: str = "1 minute",
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One alert per late delivered order, appended to ``target``."""
    orders = read_stream(spark, source, "market_orders", max_files_per_trigger)
    alerts = _late_delivered(orders).dropDuplicates(["order_id"]).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_estimated_delivery_date",
        "order_delivered_customer_date", delay_days().alias("delay_days"))
    writer = alerts.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


def start_low_review_late_orders(spark: SparkSession, orders_source: str, reviews_source: str, target: str,
                                 checkpoint: str, *, available_now: bool = True,
                                 processing_time: str = "1 minute",
                                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Reviews scored 1 or 2 of orders delivered late, appended to ``target``.

    A stream-stream inner join on ``order_id``: each side keeps its qualifying rows in
    state until the other side's match arrives, however long that takes. Only late
    orders and low reviews enter the state.
    """
    orders = _late_delivered(read_stream(spark, orders_source, "market_orders", max_files_per_trigger)) \
        .dropDuplicates(["order_id"]) \
        .select("order_id", delay_days().alias("delay_days"))
    reviews = read_stream(spark, reviews_source, "order_reviews", max_files_per_trigger) \
        .where(F.col("review_score").isin(1, 2)) \
        .dropDuplicates(["review_id", "order_id"]) \
        .select("review_id", "order_id", "review_score", "review_creation_date")
    flagged = reviews.join(orders, "order_id").select(
        "review_id", "order_id", "review_score", "review_creation_date", "delay_days")
    writer = flagged.writeStream.format("parquet").option("path", target).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


# The live financial model ------------------------------------------------------------------

def arrivals(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """The four order-table streams as one stream of tagged rows (``_table`` plus the columns
    of every table, NULL where a table lacks a column), so that one query, with one
    checkpoint, advances all four sources together."""
    parts = [read_stream(spark, path, name, max_files_per_trigger).withColumn("_table", F.lit(name))
             for name, path in sources.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def load_dimensions(model: IncrementalModel, customers: DataFrame, sellers: DataFrame) -> None:
    """Log the customer and seller tables into the model (once, before streaming starts)."""
    model.apply_batch({"customers": customers, "sellers": sellers}, "dimensions")


def start_financial_model(spark: SparkSession, sources: dict[str, str], model: IncrementalModel, checkpoint: str,
                          *, aggregates: bool = True, available_now: bool = True,
                          processing_time: str = "1 minute",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``model`` current from streams of the order tables, in any arrival order.

    Each micro-batch is logged into the model under its epoch and the orders it touches
    are recomputed and merged by ``order_id`` (with the monthly summary and seller-day
    revenue of their months when ``aggregates``). A replayed epoch rewrites the same log
    partition and the same keys.
    """
    stream = arrivals(spark, sources, max_files_per_trigger)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            rows = {name: batch.where(F.col("_table") == name).select(*schemas.TABLES[name].names)
                    for name in sources}
            model.apply_batch(rows, f"epoch-{epoch}", aggregates=aggregates)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(apply)
    return _start(writer, checkpoint, available_now, processing_time)
