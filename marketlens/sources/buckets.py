"""The extracts stored for joins: each row once, and the four order tables in buckets of ``order_id``.

Building the order model from raw extracts moves every row of orders, items, payments and reviews over the network once per run. Tables in
buckets have been dealt out by ``order_id`` when they were written, so every later run joins and groups them where they lie.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from marketlens import schemas
from marketlens.sources.outputs import folder_bytes, new_version, publish, read_text, write_table, write_text
from marketlens.sources.tables import MarketTables

KEY = "order_id"
ORDER_TABLES = tuple(name for name, schema in schemas.TABLES.items() if KEY in schema.names)
#: Largest part of a table that one bucket should hold, in bytes of its files. One task sorts and joins a bucket of all
#: order tables at once, in which rows take many times these bytes.
BUCKET_BYTES = 16 << 20


@dataclass(frozen=True)
class BucketedTables(MarketTables):
    """Stored extracts that hold each row once, so counting rows once needs no work."""

    def once(self, name: str, columns=None, by=None, where: Column | None = None) -> DataFrame:
        df = self.table(name) if where is None else self.table(name).where(where)
        return df if columns is None else df.select(*dict.fromkeys([*schemas.IDENTITY[name], *columns]))


def buckets_for(spark: SparkSession, paths: list[str]) -> int:
    """Buckets that suit the largest of the files or folders ``paths``. Tables are joined in place only if they have equally many."""
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(most, max(1, *(-(-folder_bytes(spark, path) // BUCKET_BYTES) for path in paths)))


def _write_buckets(df: DataFrame, path: str, buckets: int) -> str:
    """Write ``df`` as the next version of ``path``, one file a bucket, and return the version's folder."""
    spark, version, entry = df.sparkSession, new_version(df.sparkSession, path), f"writing_{uuid.uuid4().hex}"
    # Spark writes buckets only through a catalog entry. Removing the entry leaves the files.
    df.write.bucketBy(buckets, KEY).sortBy(KEY).option("path", version).saveAsTable(entry, format="parquet")
    spark.sql(f"DROP TABLE {entry}")
    write_text(spark, f"{version}/_buckets", str(buckets))
    return version


def _read_buckets(spark: SparkSession, path: str, name: str) -> DataFrame:
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.TABLES[name])
    entry, place = f"reading_{uuid.uuid4().hex}", path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {entry} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) "
              f"INTO {int(read_text(spark, f'{path}/_buckets'))} BUCKETS LOCATION '{place}'")
    df = spark.table(entry)
    spark.sql(f"DROP TABLE {entry}")
    return df


def store_tables(tables: MarketTables, target: str, buckets: int) -> BucketedTables:
    """Publish the extracts at ``target/<table>``, in place of those of an earlier run, and return them as stored.

    All tables are written before the first is published.
    """
    spark, written = tables.market_orders.sparkSession, {}
    for name in schemas.TABLES:
        path, identity = f"{target}/{name}", list(schemas.IDENTITY[name])
        if name in ORDER_TABLES:
            written[path] = _write_buckets(tables.table(name).repartition(buckets, KEY).dropDuplicates(identity), path, buckets)
        else:
            written[path] = write_table(tables.once(name), path)
    for path, version in written.items():
        publish(spark, version, path)
    return read_stored(spark, target)


def read_stored(spark: SparkSession, target: str) -> BucketedTables:
    """The extracts that ``store_tables`` published last."""
    return BucketedTables(**{
        name: _read_buckets(spark, f"{target}/{name}", name) if name in ORDER_TABLES else spark.read.parquet(f"{target}/{name}")
        for name in schemas.TABLES})
