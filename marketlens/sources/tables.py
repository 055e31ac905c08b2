"""Reading the six raw marketplace extracts with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens import schemas
from marketlens.sources.outputs import folder_bytes

#: Files of the order tables whose rows one task joins and sorts at once, in bytes. In memory they take many times as much.
PARTITION_BYTES = 8 << 20


class SchemaMismatch(ValueError):
    """A declared column is missing from an input or has another type."""


@dataclass(frozen=True)
class MarketTables:
    """The six raw extracts, each projected to its declared columns.

    Raw extracts may hold exact repeated rows; ``once(name, ...)`` gives the rows
    counted once, as every analysis requires. ``partitions`` is the number of parts into which
    rows are dealt by order (``None``: as Spark chooses), and ``unique`` names the tables that
    hold each row once already.
    """

    market_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame
    customers: DataFrame
    sellers: DataFrame
    partitions: int | None = None
    unique: frozenset[str] = frozenset()

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def once(self, name: str, columns=None, by=None, where: Column | None = None) -> DataFrame:
        """Rows of ``name`` that meet ``where``, counted once and optionally projected to ``columns``.

        Rows with equal row identity are identical copies, so de-duplicating on the
        identity after projecting (the identity is always kept) equals a full-row
        ``distinct`` while reading only the needed columns. ``by`` hash-partitions the
        rows first so that de-duplication and later grouping or joining on ``by``
        share a single shuffle.
        """
        keys = list(schemas.IDENTITY[name])
        df = self.table(name)
        if where is not None:
            df = df.where(where)
        if columns is not None:
            cols = keys + [c for c in columns if c not in keys]
            df = df.select(*cols)
        if by:
            df = df.repartition(self.partitions, *by) if self.partitions else df.repartition(*by)
        return df if name in self.unique else df.dropDuplicates(keys)

    def dimension(self, name: str, columns) -> DataFrame:
        """Customers or sellers once each, for a join that Spark can split where one of them has very many orders.

        Counting rows once groups them by the join key. They are spread anew after that, so that the join shuffles both sides itself:
        only then can adaptive execution split a key's rows over several tasks.
        """
        rows = self.once(name, columns)
        return rows if name in self.unique else rows.hint("rebalance")

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in schemas.TABLES}


def _same_type(actual: T.DataType, declared: T.DataType) -> bool:
    return actual.simpleString() == declared.simpleString()


def check_schema(name: str, actual: T.StructType, declared: T.StructType) -> None:
    """Fail when a declared column is missing or mistyped; extra columns are allowed."""
    fields = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in declared.fields:
        if f.name not in fields:
            problems.append(f"missing column {f.name}")
        elif not _same_type(fields[f.name], f.dataType):
            problems.append(
                f"column {f.name} is {fields[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one extract, check it against its declared schema, keep declared columns."""
    declared = schemas.TABLES[name]
    path = f"{location.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{location.rstrip('/')}/{name}"
    if fmt == "parquet":
        df = spark.read.parquet(path)
        check_schema(name, df.schema, declared)
    elif fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        missing = [f.name for f in declared.fields if f.name not in header]
        if missing:
            raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
        df = (spark.read.option("header", True).option("mode", "FAILFAST")
              .schema(T.StructType([declared[c] if c in declared.names else T.StructField(c, T.StringType())
                                    for c in header]))
              .csv(path))
    else:
        df = spark.read.format(fmt).load(path)
        check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


def partitions_for(spark: SparkSession, files: list[str]) -> int | None:
    """Parts into which the rows of all ``files`` are dealt by order, so that a task's memory doesn't grow with the tables.

    ``None`` if there are fewer parts than cores: Spark then makes smaller ones.
    """
    parts = sum(folder_bytes(spark, path) for path in files) // PARTITION_BYTES
    return parts if parts > spark.sparkContext.defaultParallelism else None


def load_tables(spark: SparkSession, location: str, fmt: str = "parquet") -> MarketTables:
    """Scan the six extracts under ``location`` (one ``<name>.<fmt>`` each)."""
    ending = ".parquet" if fmt == "parquet" else ""
    files = [f"{location.rstrip('/')}/{name}{ending}" for name, schema in schemas.TABLES.items() if "order_id" in schema.names]
    return MarketTables(**{name: read_table(spark, location, name, fmt) for name in schemas.TABLES},
                        partitions=partitions_for(spark, files))


def from_frames(frames: dict[str, DataFrame], **known) -> MarketTables:
    """Wrap already-loaded DataFrames (e.g. catalog tables), checking their schemas; ``known`` may give ``partitions`` and ``unique``."""
    out = {}
    for name, declared in schemas.TABLES.items():
        df = frames[name]
        check_schema(name, df.schema, declared)
        out[name] = df.select(*[F.col(f.name) for f in declared.fields])
    return MarketTables(**out, **known)


def load_report(tables: MarketTables) -> DataFrame:
    """One row per table: rows read (repeats included) and distinct rows.

    Distinct rows compare all declared columns, NULL equal to NULL. Both counts of a
    table come from one pass: a partial count per distinct row, then two sums.
    """
    parts = []
    for name in schemas.TABLES:
        df = tables.table(name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
