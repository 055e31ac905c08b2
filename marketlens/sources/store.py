"""Keyed tables kept current by merging, each merge at the cost of its changes.

A stored table is Parquet partitioned by one column (``_part``): the purchase month for order-grain tables, a hash bucket of the
key for dimensions. A merge writes one small table of changes beside it, with a new row or a removal
(``_live = false``) for each key. Readers take the newest change of a key in place of its stored row.

After ``MOST_CHANGES`` merges, or once they outweigh the stored table, the changes are folded, so that reading never gets slower: into one table while they are small against the stored one,
otherwise into the partitions that they touch. A numbered state file names the partitions and changes that count. It is written last, so a merge that
stops midway changes nothing; of two merges at once one fails and can be repeated. Merging the same changes again gives the same table.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.sources.outputs import file_names, folder_bytes, read_text, write_text

PART = "_part"
LIVE = "_live"
MERGE = "_merge"
#: Tables of changes that a reader puts together at most.
MOST_CHANGES = 8
#: Changes stay apart from the stored table while they have less than this share of its bytes.
SMALL_SHARE = 0.1
#: Tables that are replaced whole are written again and again, and most of their columns are numbers that this codec makes much smaller than the default one.
COMPRESSED = {"compression": "zstd"}


def _state(spark: SparkSession, path: str) -> tuple[int, dict | None]:
    """Number and content of the newest state file."""
    names = [n for n in file_names(spark, f"{path}/_states") if n.endswith(".json") and n[0].isdigit()]
    return (int(names[-1].split(".")[0]), json.loads(read_text(spark, f"{path}/_states/{names[-1]}"))) if names else (0, None)


def _same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equal keys; the right side has them as ``_r_<key>``."""
    return reduce(Column.__and__, (left[k].eqNullSafe(right[f"_r_{k}"]) for k in keys))


def _without(rows: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    other = other.select(*(F.col(k).alias(f"_r_{k}") for k in keys))
    return rows.join(other, _same(rows, other, keys), "left_anti")


def _changes(spark: SparkSession, path: str, state: dict) -> DataFrame | None:
    """The newest change of every changed key, removals included."""
    if not state["changes"]:
        return None
    schema = StructType.fromJson(state["schema"]).add(LIVE, "boolean").add(MERGE, "string")
    rows = spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/{c}" for c in state["changes"]))
    columns = [c for c in rows.columns if c != MERGE]
    if len(state["changes"]) == 1:
        return rows.select(*columns)
    return rows.groupBy(*(F.col(k).alias(f"_r_{k}") for k in state["keys"])).agg(F.max_by(F.struct(*columns), MERGE).alias("row")).select("row.*")


def _current(spark: SparkSession, path: str, state: dict) -> DataFrame:
    schema = StructType.fromJson(state["schema"])
    folders = [f"{path}/{folder}" for folder in state["partitions"].values()]
    rows = spark.read.schema(schema).option("basePath", path).parquet(*folders) if folders else spark.createDataFrame([], schema)
    rows, changes = rows.select(*schema.names), _changes(spark, path, state)
    if changes is None:
        return rows
    return _without(rows, changes, state["keys"]).unionByName(changes.where(LIVE).select(*schema.names))


def read_store(spark: SparkSession, path: str, *, with_part: bool = False) -> DataFrame | None:
    """Current rows of a stored table, or ``None`` when nothing was stored yet."""
    state = _state(spark, path)[1]
    if state is None:
        return None
    rows = _current(spark, path, state)
    return rows if with_part else rows.drop(PART)


def _write_partitions(rows: DataFrame, path: str, name: str, **options: str) -> dict[str, str]:
    """Write whole partitions; returns the folder of each."""
    folder = f"{MERGE}={name}"
    rows.write.options(**options).partitionBy(PART).parquet(f"{path}/{folder}")
    return {part: f"{folder}/{part}" for part in file_names(rows.sparkSession, f"{path}/{folder}") if part.startswith(f"{PART}=")}


def _sizes(spark: SparkSession, path: str, state: dict) -> list[int]:
    """Bytes of the changes and of the stored partitions."""
    return [sum(folder_bytes(spark, f"{path}/{f}") for f in folders) for folders in (state["changes"], state["partitions"].values())]


def _folded(spark: SparkSession, path: str, state: dict, name: str) -> dict:
    """``state`` with its changes in one table, or in the partitions they touch if they have grown large."""
    size = _sizes(spark, path, state)
    changes = _changes(spark, path, state)
    if size[0] < SMALL_SHARE * size[1]:
        changes.write.parquet(f"{path}/{MERGE}={name}")
        return state | {"changes": [f"{MERGE}={name}"]}
    touched = changes.select(PART).distinct()
    rows = _current(spark, path, state).join(F.broadcast(touched), PART, "left_semi")  # no more rows than partitions
    written = _write_partitions(rows, path, name)
    # A partition's folder is named for its value; one that lost all its rows is in no new folder.
    gone = {f"{PART}={r[0]}" for r in touched.collect()}
    return state | {"changes": [], "partitions": {k: v for k, v in state["partitions"].items() if k not in gone} | written}


def replace_store(path: str, rows: DataFrame, keys: list[str]) -> None:
    """Store ``rows``, which carry ``_part`` and have one row per key, in place of all that the table held."""
    spark = rows.sparkSession
    number = _state(spark, path)[0] + 1
    rows = rows.select(*(c for c in rows.columns if c != PART), PART)
    partitions = _write_partitions(rows, path, f"{number:09d}-{uuid.uuid4().hex[:8]}", **COMPRESSED)
    state = {"keys": keys, "schema": rows.schema.jsonValue(), "changes": [], "partitions": partitions}
    write_text(spark, f"{path}/_states/{number:09d}.json", json.dumps(state))


def merge_by_key(path: str, updates: DataFrame, keys: list[str], affected: DataFrame | None = None) -> None:
    """Replace the stored rows of ``affected`` keys by ``updates``.

    ``updates`` carries every column of the table plus ``_part``, one row per key; a key always stays in its partition. ``affected`` holds
    ``keys`` and ``_part`` of the keys whose stored row must go if ``updates`` has none for them (default: none). Rows of ``updates`` always
    replace stored ones. ``updates`` is computed once. Null keys count as equal.
    """
    spark = updates.sparkSession
    number, state = _state(spark, path)
    name = f"{number + 1:09d}-{uuid.uuid4().hex[:8]}"
    if state is None:
        columns = [c for c in updates.columns if c != PART]
        rows = updates.select(*columns, PART)
        state = {"keys": keys, "schema": rows.schema.jsonValue(), "changes": [], "partitions": _write_partitions(rows, path, name)}
    else:
        schema = StructType.fromJson(state["schema"])
        folder = f"{path}/{MERGE}={name}"
        updates.select(*schema.names, F.lit(True).alias(LIVE)).write.parquet(folder)
        if affected is not None:
            written = spark.read.schema(schema).parquet(folder)
            removed = _without(affected.select(*keys, PART).distinct(), written, keys)
            removed.select(*(F.col(f.name) if f.name in (*keys, PART) else F.lit(None).cast(f.dataType).alias(f.name) for f in schema),
                           F.lit(False).alias(LIVE)).write.mode("append").parquet(folder)
        state = state | {"changes": [*state["changes"], f"{MERGE}={name}"]}
        changed, stored = _sizes(spark, path, state)
        if len(state["changes"]) > MOST_CHANGES or changed > stored:
            state = _folded(spark, path, state, f"{name}-folded")
    write_text(spark, f"{path}/_states/{number + 1:09d}.json", json.dumps(state))
