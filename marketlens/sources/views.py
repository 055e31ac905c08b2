"""Publishing relations as named views, so analysts can query them with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def register_views(relations: dict[str, DataFrame], *, global_views: bool = False) -> DataFrame:
    """Register each relation under its name; return (view_name, row_count) per view.

    The counts are computed by querying the registered views themselves with SQL.
    """
    spark = None
    for name, df in relations.items():
        spark = df.sparkSession
        if global_views:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)
    prefix = "global_temp." if global_views else ""
    parts = [spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM {prefix}{name}")
             for name in relations]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("view_name", F.col("row_count").cast("bigint"))
