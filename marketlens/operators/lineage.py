"""Cutting lineage between stages.

Operators that read their input several times (a statistic, then a join back) would
otherwise copy the whole upstream plan into every branch; chained, those copies
multiply. ``materialize`` writes the input once to the cluster's shared checkpoint
folder (``spark.checkpoint.dir``) and continues from the written copy, which also means a
lost executor never forces the upstream joins to run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into the session's checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
