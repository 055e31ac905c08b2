"""Labelled texts for the classifiers: a bounded, repeatable sample for fitting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_texts(docs: DataFrame, labels: DataFrame, *, label: str, limit: int, key: str = "doc_id",
                 text: str = "text") -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """At most ``limit`` labelled texts of either class, their labels, and weights that restore the classes' shares.

    The keys with the smallest hashes are taken, so that a rerun fits the same model. Rows without a
    key or a label are left out; a key labelled twice counts under its smaller label.
    """
    rows = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).where("key is not null and label in (0, 1)")
            .groupBy("key").agg(F.min("label").alias("label")))
    total = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    parts = [rows.where(F.col("label") == v).orderBy(F.xxhash64("key"), "key").limit(limit) for v in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))  # at most twice the limit
    table = (docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key")
             .select("key", "text", "label").toArrow().sort_by("key").combine_chunks())
    found = table.column("label").to_numpy()
    weight = np.array([total.get(v, 0) / max(1, min(limit, total.get(v, 0))) for v in (0, 1)])
    texts = table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string())
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    return texts.cast(pa.string()), found, weight[found] / max(weight.max(), 1e-9)
