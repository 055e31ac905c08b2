"""Applying a fitted text classifier to a corpus.

A model is any object of bounded size with ``scores(texts)``, which gives a probability for each text of an Arrow column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.words import slices


def score_texts(docs: DataFrame, model, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and score for every row, from its whole text alone. Null texts count as empty."""
    schema = StructType([docs.select(key).schema[0], StructField("score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = np.asarray(shared.value.scores(part.column(text)), float)
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(found)], names=schema.names)

    return docs.select(key, text).mapInArrow(score, schema)


def rows_below(docs: DataFrame, model, limit: float, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score less than ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(np.asarray(shared.value.scores(part.column(text))) < limit))

    return docs.mapInArrow(keep, docs.schema)
