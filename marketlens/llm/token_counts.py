"""Token counts of whole texts, for budgeting a corpus before any ids are stored."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from marketlens.llm.encoding import encoder
from marketlens.llm.words import slices


def count_tokens(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text",
                 limit: int = 1024) -> DataFrame:
    """One row per document: ``key``, n_bytes (UTF-8), n_tokens and whether they exceed ``limit``.

    Arrow batches are encoded in slices of equal size in bytes, and long texts in pieces cut
    where the tokenizer cuts anyway, so a task's memory doesn't follow its longest text. Only
    lengths leave the task; nothing is shuffled. Null texts count as empty, with no tokens; rows
    with equal or null keys each give a row; other columns are ignored.
    """
    schema = StructType([docs.select(key).schema[0], StructField("n_bytes", LongType()),
                         StructField("n_tokens", LongType()), StructField("over_limit", BooleanType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text)
                tokens = library.counts(texts)
                size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), size, pa.array(tokens, pa.int64()), pa.array(np.asarray(tokens > limit))],
                    names=schema.names)

    return docs.select(key, text).mapInArrow(count, schema)
