"""Token ids in Arrow files of equal-length sequences.

A data set is a folder with an ``index`` table and id files. Each id file holds record batches
of ``sequence_length`` ids a row, as fixed-size lists: ``input_ids``, and ``mask``, which is false
for the padding that ends a file. Any sequence's place follows from its number, so a reader maps the file and takes
sequences without copying or parsing. Taken in the order of their shards, the files hold the
documents in ascending key order, each followed by the end id.

Each task writes its own file under a name that no other attempt uses, and the index names the files of
the attempts that succeeded; a task that is repeated after an executor was lost leaves at most
an unnamed file behind.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlens.llm.encoding import encoder
from marketlens.llm.words import slices

#: Sequences in each record batch of a file, but for its last.
BATCH_SEQUENCES = 512


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


class _Writer:
    """Packs ids into sequences and writes full batches as they fill."""

    def __init__(self, folder: str, name: str, length: int, dtype: type):
        system, path = _place(folder)
        system.create_dir(path, recursive=True)
        kind = pa.from_numpy_dtype(dtype)
        self.length, self.dtype, self.held, self.n_held = length, dtype, [], 0
        self.schema = pa.schema([("input_ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = system.open_output_stream(f"{path}/{name}")
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids.astype(self.dtype))
        self.n_held += len(ids)
        full = self.length * BATCH_SEQUENCES
        if self.n_held >= full:
            ids = np.concatenate(self.held)
            whole = len(ids) // full * full
            for at in range(0, whole, full):
                self._write(ids[at:at + full], full)
            self.held, self.n_held = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def close(self) -> None:
        if self.n_held:
            ids = np.concatenate(self.held)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to an id file; local files are mapped, not read."""

    def __init__(self, folder: str, name: str):
        system, path = _place(folder)
        local = isinstance(system, fs.LocalFileSystem)
        self.source = pa.memory_map(f"{path}/{name}") if local else system.open_input_file(f"{path}/{name}")
        self.reader = pa.ipc.open_file(self.source)
        self.length = self.reader.schema.field("input_ids").type.list_size

    def batch(self, number: int, column: str = "input_ids") -> np.ndarray:
        """A record batch's sequences as a matrix that shares the file's memory (ids) or unpacked bits (mask)."""
        values = self.reader.get_batch(number).column(column).flatten()
        return values.to_numpy(zero_copy_only=column == "input_ids").reshape(-1, self.length)

    def sequence(self, number: int, column: str = "input_ids") -> np.ndarray:
        return self.batch(number // BATCH_SEQUENCES, column)[number % BATCH_SEQUENCES]

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file's ids."""
        full, parts = self.length * BATCH_SEQUENCES, []
        while count > 0:
            part = self.batch(start // full).reshape(-1)[start % full:start % full + count]
            parts.append(part)
            start, count = start + len(part), count - len(part)
        return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.empty(0, np.uint32)


@lru_cache(maxsize=4)
def open_file(folder: str, name: str) -> SequenceFile:
    return SequenceFile(folder, name)


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, *, key: str = "doc_id", text: str = "text",
                    end_id: int = 2, sequence_length: int = 2048) -> None:
    """Encode whole texts and write them to ``folder``, a new folder that all executors reach.

    Documents are dealt out by ranges of ``key`` and sorted within them; only the raw texts are
    shuffled. Null texts are empty and give the end id alone. Null keys come first, and rows with
    equal keys stay together, ordered by a hash of their texts. An empty table gives an empty index.
    """
    schema = StructType([StructField("shard", LongType()), StructField("file", StringType()),
                         StructField("key", docs.select(key).schema[0].dataType),
                         StructField("start", LongType()), StructField("n_tokens", LongType())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, out, start = encoder(tokenizer), None, 0
        dtype = np.uint16 if max(library.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        shard, name = TaskContext.get().partitionId(), f"ids-{uuid.uuid4().hex}.arrow"
        for batch in batches:
            for part in slices(batch, "text"):
                out = out or _Writer(folder, name, sequence_length, dtype)
                ids, offsets = library.encode(part.column("text"))
                ids = np.insert(ids, offsets[1:], end_id)
                sizes = np.diff(offsets) + 1
                starts = start + np.cumsum(sizes) - sizes
                out.add(ids)
                start += len(ids)
                n = part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, shard)), pa.array([name] * n), part.column("key"), pa.array(starts), pa.array(sizes)],
                    names=schema.names)
        if out:
            out.close()

    (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))
     .mapInArrow(write, schema).write.parquet(f"{folder}/index"))


def read_documents(spark: SparkSession, folder: str, *, key: str = "doc_id") -> DataFrame:
    """One row per document, from the files: ``key``, start (ids of all documents before it), n_tokens,
    ids_crc32 (of its ids as little-endian unsigned 32-bit integers), and the shard and file that hold it.
    """
    index = spark.read.parquet(f"{folder}/index")
    # One row a file; their running total is the only step that sees them all.
    files = index.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("shard", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    rows = index.join(F.broadcast(files), "shard").select("key", "before", "start", "n_tokens", "shard", "file")
    schema = StructType([StructField(key, index.schema["key"].dataType), StructField("start", LongType()),
                         StructField("n_tokens", LongType()), StructField("ids_crc32", LongType()),
                         StructField("shard", LongType()), StructField("file", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("file").to_pylist()
            starts, sizes = batch.column("start").to_pylist(), batch.column("n_tokens").to_pylist()
            sums = [zlib.crc32(open_file(folder, f).tokens(s, n).astype("<u4").tobytes())
                    for f, s, n in zip(names, starts, sizes, strict=True)]
            begin = pa.array(np.array(starts, np.int64) + batch.column("before").to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column("key"), begin, batch.column("n_tokens"), pa.array(sums, pa.int64()),
                                              batch.column("shard"), batch.column("file")], names=schema.names)

    return rows.mapInArrow(read, schema)
