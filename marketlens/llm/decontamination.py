"""Finding test items of a benchmark inside training documents.

An item is found by containment: the share of its word n-grams that a document holds. Similarity of
a short item and a long document is tiny, so plain MinHash would miss it. Items are therefore
partitioned by size, and documents are read in windows that fit each partition: two neighbouring
blocks of the partition's largest size hold any passage of it. Items and windows that share a
minimum are candidates, and each is verified by the item's exact containment in the whole document.
Items of a few n-grams would often share no minimum with their window, so these n-grams are looked up directly.

The items are the fixed side. They are taken in blocks of bounded size, each small enough for every task; documents
are streamed past them and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from marketlens.llm.words import mix, shingles, slices, split_words

#: UTF-8 bytes of benchmark text in a block.
BLOCK_BYTES = 8 << 20
#: Minima of a signature. The least similar pair of an item and its window (0.19) shares none with a chance of 1 in 5,000.
MINIMA = 40
_SMALLEST = 3  # windows are made of blocks of 2**3 n-grams at least
_FILTER_BITS = 22
#: Items of so many n-grams at most are looked up by each of them.
FEW = 4


class ItemIndex:
    """The signatures and n-gram sets of some benchmark items."""

    def __init__(self, ids: list, texts: list[str | None], size: int, share: float):
        found, rows = shingles(split_words(pa.array(texts, pa.string())), size)
        sets: dict[bytes, tuple[object, np.ndarray]] = {}
        for item, values in zip(ids, np.split(found, np.searchsorted(rows, np.arange(1, len(ids)))), strict=True):
            values = np.unique(values)
            if len(values):  # equal items are one, under their smallest id
                old = sets.get(values.tobytes())
                if old is None or item is not None and (old[0] is None or item < old[0]):
                    sets[values.tobytes()] = (item, values)
        self.size, self.share = size, share
        self.ids = [i for i, _ in sets.values()]
        self.sets = [s for _, s in sets.values()]
        self.by = mix(np.arange(11, 11 + MINIMA, dtype=np.uint64)) | np.uint64(1)
        level = np.array([max(_SMALLEST, int(len(s) - 1).bit_length()) for s in self.sets], np.int64)
        few = np.array([len(s) <= FEW for s in self.sets], bool)
        values = np.concatenate([np.empty(0, np.uint64), *(self.sets[i] for i in np.flatnonzero(few))])
        order = np.argsort(values, kind="stable")
        self.direct = values[order], np.repeat(np.flatnonzero(few), [len(self.sets[i]) for i in np.flatnonzero(few)])[order]
        self.parts = {}
        for k in np.unique(level[~few]):
            items = np.flatnonzero((level == k) & ~few)
            values = np.array([(self.sets[i][:, None] * self.by).min(0) for i in items])
            order = np.argsort(values, axis=None, kind="stable")
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[(values >> np.uint64(64 - _FILTER_BITS)).ravel()] = True
            self.parts[int(k)] = values.ravel()[order], np.repeat(items, MINIMA)[order], present

    def _candidates(self, found: np.ndarray, rows: np.ndarray) -> set[tuple[int, int]]:
        """Rows and items whose windows and signatures share a minimum, or an n-gram if the item has few."""
        pairs: set[tuple[int, int]] = set()
        values, items = self.direct
        if len(values):
            low, high = np.searchsorted(values, found), np.searchsorted(values, found, "right")
            for k in np.flatnonzero(high > low).tolist():
                pairs.update((int(rows[k]), i) for i in items[low[k]:high[k]].tolist())
        if not self.parts or not len(found):
            return pairs
        top = max(self.parts)
        padded = np.pad(found, (0, -len(found) % (1 << _SMALLEST)), mode="edge").reshape(-1, 1 << _SMALLEST)
        for by in self.by:
            least, level = (padded * by).min(1), _SMALLEST
            while level <= top:
                if level in self.parts:
                    values, items, present = self.parts[level]
                    window = np.minimum(least, np.append(least[1:], least[-1]))
                    hits = np.flatnonzero(present[window >> np.uint64(64 - _FILTER_BITS)])
                    low, high = np.searchsorted(values, window[hits]), np.searchsorted(values, window[hits], "right")
                    for k, a, b in zip(hits[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(), strict=True):
                        first = rows[k << level]
                        last = rows[min((k + 2 << level), len(rows)) - 1]
                        pairs.update((r, i) for r in range(first, last + 1) for i in items[a:b].tolist())
                level += 1
                if len(least) % 2:
                    least = np.append(least, least[-1])
                least = np.minimum(least[::2], least[1::2])
        return pairs

    def find(self, texts: pa.Array) -> dict[int, list[tuple[int, float]]]:
        """Items inside each row that has any: their numbers and containment."""
        found, rows = shingles(split_words(texts), self.size)
        out: dict[int, list[tuple[int, float]]] = {}
        own, at = np.empty(0, np.uint64), -1
        for row, item in sorted(self._candidates(found, rows)):
            if row != at:
                own, at = np.unique(found[np.searchsorted(rows, row):np.searchsorted(rows, row, "right")]), row
            if len(own):
                wanted = self.sets[item]
                held = own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted
                if held.mean() >= self.share:
                    out.setdefault(row, []).append((item, float(held.mean())))
        return out


def item_indexes(benchmark: DataFrame, *, item: str = "item_id", text: str = "text", size: int = 5,
                 share: float = 0.8) -> Iterator[ItemIndex]:
    """Indexes over all items, in blocks of about BLOCK_BYTES."""
    items = benchmark.select(F.col(item).alias("item"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        yield ItemIndex([r.item for r in rows], [r.text for r in rows], size, share)


def find_test_items(docs: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text", size: int = 5, share: float = 0.8) -> DataFrame:
    """One row per document that holds test items: ``key``, item_ids and the largest containment.

    A document holds an item if at least ``share`` of the item's distinct runs of ``size`` words occur in it.
    An item of fewer words is found only in a document that consists of it. Items with the same n-grams are listed once, under the
    smallest id; null and empty texts hold nothing. Repeated rows give a row each, except that equal keys
    merge when the benchmark needs several blocks. Other columns are ignored.
    """
    schema = StructType([docs.select(key).schema[0], StructField("item_ids", ArrayType(benchmark.select(item).schema[0].dataType)),
                         StructField("containment", DoubleType())])
    parts = []
    for index in item_indexes(benchmark, item=item, text=item_text, size=size, share=share):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def find(batches, shared=shared):
            for batch in batches:
                for part in slices(batch, text):
                    found = shared.value.find(part.column(text))
                    if found:
                        items = pa.array([[shared.value.ids[i] for i, _ in v] for v in found.values()])
                        yield pa.RecordBatch.from_arrays(
                            [part.column(key).take(pa.array(list(found))), items,
                             pa.array([max(c for _, c in v) for v in found.values()])], names=schema.names)

        parts.append(docs.select(key, text).mapInArrow(find, schema))
    if not parts:
        return docs.sparkSession.createDataFrame([], schema)
    if len(parts) == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.groupBy(key).agg(F.flatten(F.collect_list("item_ids")).alias("item_ids"), F.max("containment").alias("containment"))


def without_test_items(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", **settings) -> DataFrame:
    """``docs`` without the documents that hold a test item; all columns stay as they are."""
    kept = docs
    for index in item_indexes(benchmark, **settings):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def keep(batches, shared=shared):
            for batch in batches:
                for part in slices(batch, text):
                    found = shared.value.find(part.column(text))
                    stay = np.ones(part.num_rows, bool)
                    stay[list(found)] = False
                    yield part.filter(pa.array(stay))

        kept = kept.mapInArrow(keep, docs.schema)
    return kept
