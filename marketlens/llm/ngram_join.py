"""Similarity join of documents on their word n-grams, with components of similar documents.

Documents with equal n-gram sets are one class from the start. Of the rest, MinHash bands put any pair
that could link into one candidate cluster (a pair at the threshold is missed with a chance below
one in 100,000), so each text moves to one place instead of one for each band. In
a cluster, the n-grams of each document are hashed into groups; the vector of group counts
is a point in an R-tree, and the summed minima of two points' coordinates bound the overlap of their sets.
Pairs that the bound leaves are verified on the sets themselves. Pairs that earlier links already connect
need no check, so a group of many copies costs about one check a copy.

A cluster too large for a task is cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from marketlens.llm.components import connected_components
from marketlens.llm.shared import stored
from marketlens.llm.words import mix, shingles, slices, split_words

#: n-grams of a cluster's documents that one block holds.
BLOCK_SHINGLES = 3_000_000
#: Coordinates of a point, and points (or boxes) under a box of the tree.
COORDINATES, FANOUT = 32, 32
MISS = 1e-5


@lru_cache
def band_shape(percent: int, most: int = 180) -> tuple[int, int]:
    """Bands and minima in each, the most selective with a chance below MISS to lose a pair at the threshold."""
    for rows in range(8, 0, -1):
        bands = int(np.ceil(np.log(MISS) / np.log1p(-(percent / 100) ** rows)))
        if bands * rows <= most:
            return bands, rows
    return most, 1


def _multipliers(n: int) -> np.ndarray:
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(7919)) | np.uint64(1)


def _sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Each row's distinct n-gram hashes, sorted."""
    found, rows = shingles(split_words(texts), size)
    return [np.unique(x) for x in np.split(found, np.searchsorted(rows, np.arange(1, len(texts))))]


def _minima(values: np.ndarray, by: np.ndarray) -> np.ndarray:
    parts = [(values[at:at + 4096, None] * by).min(0) for at in range(0, len(values), 4096)]
    return np.minimum.reduce(parts)


class CountTree:
    """R-tree over count vectors, packed in order of set size."""

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.counts, self.levels = counts, []
        top, least = counts, sizes
        while len(top) > FANOUT:
            at = np.arange(0, len(top), FANOUT)
            top, least = np.maximum.reduceat(top, at), np.minimum.reduceat(least, at)
            self.levels.append((top, least))
        self.sizes = sizes

    def search(self, counts: np.ndarray, size: int, low: int, high: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Members ``low`` to ``high - 1`` whose overlap with a set may suffice, and the bounds."""
        scale = FANOUT ** len(self.levels)
        at = np.arange(low // scale, -(-high // scale))
        for top, least in [*reversed(self.levels), (self.counts, self.sizes)]:
            at = at[(at >= low // scale) & (at <= (high - 1) // scale)]
            bound = np.minimum(top[at], counts).sum(1)
            keep = (100 + percent) * bound >= percent * (size + least[at])
            at, bound = at[keep], bound[keep]
            if scale > 1:
                scale //= FANOUT
                below = len(self.counts) if scale == 1 else len(self.levels[int(np.log(scale) / np.log(FANOUT) + 0.5) - 1][0])
                at = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = at[at < below]
        return at, bound


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component (its smallest member's place) of each set; sets link at a Jaccard similarity of ``percent``."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes, sets = sizes[order], [sets[k] for k in order]
    counts = np.array([np.bincount((s & np.uint64(COORDINATES - 1)).astype(np.int64), minlength=COORDINATES) for s in sets], np.int32)
    tree, label = CountTree(counts, sizes), np.arange(len(sets))
    lows = np.searchsorted(100 * sizes, percent * sizes)
    for k in range(1, len(sets)):
        if lows[k] >= k or not sizes[k]:
            continue
        found, bound = tree.search(counts[k], int(sizes[k]), int(lows[k]), k, percent)
        for other in found[np.argsort(-bound, kind="stable")].tolist():
            if label[other] == label[k]:
                continue
            own, theirs = sets[k], sets[other]
            place = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            shared = int((own[place] == theirs).sum())
            if 100 * shared >= percent * (len(own) + len(theirs) - shared):
                keep, drop = sorted((label[k], label[other]))
                label[label == drop] = keep
    smallest = np.full(len(sets), len(sets))
    np.minimum.at(smallest, label, order)
    out = np.empty(len(sets), np.int64)
    out[order] = smallest[label]
    return out


def similar_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 4,
                      percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: ``key``, n_shingles (its distinct word n-grams) and component_id, the
    smallest key reachable over links, its own included.

    Two documents link when the Jaccard similarity of their sets of ``size`` words reaches ``percent``. Letters
    A-Z count as lower case. A text of fewer words has one n-gram, all its words. Null, empty and blank texts have none and link with nothing.
    Rows with equal keys count as one document. A row without a key gets the component of its text's class, or null.
    Other columns are ignored; an empty table gives an empty result.
    """
    kind = docs.select(key).schema[0].dataType
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    bands, rows = band_shape(percent)
    by = _multipliers(bands * rows)
    salts = _multipliers(bands + 2)
    schema = StructType([StructField("key", kind), StructField("n_shingles", LongType()), StructField("p", LongType()),
                         StructField("q", LongType()), StructField("bands", ArrayType(LongType()))])

    def sketch(batches):
        for batch in batches:
            for part in slices(batch):
                sets = _sets(part.column("text"), size)
                marks = np.zeros((len(sets), 2), np.uint64)
                buckets = []
                for k, s in enumerate(sets):
                    if len(s):
                        marks[k] = mix(s * salts[-1]).sum(), mix(s ^ salts[-2]).sum()
                        least = _minima(s, by).reshape(bands, rows)
                        joined = salts[:bands].copy()
                        for r in range(rows):
                            joined = mix(joined ^ least[:, r])
                        buckets.append(joined.view(np.int64))
                    else:
                        buckets.append(np.empty(0, np.int64))
                ends = np.concatenate(([0], np.cumsum([len(b) for b in buckets]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(marks[:, 0].view(np.int64)),
                     pa.array(marks[:, 1].view(np.int64)), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(buckets)))],
                    names=schema.names)

    sketches = stored(docs.mapInArrow(sketch, schema), "sketches")
    classes = stored(sketches.where("n_shingles > 0").groupBy("p", "q").agg(F.min("key").alias("key")), "classes")
    spread = (sketches.select("key", "bands").join(classes.select("key").distinct(), "key", "left_semi")
              .select("key", F.explode("bands").alias("band")))
    shared = spread.groupBy("band").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least != most")
    clusters = connected_components(spread.join(shared, "band").select("key", "least"))

    sizes = clusters.join(sketches.groupBy(F.col("key").alias("node")).agg(F.max("n_shingles").alias("n")), "node")
    blocks = sizes.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))))
    members = docs.join(placed, docs.key == placed.node).select(
        "key", "text", "component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))
    out = StructType([StructField("a", kind), StructField("b", kind)])

    def link(table: pa.Table) -> pa.Table:
        table = table.select(["key", "text"]).combine_chunks()
        sets = [s for batch in table.to_batches() for part in slices(batch) for s in _sets(part.column("text"), size)]
        found = link_sets(sets, percent)
        linked = np.flatnonzero(found != np.arange(len(found)))
        keys = table.column("key")
        return pa.table([keys.take(pa.array(linked)), keys.take(pa.array(found[linked]))], names=out.names)

    links = members.groupBy("component", "one", "two").applyInArrow(link, out)
    linked = connected_components(links)
    named = classes.join(linked, classes.key == linked.node, "left").select(
        "p", "q", F.coalesce("component", "key").alias("component_id"))
    return sketches.drop("bands").join(named, ["p", "q"], "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))


def one_of_each_group(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 5,
                      percent: int = 80) -> DataFrame:
    """``docs`` without the documents that are similar to one with a smaller key.

    Of each component its smallest key stays, once; rows with no words and rows without a key all stay.
    """
    found = similar_documents(docs, key=key, text=text, size=size, percent=percent)
    dropped = found.where(F.col("component_id") != F.col(key)).select(key).distinct()
    return docs.join(dropped, key, "left_anti")
