"""Near-duplicate documents by SimHash: fingerprints of word shingles that differ in very few bits.

Fingerprints are cut into so few segments that of two similar ones at least one segment differs by no more than one bit.
Every segment is indexed once for each of its bits with that bit left out, so such segments share an entry, and an equality join finds
the pairs to verify. Entries shared by many different fingerprints would make too many pairs; their fingerprints
are indexed with every choice of differing bits left out instead, which needs no pairs at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.components import connected_components
from marketlens.llm.shared import stored

BITS = 64
#: Bytes of a text whose words are held at once.
PIECE_BYTES = 1 << 20
#: Different fingerprints under one entry that are compared in pairs; for more, leaving out all differing bits costs less.
CROWD = 64
_BLANK = re.compile(rb"[ \t-\r]")


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, piece by piece; A-Z count as lower case."""
    at = 0
    while at < len(text):
        found = _BLANK.search(text, at + PIECE_BYTES)
        end = found.start() if found else len(text)
        yield text[at:end].lower().split()
        at = end


def fingerprint(text: bytes, size: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is in over half of its shingles' XXH64 values, repeated shingles included."""
    from xxhash import xxh64_intdigest

    ones, total, carried = np.zeros(BITS, np.int64), 0, []
    join = b" ".join
    for words in _words(text):
        words = carried + words
        if len(words) < size:
            carried = words
            continue
        hashes = np.array([xxh64_intdigest(join(s), 42) for s in zip(*(words[k:] for k in range(size)), strict=False)], "<u8")
        for at in range(0, len(hashes), 1 << 16):
            ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(hashes)
        carried = words[len(words) - size + 1:]
    if not total:
        return xxh64_intdigest(join(carried), 42) if carried else 0
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 3) -> DataFrame:
    """One row (key, bits) for each row of ``docs``; ``bits`` is the fingerprint as a signed number, 0 for texts without words."""
    schema = StructType([StructField("key", docs.select(key).schema[0].dataType), StructField("bits", LongType())])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_buffer().to_pybytes(), size) if t.is_valid else 0 for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=schema.names)

    return docs.select(key, text).mapInArrow(mark, schema)


def _entries(marks: DataFrame, kept: list[int]) -> DataFrame:
    """One row (kept, rest, bits) for each distinct fingerprint and each mask of the bits to keep."""
    signed = ((m - (1 << BITS) if m >> (BITS - 1) else m) for m in kept)
    masks = F.expr(f"array({', '.join(f'{m}L' for m in signed)})")
    return marks.select("bits", F.explode(masks).alias("kept")).select("kept", F.col("kept").bitwiseAND(F.col("bits")).alias("rest"), "bits")


def close_fingerprints(marks: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) between distinct fingerprints, the column ``bits``, that connect all that differ in at most ``distance`` bits.

    Every link is a pair at that distance, and any such pair is linked, directly or over others.
    """
    segments = distance // 2 + 1
    edges = [BITS * k // segments for k in range(segments + 1)]
    variants = [((1 << high) - (1 << low)) & ~(1 << bit) for low, high in zip(edges, edges[1:], strict=False) for bit in range(low, high)]
    # Counted and joined again where one shuffle has put them.
    entries = _entries(marks, variants).repartition("kept", "rest")
    shared = entries.groupBy("kept", "rest").agg(F.count("*").alias("n"), F.min("bits").alias("a"), F.max("bits").alias("b")).where("a < b")
    members = stored(entries.join(shared.select("kept", "rest", "n").hint("merge"), ["kept", "rest"]), "members")
    few = members.where(F.col("n") <= CROWD)
    pairs = few.select("kept", "rest", F.col("bits").alias("a")).join(few.select("kept", "rest", F.col("bits").alias("b")), ["kept", "rest"]).where("a < b")

    # Once exactly the differing bits of a pair are left out, all under its entry differ within these bits only. The smallest and the
    # largest are linked. Any other differs from one of them in fewer bits, so entries that leave out fewer bits connect it.
    crowded = members.where(F.col("n") > CROWD).select("bits").distinct()
    choices = [(1 << BITS) - 1 - sum(1 << b for b in bits) for k in range(1, distance + 1) for bits in combinations(range(BITS), k)]
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    ends = _entries(crowded, choices).groupBy("kept", "rest").agg(F.min("bits").alias("a"), F.max("bits").alias("b")).where("a < b")
    return pairs.select("a", "b").union(ends.select("a", "b")).where(close).distinct()


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = 3, distance: int = 2) -> DataFrame:
    """One row per row of ``docs``: ``key``, fingerprint (16 hexadecimal digits) and component_id, the smallest key reachable over links.

    Documents link when the fingerprints of their shingles of ``size`` words differ in at most ``distance`` bits. A-Z count as lower case; a text
    of fewer words is one shingle. Null, empty and blank texts have the fingerprint zero and link like any other. A row without a key
    gets the component of its fingerprint, which is null if no row there has a key. Other columns are ignored, and an empty table gives an empty result.
    """
    marks = stored(fingerprints(docs, key=key, text=text, size=size), "fingerprints")
    classes = stored(marks.groupBy("bits").agg(F.min("key").alias("key")), "classes")
    linked = connected_components(close_fingerprints(classes, distance))
    classes = stored(classes.join(linked, classes.bits == linked.node, "left").select("bits", "key", F.coalesce("component", "bits").alias("component")), "classes")
    first = stored(classes.groupBy("component").agg(F.min("key").alias("component_id")), "components")
    named = stored(classes.join(first, "component").select("bits", "component_id"), "classes")
    return marks.join(named, "bits").select(F.col("key").alias(key), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
