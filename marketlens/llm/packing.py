"""Packing documents into training sequences of a fixed capacity, with as little padding as possible.

Only the histogram of piece lengths decides how sequences are filled, and it has at most
``capacity`` entries however large the corpus is. The plan follows the linear grouping scheme:

1. Long pieces, sorted by length, fall into groups of equal cardinality, and each counts as long
   as its group's longest.
2. These few sizes are combined into configurations that fill a sequence as far as possible; a
   configuration is used as often as its groups last.
3. The actual pieces take the places of the rounded ones, which frees a little room.
4. Short pieces go, longest first, to the fullest sequence that still has room.

Spark then ranks the pieces of each length and looks up each one's place by its rank.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from marketlens.llm.encoding import encoder
from marketlens.llm.shared import stored
from marketlens.llm.words import slices

#: Groups of long pieces, and the shares of a sequence from which pieces may count as long; the best plan is taken.
GROUPS, LONG_SHARES = 256, (1 / 2, 1 / 3, 1 / 4, 1 / 8)
#: Pieces of one length that are ranked together at most, on average.
RANKED_TOGETHER = 200_000


@dataclass
class Plan:
    """Where pieces go: for each length, runs of ranks with their sequences and offsets."""
    n_sequences: int
    length: np.ndarray
    first_rank: np.ndarray  # of the run
    sequence: np.ndarray    # that takes the run's first piece
    together: np.ndarray    # pieces of this run in each sequence
    offset: np.ndarray      # of the run's first piece in each sequence

    def places(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset for pieces given by length and rank (from 0) within that length."""
        base = np.int64(1) << 44
        run = np.searchsorted(self.length * base + self.first_rank, length * base + rank, "right") - 1
        turn, slot = np.divmod(rank - self.first_rank[run], self.together[run])
        return self.sequence[run] + turn, self.offset[run] + slot * length


def _groups(counts: dict[int, int], long_from: int) -> list[tuple[int, list[list[int]]]]:
    """Long lengths in groups of about equal cardinality, longest first: size, [[length, count], ...]."""
    total = sum(c for n, c in counts.items() if n >= long_from)
    share, groups, room = max(1, -(-total // GROUPS)), [], 0
    for n in sorted((n for n in counts if n >= long_from), reverse=True):
        left = counts[n]
        while left:
            if not room:
                groups.append((n, []))
                room = share
            take = min(left, room) if left < 2 * share else left  # one length needs no more than one group
            groups[-1][1].append([n, take])
            left, room = left - take, max(0, room - take)
    merged: dict[int, list[list[int]]] = {}
    for size, members in groups:
        merged.setdefault(size, []).extend(members)
    return sorted(merged.items(), reverse=True)


def _best_filling(sizes: list[int], left: list[int], first: int, capacity: int) -> dict[int, int]:
    """The configuration that holds size number ``first`` and fills the capacity as far as possible, with few, long pieces."""
    room = capacity - sizes[first]
    reached, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for k in range(first, len(sizes)):
        for _ in range(min(left[k] - (k == first), room // sizes[k])):
            new = (reached | reached << sizes[k]) & mask
            if new == reached:
                break
            steps.append((k, reached))
            reached = new
        if reached >> room & 1:
            break
    used, at = defaultdict(int, {first: 1}), reached.bit_length() - 1
    for k, before in reversed(steps):
        if not before >> at & 1:
            used[k] += 1
            at -= sizes[k]
    return used


def plan_packing(counts: dict[int, int], capacity: int) -> Plan:
    """Plan sequences for ``counts`` pieces of each length from 1 to ``capacity``."""
    counts = {int(n): int(c) for n, c in counts.items() if c and n}
    plans = (_filled(counts, capacity, max(1, int(capacity * share))) for share in LONG_SHARES)
    return _runs(min(plans, key=lambda bins: sum(n for n, _ in bins)))


def _filled(counts: dict[int, int], capacity: int, long_from: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences as (how many, their lengths), with pieces from ``long_from`` tokens on as long ones."""
    groups = _groups(counts, long_from)
    sizes, members = [g[0] for g in groups], [g[1] for g in groups]
    left = [sum(c for _, c in m) for m in members]
    bins: list[tuple[int, tuple[int, ...]]] = []  # number of sequences, their lengths
    for first in range(len(sizes)):
        while left[first]:
            used = _best_filling(sizes, left, first, capacity)
            times = min(left[k] // n for k, n in used.items())
            columns = []
            for k, n in used.items():
                left[k] -= times * n
                for _ in range(n):  # the actual pieces, as runs of equal length
                    column, need = [], times
                    while need:
                        have = members[k][0]
                        take = min(need, have[1])
                        column.append([have[0], take])
                        need, have[1] = need - take, have[1] - take
                        if not have[1]:
                            members[k].pop(0)
                    columns.append(column)
            while times:
                take = min(c[0][1] for c in columns)
                bins.append((take, tuple(sorted((c[0][0] for c in columns), reverse=True))))
                times -= take
                for c in columns:
                    c[0][1] -= take
                    if not c[0][1]:
                        c.pop(0)
    return _add_short(bins, {n: c for n, c in counts.items() if n < long_from}, capacity)


def _add_short(bins: list[tuple[int, tuple[int, ...]]], short: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best fit: each short piece, longest first, goes where it leaves the least room."""
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for n, lengths in bins:
        by_room[capacity - sum(lengths)].append((n, lengths))
    for length in sorted(short, reverse=True):
        need = short[length]
        rooms = [r for r in by_room if r >= length]
        heapq.heapify(rooms)
        while need:
            while rooms and not by_room.get(rooms[0]):
                heapq.heappop(rooms)
            room = rooms[0] if rooms else capacity
            n, lengths = by_room[room].pop() if rooms else (-(-need // (capacity // length)), ())
            fit = room // length
            whole = min(n, need // fit)
            if whole:
                by_room[room - fit * length].append((whole, lengths + (length,) * fit))
            rest, need = n - whole, need - whole * fit
            if rest and need:  # fewer are left than fit
                by_room[room - need * length].append((1, lengths + (length,) * need))
                rest, need = rest - 1, 0
            if rest and (lengths or rooms):
                by_room[room].append((rest, lengths))
    return [b for room in by_room.values() for b in room]


def _runs(bins: list[tuple[int, tuple[int, ...]]]) -> Plan:
    rank, rows, sequence = defaultdict(int), [], 0
    for n, lengths in bins:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            k = lengths.count(length)
            rows.append((length, rank[length], sequence, k, offset))
            rank[length] += n * k
            offset += k * length
        sequence += n
    return Plan(sequence, *np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def cut_pieces(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", end_id: int = 0,
               capacity: int = 2048) -> DataFrame:
    """Encode whole texts, add the end id, and cut only what is longer than ``capacity``.

    One row per piece: ``key``, piece (from 0), start (the document's ids before it), length and
    ids_crc32. A null or empty text is the end id alone.
    """
    schema = StructType([docs.select(key).schema[0], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids_crc32", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, text):
                ids, offsets = library.encode(part.column(text))
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                sizes = np.diff(offsets) + 1
                begin = np.cumsum(sizes) - sizes
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                sums = [zlib.crc32(ids[a:a + n]) for a, n in zip((begin[row] + start).tolist(), length.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(key).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                     pa.array(sums, pa.int64())], names=schema.names)

    return docs.select(key, text).mapInArrow(cut, schema)


def pack(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Give each row of ``pieces`` (with a column length, from 1 to ``capacity``) a sequence_id and an offset.

    Offsets leave no gaps. All other columns stay. ``pieces`` is read twice: pass a stored table.
    Equal rows are packed each; an empty table stays empty.
    """
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_packing(counts, capacity)
    # A common length is ranked in several parts, which follow each other.
    parts = -(-max(counts.values(), default=1) // RANKED_TOGETHER)
    by_part = pieces.withColumn("_part", F.pmod(F.xxhash64(*pieces.columns), F.lit(parts)).cast("int"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (by_part.groupBy("length", "_part").agg(F.count("*").alias("_n"))
            .select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    in_part = Window.partitionBy("length", "_part").orderBy(F.xxhash64(*pieces.columns))
    ranked = by_part.withColumn("_rank", F.row_number().over(in_part) - 1)
    if parts > 1:
        ranked = ranked.join(sums, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    ranked = ranked.select(*pieces.columns, F.col("_rank").cast("long").alias("_rank"))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.places(batch.column("length").to_numpy().astype(np.int64), batch.column("_rank").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=schema.names)

    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, *, key: str = "doc_id", text: str = "text", end_id: int = 0,
                   capacity: int = 2048) -> DataFrame:
    """Cut, then pack whole documents: the columns of ``cut_pieces`` with sequence_id and offset."""
    pieces = cut_pieces(docs, tokenizer, key=key, text=text, end_id=end_id, capacity=capacity)
    return pack(stored(pieces, "pieces"), capacity=capacity)
