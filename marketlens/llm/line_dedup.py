"""Removing lines that repeat, exactly or nearly, anywhere in a corpus.

A line's shingles are all its runs of eight characters, hashed for many lines at once. The smallest hashes are its
MinHash signature, and each three neighbouring minima form a band: a pair of lines at the
threshold shares no band with a chance of about 1 in 50, and at a similarity of 0.92 of 1 in 1,000. Equal lines are
one class from the start, and lines of different classes that share a band are compared by the exact Jaccard
similarity of their shingle sets. Distributed union-find joins what is similar, and of each component only its first line stays.

Each line of a band is first compared with one pivot: the line whose bands have most lines, which is often the one that the others were copied
from. This joins large groups with work that grows with the band and not with its square. Further turns take pivots at random while many pairs
are open and a turn still finds links. Then all pairs of a band that lie in different components are compared, so that no similar pair is left apart.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.shared import stored
from marketlens.llm.words import mix, slices

#: Characters in a shingle.
RUN = 8
MINIMA, BAND = 12, 3
#: All lines that are still apart are compared once this takes so many comparisons a line and band, or fewer. Most of them
#: only look at sizes and parity maps, so a further turn over all lines costs more.
FEW_PAIRS = 64
#: Words of 64 bits in a line's parity map.
PARITY_WORDS = 8


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` needs it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def _folded(line: Column | str) -> Column:
    """The line as it is compared."""
    return F.lower(F.trim(line))


def _runs(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of RUN characters of at most 1 << 16 lines, in order, and how many each line has; a shorter line is one run.

    A hash has 48 bits; above them stands the line's number.
    """
    gap = "\n" * RUN  # no line holds a line break
    found = np.frombuffer((gap.join(lines.to_pylist()) + gap).encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = pc.utf8_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
    count = np.maximum(length - RUN + 1, 1)
    for step, factor in ((1, 1 << 21), (2, 0x9E3779B97F4A7C15), (4, 0xD1342543DE82EF95)):  # runs of 2, 4 and 8 characters
        after, found = found[step:], found[:-step] * np.uint64(factor)
        found += after
    whole = np.repeat(np.tile([True, False], len(lines)), np.stack([count, length + RUN - count], 1).ravel())
    found = found[whole[:len(found)]]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found >>= np.uint64(16)
    found |= np.repeat(_numbers(len(lines)), count)
    return found, count


def _numbers(n: int) -> np.ndarray:
    return np.arange(n, dtype=np.uint64) << np.uint64(48)


def _distinct(found: np.ndarray) -> np.ndarray:
    """The different values, in ascending order; sorts ``found``."""
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])[:len(found)]]


def _shingles(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of the lines as in ``_runs``, sorted, and how many each line has."""
    found = _distinct(_runs(lines)[0])
    return found, np.diff(np.searchsorted(found, _numbers(len(lines))), append=len(found))


def _bands(lines: pa.Array) -> pa.Array:
    """For each line a hash of each run of BAND neighbours among its MINIMA least shingles; a line with fewer than BAND has one band."""
    runs, count = _runs(lines)
    start, most = _numbers(len(lines)), np.uint64((1 << 48) - 1)
    # The least ones lie below a bar that few runs pass; a line that repeats itself so much that too few do is sorted whole.
    bar = np.minimum(4.0 * MINIMA / count, 1) * float(1 << 48)
    bar = np.minimum(bar, float(most)).astype(np.uint64)
    while True:
        found = _distinct(runs[runs <= np.repeat(start | bar, count)])
        first = np.searchsorted(found, start)
        size = np.diff(first, append=len(found))
        few = (size < MINIMA) & (bar < most)
        if not few.any():
            break
        bar[few] = most
    place, size = np.arange(MINIMA), size[:, None]
    least = found[np.minimum(first[:, None] + place, len(found) - 1)] & most
    least[place >= size] = 0
    bands = np.zeros((len(lines), MINIMA - BAND + 1), np.uint64)
    for k in range(BAND):
        bands = mix(bands + least[:, k:k + bands.shape[1]] + np.uint64(1))
    there = (place[:bands.shape[1]] + BAND <= size) | (place[:bands.shape[1]] == 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], there.sum(1).cumsum())), pa.int32()), pa.array(bands[there].view(np.int64)))


def _about(lines: pa.Array) -> pa.Array:
    """For each line the size of its shingle set and, for each of 64 * PARITY_WORDS classes of shingles, a bit that tells whether it has an odd number of them."""
    found, size = _shingles(lines)
    first = np.cumsum(size) - size
    bit, word = np.uint64(1) << (found & np.uint64(63)), found >> np.uint64(6) & np.uint64(PARITY_WORDS - 1)
    parity = np.stack([np.bitwise_xor.reduceat(np.where(word == k, bit, np.uint64(0)), first) for k in range(PARITY_WORDS)], 1)
    parity = pa.ListArray.from_arrays(pa.array(np.arange(len(lines) + 1) * PARITY_WORDS, pa.int32()), pa.array(parity.ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(size, pa.int32()), parity], ["size", "parity"])


def _few_lines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose lines are few and short enough to be hashed together, with arrays that stay in a processor's cache."""
    for part in slices(batch, "line", 1 << 14):
        yield from (part.slice(at, 1 << 16) for at in range(0, part.num_rows, 1 << 16))


def _with_lines(df: DataFrame, made: Callable[[pa.Array], pa.Array], name: str, kind: str, *, keep: bool = False) -> DataFrame:
    """``df`` with a column ``name`` that ``made`` gives for the column ``line``, which goes unless ``keep``."""
    columns = [c for c in df.columns if keep or c != "line"]

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = pa.concat_arrays([made(rows.column("line")) for rows in _few_lines(batch)])
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), found], [*columns, name])
    schema = df.select(*columns).withColumn(name, F.lit(None).cast(kind)).schema
    return df.mapInArrow(added, schema)


def _shared_bands(spread: DataFrame) -> DataFrame:
    """The bands that lines of several texts have.

    A text is told by 32 bits of its hash, beside which their complement stands. After a bitwise AND over the band's lines
    the halves still complement each other only if all texts are the same.
    """
    half = (1 << 32) - 1
    mark = F.col("p").bitwiseAND(half)
    both = F.shiftleft(mark, 32).bitwiseOR(F.bitwise_not(mark).bitwiseAND(half))
    found = spread.groupBy("band").agg(F.bit_and(both).alias("both"))
    return found.where(F.shiftrightunsigned("both", 32).bitwiseXOR(F.col("both").bitwiseAND(half)) != half).select("band")


def _similar_classes(docs: DataFrame, lines: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Classes in components of similar ones: (node, component), both as places of lines."""
    spread = lines.select(F.explode("bands").alias("band"), "p", "q")
    several = stored(_shared_bands(spread), "bands")
    spread = spread.join(several, "band").distinct().join(classes.select("p", "q", "node"), ["p", "q"])
    spread = stored(spread.select("band", "node"), "bands")

    # A line that shares its bands with most others is likely to be the one that they were copied from.
    sizes = spread.groupBy("band").agg(F.count("*").alias("n"))
    wanted = spread.join(sizes, "band").groupBy("node").agg(F.sum("n").alias("weight"))
    wanted = stored(wanted.groupBy("node.key").agg(F.collect_list(F.struct("node.pos", "weight")).alias("places")), "wanted")
    texts = docs.select("key", "text").join(wanted, "key").select(
        "key", F.explode(_bound(F.split("text", "\n"), lambda all_lines: F.transform(
            "places", lambda p: F.struct(p["pos"].alias("pos"), p["weight"].alias("weight"), F.get(all_lines, p["pos"]).alias("line"))))).alias("l"))
    texts = texts.select(F.struct("key", "l.pos").alias("node"), "l.weight", _folded("l.line").alias("line")).dropDuplicates(["node"])
    texts = stored(_with_lines(texts, _about, "about", "struct<size: int, parity: array<bigint>>", keep=True), "texts")
    bands = stored(spread.join(texts.select("node", "weight", "about"), "node"), "bands")

    def may_link(a: str, b: str) -> Column:
        """Whether sets of such sizes and parities can be similar enough at all: each bit that differs is a shingle of one set alone."""
        one, two = F.col(f"{a}.size"), F.col(f"{b}.size")
        apart = sum((F.bit_count(F.col(f"{a}.parity")[k].bitwiseXOR(F.col(f"{b}.parity")[k])) for k in range(PARITY_WORDS)), F.lit(0))
        return (100 * F.least(one, two) >= percent * F.greatest(one, two)) & ((100 + percent) * apart <= (100 - percent) * (one + two))

    known = None
    for turn in itertools.count():
        rest = stored(_open_bands(bands, known), "open-bands")
        # Each band's line of most weight, of equals the first, which is likelier to be the original; in later turns one at random.
        best = F.struct(-F.col("weight"), "node") if turn == 0 else F.xxhash64("node", "band", F.lit(turn))
        pivots = rest.groupBy("band").agg(F.min_by(F.struct("node", "about", "component"), best).alias("pivot"))
        pairs = rest.join(pivots, "band").where((F.col("component") != F.col("pivot.component")) & may_link("about", "pivot.about"))
        new = _verified(pairs.select("node", F.col("pivot.node").alias("other")), texts, percent)
        if known is not None and new.isEmpty():
            break
        known = _merged(known, new)
        if _few_pairs(_open_bands(bands, known)):
            break

    rest = stored(_open_bands(bands, known), "open-bands")
    one, two = (rest.select("band", F.struct("node", "about", "component").alias(end)) for end in "ab")
    pairs = one.join(two, "band").where((F.col("a.node") < F.col("b.node")) & (F.col("a.component") != F.col("b.component"))
                                        & may_link("a.about", "b.about"))
    new = _verified(pairs.select("a.node", F.col("b.node").alias("other")), texts, percent)
    return known if new.isEmpty() else _merged(known, new)


def _few_pairs(rest: DataFrame) -> bool:
    """Whether comparing all lines of a band that lie in different components takes few comparisons for each line."""
    n = F.col("n")
    bands = rest.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.sum(n).alias("n"), ((F.sum(n) * F.sum(n) - F.sum(n * n)) / 2).alias("pairs"))
    found = bands.agg(F.sum("n").alias("n"), F.sum("pairs").alias("pairs")).first()
    return (found.pairs or 0) <= FEW_PAIRS * (found.n or 0)


def _open_bands(bands: DataFrame, known: DataFrame | None) -> DataFrame:
    """The lines of those bands that still lie in several components: band, node, weight, about, component."""
    if known is None:
        return bands.withColumn("component", F.col("node"))
    lines = bands.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = lines.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return lines.join(several.select("band"), "band")


def _merged(known: DataFrame | None, new: DataFrame) -> DataFrame:
    """The components after the links ``new``. Components are joined, not lines: few are left to join."""
    if known is None:
        return stored(connected_components(new), "components")
    for end in "ab":
        new = new.join(known.select(F.col("node").alias(end), "component"), end, "left").withColumn(
            end, F.coalesce("component", end)).drop("component")
    joined = stored(connected_components(new.select("a", "b")), "joined")
    moved = known.join(joined.select(F.col("node").alias("component"), F.col("component").alias("into")), "component", "left")
    return stored(moved.select("node", F.coalesce("into", "component").alias("component")).union(
        joined.join(known, "node", "left_anti").select("node", "component")), "components")


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those ``pairs`` of nodes, as (a, b), whose lines have similar enough shingle sets."""
    pairs = pairs.toDF("a", "b")
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    one, two = (texts.select(F.col("node").alias(end), F.col("line").alias(name)) for end, name in (("a", "line"), ("b", "other")))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros(0, bool)]
            for rows in _few_lines(batch):
                (left, one_size), (right, two_size) = _shingles(rows.column("line")), _shingles(rows.column("other"))
                both = np.concatenate((left, right))
                both.sort(kind="stable")  # merges the two sorted halves
                shared = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(48)).astype(np.int64), minlength=rows.num_rows)
                # shared / (one + two - shared) >= percent / 100
                found.append((100 + percent) * shared >= percent * (one_size + two_size))
            yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(found)))
    return stored(pairs.join(one, "a").join(two, "b").select("a", "b", "line", "other").mapInArrow(similar, pairs.schema), "links")


def without_repeated_lines(docs: DataFrame, *, key: str = "doc_id", text: str = "text", percent: int = 80,
                           min_chars: int = 24) -> DataFrame:
    """``docs`` with each repeated line kept only where it comes first, and a column n_removed.

    Lines are compared without regard to case or surrounding blanks. First is the smallest key, then the place in the text. Lines of fewer than
    ``min_chars`` characters stay: headings, list marks and blank lines repeat by nature. Null texts stay null, and a text may become empty. Rows
    without a key are passed through unchanged; rows with equal keys lose the same lines and are taken for copies
    of one document. Other columns stay as they are; ``key`` must identify a document.
    """
    own = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    lines = own.select("key", F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(F.length(F.trim("line")) >= min_chars)
    lines = lines.withColumn("line", _folded("line"))
    lines = lines.select("key", "pos", F.xxhash64("line").alias("p"), F.xxhash64(F.lit(1), "line").alias("q"), "line")
    lines = stored(_with_lines(lines, _bands, "bands", "array<bigint>"), "lines")
    classes = stored(lines.groupBy("p", "q").agg(F.min(F.struct("key", "pos")).alias("node"), F.count("*").alias("n")), "classes")
    similar = _similar_classes(own, lines, classes, percent)
    kept = (classes.join(similar, "node", "left").select("p", "q", "n", "node", F.coalesce("component", "node").alias("kept"))
            .where("n > 1 or kept != node").select("p", "q", "kept"))
    removed = stored(lines.select("key", "pos", "p", "q").join(stored(kept, "kept"), ["p", "q"])
                     .where("struct(key, pos) != kept").groupBy("key").agg(F.collect_set("pos").alias("_removed")), "removed")
    held = F.array_except(F.sequence(F.lit(0), F.size(F.split(text, "\n")) - 1), F.col("_removed"))
    rest = _bound(F.split(text, "\n"), lambda all_lines: F.array_join(F.transform(held, lambda i: F.get(all_lines, i)), "\n"))
    joined = docs.join(removed.withColumnRenamed("key", "_key"), docs[key] == F.col("_key"), "left")
    return joined.select(*[F.when(F.col("_removed").isNull(), F.col(c)).otherwise(rest).alias(c) if c == text else docs[c]
                           for c in docs.columns],
                         F.coalesce(F.size("_removed"), F.lit(0)).alias("n_removed"))
