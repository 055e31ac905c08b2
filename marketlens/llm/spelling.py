"""Groups of spelling variants: words one letter apart, each led to its most frequent neighbour.

A word is a path from the root of a trie of all words, and of a trie of all words reversed. Cut at any place, it is a pair of nodes: the one that its
beginning leads to and the one that its ending leads to. Two words differ by one letter exactly if a pair of one of them, with a letter
skipped between its nodes, is also a pair of the other, with one skipped or none. So neighbours are found by an equality join on two integers.
A node's number follows from its parent's number and the letter, so tasks number the nodes of all words alike without exchanging them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from marketlens.llm.shared import stored
from marketlens.llm.words import mix

#: A run of letters of the Latin alphabets.
LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
_OTHER = re.compile("[^A-Za-zÀ-ÿ]")
#: Characters whose words are listed at once, and different words that a task counts before it passes them on.
PIECE_CHARS, HELD_WORDS = 1 << 20, 500_000
#: Node pairs in one batch.
BATCH_PAIRS = 1 << 18


def count_words(docs: DataFrame, *, text: str = "text", shortest: int = 5, fewest: int = 3) -> DataFrame:
    """The distinct words (word, n) of all texts with at least ``shortest`` letters and ``fewest`` occurrences.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z count as lower case. Null texts have none.
    """
    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=schema.names)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for value in batch.column(0):
                whole, at = (value.as_py() or "").encode().lower().decode(), 0  # bytes.lower() changes A-Z only
                while at < len(whole):
                    end = _OTHER.search(whole, at + PIECE_CHARS)
                    end = end.start() if end else len(whole)
                    counts.update(LETTERS.findall(whole, at, end))
                    at = end
                    if len(counts) > HELD_WORDS:
                        yield rows(counts)
                        counts = Counter()
        if counts:
            yield rows(counts)

    found = docs.select(text).mapInArrow(count, schema).where(F.length("word") >= shortest)
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _nodes(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, step: int) -> np.ndarray:
    """Numbers of the nodes on each word's path, its root first: one more than letters, words in a row."""
    firsts = starts + np.arange(len(starts))
    out = np.empty(len(letters) + len(starts), np.uint64)
    order = np.argsort(-sizes, kind="stable")
    state = np.full(len(starts), 1, np.uint64)
    for depth in range(int(sizes.max(initial=0)) + 1):
        order = order[:np.searchsorted(-sizes[order], -depth, "right")]  # words that reach this depth
        if depth:
            at = starts[order] + (depth - 1 if step > 0 else sizes[order] - depth)
            state[order] = mix(state[order] * np.uint64(0x9E3779B97F4A7C15) + letters[at])
        out[firsts[order] + (depth if step > 0 else sizes[order] - depth)] = state[order]
    return out


def node_pairs(words: DataFrame) -> DataFrame:
    """All cuts of all words (id, word): rows (head, tail, skipped, id).

    ``head`` is the trie node of the letters before a place, ``tail`` the reversed trie's node of those after it, and ``skipped`` says
    whether one letter in between is left out.
    """
    schema = StructType([StructField("head", LongType()), StructField("tail", LongType()), StructField("skipped", BooleanType()), StructField("id", LongType())])

    def pairs(ids: np.ndarray, texts: list[str]) -> Iterator[pa.RecordBatch]:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        letters = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
        starts = np.cumsum(sizes) - sizes
        head, tail = _nodes(letters, starts, sizes, 1), _nodes(letters, starts, sizes, -1)
        ids = np.repeat(ids, sizes + 1)
        last = np.zeros(len(ids), bool)
        last[np.cumsum(sizes + 1) - 1] = True
        at = np.flatnonzero(~last)  # a letter follows
        for a, b, skipped, own in ((head, tail, False, ids), (head[at], tail[at + 1], True, ids[at])):
            for k in range(0, len(a), BATCH_PAIRS):
                part = slice(k, k + BATCH_PAIRS)
                yield pa.RecordBatch.from_arrays([pa.array(a[part].view(np.int64)), pa.array(b[part].view(np.int64)),
                                                  pa.array(np.full(len(a[part]), skipped)), pa.array(own[part])], names=schema.names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pairs(batch.column(0).to_numpy(), batch.column(1).to_pylist())

    return words.select("id", "word").mapInArrow(cut, schema)


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs (one, other) of ids of ``words`` (id, word) that differ by one inserted, deleted or replaced letter; each pair once.

    Words that share both nodes around a skipped letter differ only in this letter, so there are never more of them than letters in the alphabet.
    """
    cuts = stored(node_pairs(words), "cuts")
    skipped = cuts.where("skipped").select("head", "tail", F.col("id").alias("one"))
    whole = cuts.where("not skipped").select("head", "tail", F.col("id").alias("other"))
    replaced = skipped.join(skipped.withColumnRenamed("one", "other"), ["head", "tail"]).where("one < other")
    found = replaced.union(skipped.join(whole, ["head", "tail"])).select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")).distinct()
    texts = words.select(F.col("id").alias("one"), F.col("word").alias("a")), words.select(F.col("id").alias("other"), F.col("word").alias("b"))
    # Different nodes have different numbers but for a hash collision; the words themselves decide.
    return found.join(texts[0], "one").join(texts[1], "other").where(F.levenshtein("a", "b", 1) == 1).select("one", "other")


def _roots(forms: DataFrame) -> DataFrame:
    """The last word (id, root) that each word's forms (id, form) lead to; every turn doubles the steps taken."""
    state = forms.select("id", F.col("form").alias("root"))
    while True:
        after = state.select(F.col("id").alias("root"), F.col("root").alias("next"))
        state = stored(state.join(after, "root", "left").select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not state.where("moved").limit(1).count():
            return state.select("id", "root")
        state = state.select("id", "root")


def spelling_variants(docs: DataFrame, *, text: str = "text", shortest: int = 5, fewest: int = 3, ratio: int = 2) -> DataFrame:
    """One row per distinct word of all texts: word, form, root, n, n_near and form_n.

    Words and their occurrences n are those of ``count_words``. n_near counts the words that differ from a word by one letter inserted, deleted or replaced. Its form
    is the most frequent of them (of equally frequent ones the first in code-point order), if that occurs at least
    ``ratio`` times as often as the word, which should be 2 or more; otherwise form and form_n are null. The root is the word at the end of the
    forms, or the word itself. Null, empty and repeated texts are counted as they are, other columns are ignored, and an empty table gives an empty result.
    """
    words = stored(count_words(docs, text=text, shortest=shortest, fewest=fewest).withColumn("id", F.monotonically_increasing_id()), "words")
    near = stored(neighbours(words), "neighbours")
    both = near.union(near.select("other", "one")).toDF("id", "near")
    best = both.join(words.select(F.col("id").alias("near"), F.struct((-F.col("n")).alias("less"), F.col("word").alias("form"), F.col("id").alias("form_id")).alias("by")), "near")
    best = best.groupBy("id").agg(F.count("*").alias("n_near"), F.min("by").alias("by"))
    found = words.join(best, "id", "left").withColumn("leads", -F.col("by.less") >= ratio * F.col("n"))
    found = stored(found.select("id", "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *(
        F.when(F.col("leads"), value).alias(name) for name, value in (("form", F.col("by.form")), ("form_id", F.col("by.form_id")), ("form_n", -F.col("by.less"))))), "forms")
    roots = _roots(found.where("form is not null").select("id", F.col("form_id").alias("form")))
    names = words.select(F.col("id").alias("root"), F.col("word").alias("root_word"))
    return found.join(roots.join(names, "root"), "id", "left").select(
        "word", "form", F.coalesce("root_word", "word").alias("root"), "n", "n_near", "form_n")
