"""Token alignment between a byte-level and a SentencePiece tokenizer.

Both tokenizers spell out the same bytes, so the offsets where a token of either ends cut a text into
groups of tokens that cover the same bytes. Most groups hold one token of each. The search therefore
keeps the shift between the two token indexes and compares the arrays of token ends at this shift, over stretches that
double in length; where they part, it walks to the next common end and goes on with the shift found there.

Texts are cut before spaces where both tokenizers cut too, so each distinct word is encoded once for a task, and a
very long text passes in parts. A text without spaces is encoded whole.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, LongType, StringType, StructField, StructType

from marketlens.llm.shared import rows_per_batch, stored

#: Bytes of text that are aligned at once; longer texts are cut.
PART_BYTES = 1 << 19
#: Distinct words whose ids a task keeps; beyond it the memory starts afresh.
MEMORY_WORDS = 250_000
#: Rows that a worker gets at once.
BATCH_ROWS = 1000
#: New words that are encoded in one call.
CALL_WORDS = 2000
#: A space after a visible ASCII character or a Latin, Greek or Cyrillic letter.
_CUT = re.compile(rb"(?:(?<=[!-~])|(?<=[\xC3-\xDF][\x80-\xBF])) ")
_SPACE_MARK = "▁"


def common_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two ascending arrays of token ends that hold equal offsets; both arrays end at the same one."""
    a, b, size = first.tolist(), second.tolist(), len(first)
    starts, stops, shifts = [], [], []
    i = j = 0
    while i < size:
        x, y = a[i], b[j]
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        starts.append(i)
        shifts.append(j - i)
        i, j, step = i + 1, j + 1, 1
        while i < size and a[i:i + step] == b[j:j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1 and i < size:
            step //= 2
            if a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        stops.append(min(i, size))
    starts, lengths = np.array(starts, np.int64), np.array(stops, np.int64) - np.array(starts, np.int64)
    before = np.cumsum(lengths) - lengths
    places = np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
    return places, places + np.repeat(np.array(shifts, np.int64), lengths)


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 characters for themselves, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class _Ids:
    """Ids of words, by the number a word got when it was first seen."""

    def __init__(self):
        self.ids, self.ends, self.words, self.used = np.empty(1 << 16, np.int32), np.zeros(1 << 16, np.int64), 0, 0

    def add(self, ids: np.ndarray, ends: np.ndarray) -> None:
        """Ids of new words in a row, and where each word's end."""
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids, np.empty_like(self.ids)))
        while self.words + len(ends) >= len(self.ends):
            self.ends = np.concatenate((self.ends, np.empty_like(self.ends)))
        self.ids[self.used:self.used + len(ids)] = ids
        self.ends[self.words + 1:self.words + 1 + len(ends)] = ends + self.used
        self.used, self.words = self.used + len(ids), self.words + len(ends)

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and where each word's ids end."""
        at, size = self.ends[words], self.ends[words + 1] - self.ends[words]
        ends = np.cumsum(size)
        return self.ids[np.arange(int(size.sum())) + np.repeat(at - (ends - size), size)], ends


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and the words encoded so far."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.first.encode_special_tokens = True
        self.first.no_truncation()
        self.first.no_padding()
        values = _byte_values()
        vocabulary = self.first.get_vocab(with_added_tokens=True)
        added = {t.content for t in self.first.get_added_tokens_decoder().values()}
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.first_bytes[i] = token.encode() if token in added else bytes(values[c] for c in token)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(name[3:5], 16)]) if self.second.is_byte(i) else name.replace(_SPACE_MARK, " ").encode()
                             for i, name in enumerate(names)]
        self.first_size = np.array([len(b) for b in self.first_bytes], np.int64)
        self.second_size = np.array([len(b) for b in self.second_bytes], np.int64)
        with open(byte_level, encoding="utf-8") as f:
            settings = json.load(f)
        split = settings.get("pre_tokenizer") or {}
        #: Whether no token of either can reach over a space that follows a visible character.
        self.cuts = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not settings.get("normalizer")
                     and not any(_SPACE_MARK in name.lstrip(_SPACE_MARK) for name in names))
        #: Every id followed by the mark after it: the first tokenizer's before "," and "|", then the second's before "," and ";".
        self.marked = pa.array([f"{i}{mark}" for n, marks in ((len(self.first_bytes), ",|"), (len(names), ",;")) for mark in marks for i in range(n)], pa.binary())
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.first_ids, self.second_ids, self.same = _Ids(), _Ids(), bytearray()

    def numbers(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The words of texts that begin with a space (or are empty), as numbers in the memory, and where each text's words end."""
        if len(self.known) > MEMORY_WORDS:
            self.forget()
        joined = b"".join(texts)
        data, edges = np.frombuffer(joined, np.uint8), np.cumsum([0, *map(len, texts)])
        cut = np.zeros(len(data) + 1, bool)
        if self.cuts and len(data) > 2:
            letter = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
            cut[2:-1] = (data[2:] == 0x20) & (letter | (data[1:-1] > 0x20) & (data[1:-1] < 0x7F))
        cut[edges] = True
        at = np.flatnonzero(cut).astype(np.int32)
        words = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at), pa.py_buffer(joined)]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        # A word at the end of a text may end in white space, for instance, and would then grow together with the next one.
        alone = [w for w in new if not (self.cuts and (0x20 < w[-1] < 0x7F or _CUT.search(w[-2:] + b" ")))]
        if alone:
            new = list(set(new).difference(alone))
        for part in (*(new[k:k + CALL_WORDS] for k in range(0, len(new), CALL_WORDS)), *([w] for w in alone)):
            self._learn(part)
        numbers = np.fromiter((self.known[w] for w in distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        return numbers, np.searchsorted(at, edges[1:])

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words as one text, which the tokenizers cut between them; if that doesn't give back their bytes, one by one."""
        joined = b"".join(words)
        text = joined.decode()
        first = np.array(self.first.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)  # without places in the text, which take time
        second = np.array(self.second.encode(text[1:]) or [self.second.piece_to_id(_SPACE_MARK)], np.int32)  # it puts a space before the text
        same = joined == b"".join([self.first_bytes[i] for i in first.tolist()]) == b"".join([self.second_bytes[i] for i in second.tolist()])
        if not same and len(words) > 1:
            for word in words:
                self._learn([word])
            return
        ends = np.cumsum([len(w) for w in words])
        for memory, ids, size in ((self.first_ids, first, self.first_size), (self.second_ids, second, self.second_size)):
            memory.add(ids, np.searchsorted(np.cumsum(size[ids]), ends) + 1 if same else np.array([len(ids)]))
        for word in words:
            self.known[word] = len(self.known)
        self.same.extend(bytes([same]) * len(words))

    def spelled(self, numbers: np.ndarray) -> bool:
        """Whether the tokens of all these words give back their bytes."""
        return bool(np.frombuffer(self.same, bool)[numbers].all())


@lru_cache(maxsize=1)
def _pair(byte_level: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


def _parts(text: bytes, cuts: bool) -> list[bytes]:
    """A long text in parts of about PART_BYTES that begin with a space."""
    found, at = [], 0
    while cuts and len(text) - at > PART_BYTES and (m := _CUT.search(text, at + PART_BYTES)):
        found.append(text[at:m.start()])
        at = m.start()
    return [*found, text[at:]]


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(values.astype(np.int32)))


def _schema(key: DataType, counts: tuple[str, ...], lists: tuple[str, ...]) -> StructType:
    return StructType([StructField("key", key), StructField("row", LongType()), StructField("part", IntegerType()), StructField("parts", IntegerType()),
                       *(StructField(n, LongType()) for n in counts), *(StructField(n, ArrayType(IntegerType())) for n in lists)])


_GROUPS = ("a_ids", "b_ids", "a_sizes", "b_sizes")


def _aligned(pair: TokenizerPair, batch: pa.RecordBatch, rows: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
    """One row for each (place in the batch, part, parts, numbers of its words)."""
    words = np.concatenate([r[3] for r in rows])
    last = np.cumsum([len(r[3]) for r in rows])  # words up to the end of each row
    ids, ends, counts = [], [], []
    for memory, size in ((pair.first_ids, pair.first_size), (pair.second_ids, pair.second_size)):
        found, word_ends = memory.of(words)
        ids.append(found)
        ends.append(np.cumsum(size[found]))
        counts.append(np.concatenate(([0], word_ends))[last])
    places = common_ends(*ends)
    groups = np.searchsorted(places[0], counts[0])  # a row's last token ends a group
    columns = [_lists(i, c) for i, c in zip(ids, counts, strict=True)] + [_lists(np.diff(p, prepend=-1), groups) for p in places]
    at = pa.array([r[0] for r in rows], pa.int64())
    return pa.RecordBatch.from_arrays([batch.column(0).take(at), batch.column(1).take(at), pa.array([r[1] for r in rows], pa.int32()),
                                       pa.array([r[2] for r in rows], pa.int32()), *columns], names=["key", "row", "part", "parts", *_GROUPS])


def _alignments(pair: TokenizerPair, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of ``align_tokens`` for batches (key, row, text); the parts of a text follow one another."""
    none = np.empty(0, np.int64)

    def together(batch: pa.RecordBatch, places: list[int], texts: list[bytes]) -> pa.RecordBatch:
        numbers, ends = pair.numbers(texts)
        words = np.split(numbers, ends[:-1])
        return _aligned(pair, batch, [(place, 0, 1, own if pair.spelled(own) else none) for place, own in zip(places, words, strict=True)])

    for batch in batches:
        places, texts, held = [], [], 0
        for place, value in enumerate(batch.column(2)):
            whole = b" " + value.as_buffer().to_pybytes() if value.is_valid and len(value.as_buffer()) else b""
            if len(whole) > PART_BYTES and len(parts := _parts(whole, pair.cuts)) > 1:
                if all(pair.spelled(pair.numbers([p])[0]) for p in parts):
                    for k, part in enumerate(parts):
                        yield _aligned(pair, batch, [(place, k, len(parts), pair.numbers([part])[0])])
                else:
                    yield _aligned(pair, batch, [(place, 0, 1, none)])
                continue
            places.append(place)
            texts.append(whole)
            held += len(whole)
            if held > PART_BYTES:
                yield together(batch, places, texts)
                places, texts, held = [], [], 0
        if places:
            yield together(batch, places, texts)
    pair.forget()  # the worker lives on
    pa.default_memory_pool().release_unused()


def _numbered(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The tokens of every text by both tokenizers, cut into groups that cover the same bytes.

    ``byte_level`` is a file of the tokenizers library, ``pieces`` one of sentencepiece. Each text is encoded with one space before it,
    and strings of special tokens inside it are plain text. One row per part of a text: key, row (a number for each row of ``docs``),
    part and parts (texts of over 512 KB have several), a_ids and b_ids, and for each group its number of tokens,
    a_sizes and b_sizes. Null and empty texts, and texts whose bytes either tokenizer doesn't give back, have one part
    without tokens. Rows with equal or null keys each count; other columns are ignored.
    """
    docs = _numbered(docs, key, text)
    return docs.mapInArrow(lambda batches: _alignments(_pair(byte_level, pieces), batches), _schema(docs.schema["key"].dataType, (), _GROUPS))


def _numbers(batch: pa.RecordBatch, column: str) -> tuple[np.ndarray, np.ndarray]:
    """A list column's values, and each row's number of them."""
    return batch.column(column).flatten().to_numpy().astype(np.int64), batch.column(column).value_lengths().to_numpy().astype(np.int64)


def _spelled(pair: TokenizerPair, batch: pa.RecordBatch) -> tuple[memoryview, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2;``, and where each row's begin; Arrow copies the marked ids in order."""
    (a, a_rows), (b, b_rows), (a_size, _), (b_size, _) = (_numbers(batch, c) for c in _GROUPS)
    a_end, b_end = np.cumsum(a_size), np.cumsum(b_size)
    a_names, b_names = len(pair.first_bytes), len(pair.second_bytes)
    order = np.empty(len(a) + len(b), np.int64)
    to_a, to_b = np.arange(len(a)) + np.repeat(b_end - b_size, a_size), np.arange(len(b)) + np.repeat(a_end, b_size)
    a[a_end - 1] += a_names
    b[b_end - 1] += b_names
    order[to_a], order[to_b] = a, b + 2 * a_names
    text = pair.marked.take(pa.array(order))
    ends = np.frombuffer(text.buffers()[1], np.int32)[:len(order) + 1]
    return memoryview(text.buffers()[2] or b""), ends[np.concatenate(([0], np.cumsum(a_rows + b_rows)))]


def _digests(pair: TokenizerPair, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and ids of linked tokens of each part, with the digest of the whole text at its last part."""
    digest = hashlib.sha256()
    for batch in batches:
        text, begins = _spelled(pair, batch)
        found, parts = [], zip(batch.column("part").to_pylist(), batch.column("parts").to_pylist(), strict=True)
        for k, (part, of) in enumerate(parts):
            last = part == of - 1
            digest.update(text[begins[k]:max(begins[k], begins[k + 1] - last)])  # no mark after the last group
            found.append(digest.hexdigest() if last and begins[k] < begins[k + 1] else "")
            if last:
                digest = hashlib.sha256()
        (a, n_a), (b, n_b), (a_size, groups), (b_size, _) = (_numbers(batch, c) for c in _GROUPS)
        ends = np.cumsum(groups)
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], *(pa.array(n) for n in (n_a, n_b, groups)), _lists(a[np.cumsum(a_size) - 1], ends),
                                          _lists(b[np.cumsum(b_size) - 1], ends), pa.array(found, pa.string())],
                                         names=[*batch.schema.names[:4], "n_a", "n_b", "n_groups", "a", "b", "groups_sha256"])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows with about PART_BYTES links together."""
    ends, at = np.cumsum(batch.column("a").value_lengths().to_numpy(), dtype=np.int64), 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PART_BYTES, "right")))
        yield batch.slice(at, to - at)
        at = to


def _links(batch: pa.RecordBatch) -> np.ndarray:
    return _numbers(batch, "a")[0] << 32 | _numbers(batch, "b")[0]


def count_links(linked: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all rows of ``linked`` (a and b, lists of equal length): one row (link, n), link being a << 32 | b."""
    schema = StructType([StructField("link", LongType()), StructField("n", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole)):
            found, n = np.unique(_links(batch), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n.astype(np.int64))], names=schema.names)

    return linked.select("a", "b").mapInArrow(count, schema).groupBy("link").agg(F.sum("n").alias("n"))


def link_tokens(docs: DataFrame, byte_level: str, pieces: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How well the tokens of two tokenizers line up in every text: one row key, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    Tokens, groups and the treatment of odd texts are those of ``align_tokens``. The two tokens that end a group are linked. count_sum adds up how often each of a text's links
    occurs in all texts; n_best counts the links that are the most frequent ones of their second id, ties included. groups_sha256
    is the digest of the groups written as ``a1,a2|b1;a3|b2``, or '' for a text without tokens.

    Of two linked tokens one spells an ending of the other. So the table of distinct links, which every task gets, has no more rows than the vocabularies have token
    endings (about half a million for vocabularies of 50,000), however large the corpus.
    """
    docs, totals = _numbered(docs, key, text), ("n_a", "n_b", "n_groups")
    kind, digest = docs.schema["key"].dataType, StructField("groups_sha256", StringType())

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(byte_level, pieces)
        return _digests(pair, _alignments(pair, batches))

    with rows_per_batch(docs.sparkSession, BATCH_ROWS):
        linked = stored(docs.mapInArrow(link, _schema(kind, totals, ("a", "b")).add(digest)), "links")
        known = count_links(linked).toArrow().sort_by("link")
    links, n = (known.column(c).to_numpy() for c in ("link", "n"))
    second = links & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, n)
    shared = docs.sparkSession.sparkContext.broadcast((links, n, n == most[second]))
    sums = ("n_best", "count_sum")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, n, best = shared.value
        for batch in (part for whole in batches for part in _slices(whole)):
            at = np.searchsorted(links, _links(batch))
            ends = np.concatenate(([0], np.cumsum(batch.column("a").value_lengths().to_numpy())))
            found = [np.diff(np.concatenate(([0], np.cumsum(x[at], dtype=np.int64)))[ends]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], *map(pa.array, found), batch.column("groups_sha256")],
                                             names=[*batch.schema.names[:7], *sums, digest.name])

    with rows_per_batch(docs.sparkSession, BATCH_ROWS):
        rated = stored(linked.mapInArrow(rate, _schema(kind, totals + sums, ()).add(digest)), "rated")
    long = rated.where("parts > 1").groupBy("row").agg(F.first("key").alias("key"), *(F.sum(c).alias(c) for c in totals + sums), F.max(digest.name).alias(digest.name))
    return rated.where("parts = 1").unionByName(long, allowMissingColumns=True).select(
        "key", *totals, F.col("n_groups").alias("n_links"), *sums, digest.name)
