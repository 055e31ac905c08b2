"""Encoding whole text columns with a public tokenizer, one distinct piece at a time.

Texts are cut where the tokenizer itself always cuts, each distinct piece is encoded by the
library once per task, and the ids of a text are put together from its pieces. Natural text
repeats its words, so most of the library's work falls away, and a text of any length needs
only memory for its own ids. Where a tokenizer's settings don't prove such cuts safe, whole
texts are encoded instead.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa

from marketlens.llm.words import SPACE, raw_bytes, span_hashes

#: Distinct pieces kept between batches of a task; beyond it the memory starts afresh.
MEMORY_PIECES = 1_500_000
_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in ",.!?;:"]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
#: Split patterns that never join text across white space except for one leading space.
_SPACE_SPLITS = {
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+",
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
}


def _cuts_are_safe(settings: dict) -> bool:
    """Whether pieces from ``_pieces`` encode alone as they do inside a text."""
    pre = settings.get("pre_tokenizer") or {}
    steps = pre.get("pretokenizers", [pre])
    splits = any(s.get("type") == "ByteLevel" and s.get("use_regex", True) and not s.get("add_prefix_space")
                 or s.get("type") == "Split" and s.get("pattern", {}).get("Regex") in _SPACE_SPLITS for s in steps)
    special = "".join(t["content"] for t in settings.get("added_tokens", []))
    plain = not any(c.isspace() or c in ",.!?;:" for c in special)
    flexible = any(t.get("lstrip") or t.get("rstrip") or t.get("single_word") for t in settings.get("added_tokens", []))
    normal = settings.get("normalizer") or {}
    kinds = {s.get("type") for s in normal.get("normalizers", [normal] if normal else [])}
    return splits and plain and not flexible and kinds <= {"NFC", "Replace", "Lowercase"}


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of pieces: cuts before white space that follows a visible character, and
    between a letter and a punctuation mark.

    White space other than ASCII counts as part of its neighbours: no cut follows a character
    that could be such a space.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 1:
        left, right = data[:-1], data[1:]
        visible = (left > 0x20) & (left < 0x7F)
        two_byte = np.zeros(len(left), bool)
        two_byte[1:] = (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        cut[1:-1] = SPACE[right] & (visible | two_byte) | _LETTER[left] & _MARKS[right]
    cut[offsets] = True
    edges = np.flatnonzero(cut)
    return edges[:-1], edges[1:]


class Encoder:
    """Token ids of text columns by the tokenizer file at ``path``; no special tokens are added."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            self.by_piece = _cuts_are_safe({k: v for k, v in json.load(f).items() if k != "model"})
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, np.uint64)  # hashes of pieces, sorted
        self.at = np.empty(0, np.int64)      # where their ids start
        self.size = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        raw = data.tobytes()
        texts = [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
        ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate((self.ids, np.fromiter((i for x in ids for i in x), np.uint32, int(size.sum()))))
        place = np.searchsorted(self.known, hashes)  # both are sorted
        self.known = np.insert(self.known, place, hashes)
        self.at, self.size = np.insert(self.at, place, at), np.insert(self.size, place, size)

    def _find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The memory's entry for each piece, and each text's first piece (then their number)."""
        data, offsets = raw_bytes(texts)
        starts, ends = _pieces(data, offsets)
        hashes = span_hashes(data, starts, ends, exact_case=True)
        distinct, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MEMORY_PIECES:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            self._learn(data, starts[sample[new]], ends[sample[new]], distinct[new])
            at = np.searchsorted(self.known, distinct)
        return at[inverse], np.searchsorted(starts, offsets)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; null counts as empty."""
        if not self.by_piece:
            found = self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)
            return np.array([len(x.ids) for x in found], np.int64)
        entries, first = self._find(texts)
        total = np.concatenate(([0], np.cumsum(self.size[entries])))
        return np.diff(total[first])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and each text's offsets into them."""
        if not self.by_piece:
            found = [x.ids for x in self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            offsets = np.concatenate(([0], np.cumsum([len(x) for x in found], dtype=np.int64)))
            return np.array([i for x in found for i in x], np.uint32), offsets
        entries, first = self._find(texts)
        size = self.size[entries]
        total = np.concatenate(([0], np.cumsum(size)))
        gather = np.arange(total[-1]) + np.repeat(self.at[entries] - total[:-1], size)
        return self.ids[gather], total[first]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a file; its memory lasts over tasks."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizer folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)
