"""Toxicity by a subsequence string kernel.

Two strings are alike in the subsequences of three characters they share, gaps allowed and each gap at a
discount, so that an insult with characters put in or left out still resembles itself. Punctuation inside words and spaces
between single letters are dropped first ("i.d.i o t"). Landmark strings, found as openings of words that
labelled toxic texts use and others don't, span the Nyström approximation: a sentence is described by its
best resemblance to each landmark, whitened by the landmarks' own kernel. A linear support vector
machine learns from labelled sentences; a toxic text's label falls to its most toxic sentences. A text's score
follows from its most toxic sentence, from all of them, and from how densely they stand: some languages use the stems of insults in
harmless words too, where they turn up once in a while.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlens.llm.words import FOLD, mix, slices, span_hashes, split_words

#: Places of a subsequence's second and third character after its first, and the discount for each character skipped.
SPANS, DISCOUNT = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)), 0.5
LANDMARKS, OPENINGS = 64, range(4, 10)
#: Least log-likelihood ratio of a landmark, so that chance in a few texts makes none.
SURPRISE = 10.0
#: Weaker resemblances count as none.
FLOOR = 0.6
#: Power of the kernel, which tells chance resemblance from real.
SHARPNESS = 4
#: Bytes added to a text's length where density is measured, so that one harsh word doesn't mark a short text by itself.
PADDING = 1000
_SYMBOLS = 64

#: Each byte's symbol: letters, digits and the last byte of other characters; 0 is dropped.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[48:58] = np.arange(27, 37)
_SYMBOL[0x80:0xC0] = 37 + np.arange(64) % 27
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True
#: Marks around a word that are no part of it.
_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in ".,;:!?\"'()|#*$%&"]] = True


@dataclass
class _Spelled:
    """Words of a text column as symbols, without punctuation, and the sentence and row of each."""
    symbols: np.ndarray
    first: np.ndarray     # symbol of each word
    size: np.ndarray
    sentence: np.ndarray  # numbered over the whole column
    row: np.ndarray
    spans: tuple[np.ndarray, np.ndarray]
    data: np.ndarray


def _spell(texts: pa.Array) -> _Spelled:
    words = split_words(texts)
    starts, ends, row = words.starts, words.ends, words.row
    if len(starts):
        new_row = np.append(True, row[1:] != row[:-1])
        breaks = np.concatenate(([0], np.cumsum(words.data == 10)))
        new = new_row | np.append(True, _ENDS[words.data[ends[:-1] - 1]] | (breaks[starts[1:]] > breaks[ends[:-1]]))
        sentence = np.cumsum(new) - 1
        single = ends - starts == 1
        joins = np.append(False, single[1:] & single[:-1]) & ~new
        starts, row, sentence = starts[~joins], row[~joins], sentence[~joins]
        ends = ends[np.append(~joins[1:], True)]
    else:
        sentence = row
    kept = _SYMBOL[words.data] > 0
    before = np.concatenate(([0], np.cumsum(kept)))
    first, size = before[starts], before[ends] - before[starts]
    some = size > 0
    return _Spelled(_SYMBOL[words.data[kept]], first[some], size[some], sentence[some], row[some],
                    (starts[some], ends[some]), words.data)


def _codes(symbols: np.ndarray, first: np.ndarray, size: np.ndarray):
    """Every subsequence in reach by its first character's place, as (codes, weight); code 0 if it would leave the word."""
    left = np.repeat(first + size, size) - np.arange(len(symbols))  # characters of the word from each place on
    for a, b in SPANS:
        n = len(symbols) - b
        if n > 0:
            codes = (symbols[:n] * _SYMBOLS + symbols[a:n + a]) * _SYMBOLS + symbols[b:]
            yield codes * (left[:n] > b), DISCOUNT ** (b - 2)


def _features(string: bytes) -> dict[int, float]:
    s = _SYMBOL[np.frombuffer(string, np.uint8)]
    s = s[s > 0]
    out: dict[int, float] = defaultdict(float)
    for codes, weight in _codes(s, np.array([0]), np.array([len(s)])):
        for c in codes[codes > 0].tolist():
            out[c] += weight
    return out


@dataclass
class _Openings:
    """How often each opening of a word was counted, by class; a few numbers for each, however many words have it."""
    hashes: np.ndarray
    letters: np.ndarray  # the bytes, filled up with zeros
    size: np.ndarray
    counts: np.ndarray   # for labels 0 and 1

    @classmethod
    def none(cls) -> _Openings:
        return cls(np.empty(0, np.uint64), np.empty((0, max(OPENINGS)), np.uint8), np.empty(0, np.int64), np.empty((0, 2), np.int64))

    def add(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, label: int) -> None:
        """Count the openings of the words ``data[start:end]``."""
        for n in OPENINGS:
            at = starts[ends - starts >= n]
            if not len(at):
                continue
            hashes, sample, times = np.unique(span_hashes(data, at, at + n), return_index=True, return_counts=True)
            letters = np.zeros((len(hashes), max(OPENINGS)), np.uint8)
            letters[:, :n] = FOLD[data[at[sample][:, None] + np.arange(n)]]
            counts = np.zeros((len(hashes), 2), np.int64)
            counts[:, label] = times
            place = np.searchsorted(self.hashes, hashes)
            old = np.append(self.hashes, np.uint64(0))[place] == hashes
            old &= place < len(self.hashes)
            self.counts[place[old]] += counts[old]
            new, place = ~old, place[~old]
            self.hashes, self.size = np.insert(self.hashes, place, hashes[new]), np.insert(self.size, place, n)
            self.letters, self.counts = np.insert(self.letters, place, letters[new], 0), np.insert(self.counts, place, counts[new], 0)


def _find_landmarks(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> list[bytes]:
    """Openings of words that tell toxic texts from others best, none of which opens another.

    An opening counts once for each different word that follows it, so that copies of a text add nothing.
    """
    seen = [np.empty(0, np.uint64), np.empty(0, np.uint64)]
    held = _Openings.none()
    at = 0
    for part in slices(pa.record_batch([texts], names=["text"])):
        s = _spell(part.column("text"))
        if len(s.first):
            hashes = span_hashes(s.data, *s.spans)
            both = mix(hashes * np.uint64(3) + np.append(hashes[1:], np.uint64(0)))
            side = labels[s.row + at]
            for v in (0, 1):
                own = np.flatnonzero(side == v)
                values, sample = np.unique(both[own], return_index=True)
                new = ~np.isin(values, seen[v], assume_unique=True)
                seen[v] = np.concatenate((seen[v], values[new]))
                starts, ends = (x[own[sample[new]]] for x in s.spans)
                while (edge := (starts < ends) & _MARKS[s.data[np.minimum(starts, len(s.data) - 1)]]).any():
                    starts = starts + edge
                while (edge := (starts < ends) & _MARKS[s.data[ends - 1]]).any():
                    ends = ends - edge
                held.add(s.data, starts, ends, v)
        at += part.num_rows
    weight = np.array([float(weights[labels == v].max(initial=0)) for v in (0, 1)])
    total = 1e-9 + weight * [len(s) for s in seen]
    share = total[1] / total.sum()
    clean, toxic = (held.counts * weight).T
    some = toxic > share * (clean + toxic)
    clean, toxic = clean[some], toxic[some]
    # Likelihood ratio of the opening being in toxic texts as often as all words.
    surprise = toxic * np.log(toxic / (clean + toxic) / share)
    surprise += clean * np.log(np.where(clean > 0, clean / (clean + toxic), 1) / (1 - share))
    strong = np.flatnonzero(surprise >= SURPRISE)
    sizes, letters = held.size[some][strong].tolist(), held.letters[some][strong]
    ranked = [(x, n, o[:n].tobytes()) for x, n, o in zip(surprise[strong].tolist(), sizes, letters, strict=True)]
    chosen: list[bytes] = []
    for *_, o in sorted(ranked, reverse=True):
        if len(_features(o)) >= 2 and not any(c.startswith(o) or o.startswith(c) for c in chosen):
            chosen.append(o)
            if len(chosen) == LANDMARKS:
                break
    return chosen


@dataclass
class ToxicityModel:
    landmarks: list[bytes]
    table: np.ndarray     # by code: number of its row in ``by_landmark``
    most: np.ndarray      # by code: its largest share of a landmark
    by_landmark: np.ndarray
    whiten: np.ndarray
    weights: np.ndarray   # of the support vector machine, the bias last
    calibration: np.ndarray

    def sentences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Resemblances to each landmark of the sentences that have any, and their rows."""
        s = _spell(texts)
        if not len(s.first) or not self.landmarks:
            return np.empty((0, len(self.landmarks))), np.empty(0, np.int64)
        reach = np.zeros(len(s.symbols), np.float32)
        for codes, weight in _codes(s.symbols, s.first, s.size):
            reach[:len(codes)] += np.float32(weight) * self.most[codes]
        found = np.flatnonzero(np.add.reduceat(reach, s.first) >= FLOOR)
        first, size = s.first[found], s.size[found]
        inside = np.repeat(first - (np.cumsum(size) - size), size) + np.arange(size.sum())
        symbols, starts = s.symbols[inside], np.cumsum(size) - size
        alike = np.zeros((len(found), len(self.landmarks)))
        word = np.repeat(np.arange(len(found)), size)
        for codes, weight in _codes(symbols, starts, size):
            row = self.table[codes]
            some = np.flatnonzero(row)
            if len(some):
                new = np.flatnonzero(np.append(True, word[some][1:] != word[some][:-1]))
                alike[word[some][new]] += weight * np.add.reduceat(self.by_landmark[row[some]], new)
        alike[alike < FLOOR] = 0
        alike = np.minimum(alike, 1) ** SHARPNESS
        strong = alike.any(1)
        alike, found = alike[strong], found[strong]
        if not len(found):
            return alike, found
        new = np.flatnonzero(np.append(True, s.sentence[found][1:] != s.sentence[found][:-1]))
        return np.maximum.reduceat(alike, new), s.row[found][new]

    def margins(self, alike: np.ndarray) -> np.ndarray:
        return alike @ self.whiten @ self.weights[:-1] + self.weights[-1]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Of each text: its most toxic sentence's margin above none, all such margins together, and these for 1,000 bytes."""
        alike, rows = self.sentences(texts)
        above = np.maximum(self.margins(alike) - self.weights[-1], 0)
        out = np.zeros((len(texts), 3))
        np.maximum.at(out[:, 0], rows, above)
        np.add.at(out[:, 1], rows, above)
        out[:, 2] = 1000 * out[:, 1] / (PADDING + pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
        return np.log1p(out)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of a toxic label for each text; texts without words get the lowest."""
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ self.calibration[:-1] + self.calibration[-1], -30, 30)))


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w, keep = np.zeros(x.shape[1]), np.eye(x.shape[1])
    keep[-1, -1] = 1e-6
    for _ in range(30):
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        new = np.linalg.solve(keep + a.T @ x[inside], a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = 0.5 * (w + new)
    return w


def _calibrated(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Logistic regression with non-negative slopes."""
    x, b = np.hstack([x, np.ones((len(x), 1))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        h = (x * (weights * p * (1 - p))[:, None]).T @ x + 0.02 * np.eye(len(b))
        b = b - np.linalg.solve(h, x.T @ (weights * (p - y)) + 0.02 * b)
        b[:-1] = np.maximum(b[:-1], 0)
    return b


def fit_toxicity(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Train on labelled texts (1: toxic). Without toxic texts to learn from, every score is low."""
    landmarks = _find_landmarks(texts, labels, weights)
    features = [_features(o) for o in landmarks]
    norms = [sum(v * v for v in f.values()) for f in features]
    table, most = np.zeros(_SYMBOLS ** 3, np.int32), np.zeros(_SYMBOLS ** 3, np.float32)
    codes = sorted({c for f in features for c in f})
    by_landmark = np.zeros((len(codes) + 1, len(landmarks)))
    table[codes] = np.arange(1, len(codes) + 1)
    kernel = np.eye(len(landmarks))
    for k, f in enumerate(features):
        for c, v in f.items():
            by_landmark[table[c], k] = v / norms[k]
        for j in range(k):
            shared = sum(v * features[j].get(c, 0) for c, v in f.items())
            kernel[k, j] = kernel[j, k] = (shared / np.sqrt(norms[k] * norms[j])) ** SHARPNESS
    most[codes] = by_landmark[1:].max(1) if landmarks else 0
    values, vectors = np.linalg.eigh(kernel)
    whiten = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    model = ToxicityModel(landmarks, table, most, by_landmark, whiten, np.zeros(len(landmarks) + 1), np.array([0, 0, 0, -5.0]))
    if not landmarks:
        return model
    alike, rows, at = [], [], 0
    for part in slices(pa.record_batch([texts], names=["text"])):
        a, r = model.sentences(part.column("text"))
        alike.append(a)
        rows.append(r + at)
        at += part.num_rows
    alike, rows = np.vstack(alike), np.concatenate(rows)
    # Sentences that resemble no landmark are all alike: one stands for them.
    x = np.vstack([alike @ whiten, np.zeros((1, len(landmarks)))])
    toxic, cost = np.append(labels[rows] == 1, False), np.append(weights[rows], weights.sum())
    for _ in range(3):
        model.weights = _support_vectors(x, np.where(toxic, 1.0, -1.0), cost)
        margin = model.margins(alike)
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, rows, margin)
        toxic[:-1] = (labels[rows] == 1) & ((margin > 0) | (margin == best[rows]))
    evidence = np.vstack([model.evidence(p.column("text")) for p in slices(pa.record_batch([texts], names=["text"]))])
    model.calibration = _calibrated(evidence, labels, weights)
    return model
