"""A text-quality classifier on pooled random-indexing word vectors.

Each word belongs to two terms: its form (case, punctuation, length, and whether the text used it before)
and a bucket of its spelling. A term has a fixed sparse random index vector; its word vector sums the index vectors of
the terms around it in the training texts. A document is the mean of its words' vectors, which a two-layer
network turns into a probability, calibrated by a temperature on texts that it wasn't trained on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from marketlens.llm.words import Words, slices, split_words

FORMS, SPELLINGS, WIDTH, WINDOW = 5 * 4 * 4 * 3, 2048, 128, 2
HIDDEN, EPOCHS, CALIBRATION_SHARE = 32, 60, 0.2

_UPPER = np.zeros(256, np.int32)
_UPPER[65:91] = 1
_LOWER = np.zeros(256, np.int32)
_LOWER[97:123] = 1
_LOWER[0x80:0xC0] = 1  # one for each character beyond ASCII
_SIGN = np.zeros(256, np.int32)
_SIGN[33:127] = 1
_SIGN[48:58] = _SIGN[65:91] = _SIGN[97:123] = 0


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Form and spelling term of each word."""
    if not len(words.starts):
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def count(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(kind[words.data])))
        return total[words.ends] - total[words.starts]

    upper, lower, sign = count(_UPPER), count(_LOWER), count(_SIGN)
    first_upper = _UPPER[words.data[words.starts]] == 1
    case = np.select([upper + lower == 0, upper == 0, first_upper & (upper == 1), lower == 0], [0, 1, 2, 3], 4)
    punctuation = np.select([sign == 0, upper + lower == 0, sign == 1], [0, 3, 1], 2)
    length = np.digitize(upper + lower, [3, 7, 13])
    hashes = words.hashes()
    order = np.lexsort((hashes, words.row))
    known = np.zeros(len(order), np.int64)
    same = (hashes[order][1:] == hashes[order][:-1]) & (words.row[order][1:] == words.row[order][:-1])
    known[order[1:][same]] = 1
    known[1:][(hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])] = 2
    return ((case * 4 + punctuation) * 4 + length) * 3 + known, (hashes % np.uint64(SPELLINGS)).astype(np.int64) + FORMS


def _vectors_of_terms(texts: pa.Array) -> np.ndarray:
    """Random indexing: every term's sum of the index vectors around it, at unit length."""
    rng = np.random.default_rng(5)
    n = FORMS + SPELLINGS
    index = rng.choice([-1.0, 0.0, 1.0], p=[0.05, 0.9, 0.05], size=(n, WIDTH))
    near = np.zeros((n, n), np.float32)
    for part in slices(pa.record_batch([texts], names=["text"])):
        words = split_words(part.column("text"))
        form, spelling = _terms(words)
        for step in range(1, WINDOW + 1):
            beside = words.row[step:] == words.row[:-step]
            for a, b in ((form, form), (spelling, form), (form, spelling)):
                for x, y in ((a[step:], b[:-step]), (a[:-step], b[step:])):
                    pairs, times = np.unique(x[beside] * n + y[beside], return_counts=True)
                    near.reshape(-1)[pairs] += times
    vectors = np.sqrt(near) @ index
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def pooled(self, texts: pa.Array) -> np.ndarray:
        words = split_words(texts)
        n, size = len(texts), FORMS + SPELLINGS
        form, spelling = _terms(words)
        total = np.diff(words.first)[:, None]
        forms = np.bincount(words.row * FORMS + form, minlength=n * FORMS).reshape(n, FORMS)
        spellings = np.bincount(words.row * SPELLINGS + spelling - FORMS, minlength=n * SPELLINGS).reshape(n, SPELLINGS)
        own = np.maximum(total, 1)
        parts = [forms / own @ self.vectors[:FORMS], spellings / own @ self.vectors[FORMS:size], np.log1p(total) / 10]
        return np.hstack(parts).astype(np.float32)

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.maximum((pooled - self.centre) / self.scale @ a + b, 0) @ c + d

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; texts without words get one too."""
        return 1 / (1 + np.exp(-np.clip(self.logits(self.pooled(texts)) / self.temperature, -30, 30)))


def fit_quality(texts: pa.Array, labels: np.ndarray, weights: np.ndarray) -> QualityModel:
    """Train on labelled texts; one class alone, or no text, gives its share as every score."""
    vectors = _vectors_of_terms(texts)
    model = QualityModel(vectors, np.float32(0), np.float32(1), [])
    width = 2 * WIDTH + 1
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, width ** -0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    model.layers = [x.astype(np.float32) for x in layers]
    if len(np.unique(labels)) < 2:
        share = labels.mean() if len(labels) else 0.5
        model.layers[2][:] = 0
        model.layers[3][:] = np.log((share + 0.01) / (1.01 - share))
        return model
    x = np.vstack([model.pooled(p.column("text")) for p in slices(pa.record_batch([texts], names=["text"]))])
    model.centre, model.scale = x.mean(0), x.std(0) + 1e-3
    order = rng.permutation(len(x))
    held, own = np.split(order, [int(len(x) * CALIBRATION_SHARE)])
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in model.layers]
    step = 0
    for _ in range(EPOCHS):
        rng.shuffle(own)
        for at in range(0, len(own), 64):
            k = own[at:at + 64]
            z = (x[k] - model.centre) / model.scale
            a, b, c, d = model.layers
            hidden = np.maximum(z @ a + b, 0)
            error = weights[k] * (1 / (1 + np.exp(-np.clip(hidden @ c + d, -30, 30))) - labels[k]) / len(k)
            back = np.outer(error, c) * (hidden > 0)
            step += 1
            for n, g in enumerate((z.T @ back + 1e-4 * a, back.sum(0), hidden.T @ error + 1e-4 * c, np.array([error.sum()]))):
                m, v = moments[n]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                model.layers[n] = (model.layers[n] - 0.002 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    if len(np.unique(labels[held])) == 2:
        z, y, w = model.logits(x[held]), labels[held], weights[held]
        losses = {t: float((w * np.logaddexp(0, np.where(y == 1, -z, z) / t)).sum()) for t in np.geomspace(0.5, 8, 33)}
        model.temperature = min(losses, key=losses.get)
    return model
