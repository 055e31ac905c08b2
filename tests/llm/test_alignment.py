"""Token alignment against whole texts encoded by both libraries, on texts made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import alignment
from marketlens.llm.encoding import tokenizer_file

BYTES, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def test_common_ends_equal_set_intersection():
    rng = random.Random(1)
    for _ in range(300):
        size = rng.randint(1, 60)
        a, b = (np.array(sorted({size, *rng.sample(range(1, size + 1), rng.randint(1, size))})) for _ in range(2))
        left, right = alignment.common_ends(a, b)
        assert a[left].tolist() == b[right].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["the", "naïve", "Übergröße", "don't", "x=1;", "12345", "日本語", "🙂", "tokenization", "\n", "\t", "", "mañana,"]
    found = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    long = " ".join(rng.choices(words, k=300_000))  # over 1 MB, so it is cut
    return [*found, found[0], None, "", " ", "a ", "  b", "<|endoftext|> </s>", "a▁b", "one\x00two", long, long + " a▁b"]


def _expected(texts):
    """Rows and digests from whole encodings, without cuts or shifts."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(tokenizer_file(BYTES)), SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    first.encode_special_tokens = True
    pair = alignment.TokenizerPair(tokenizer_file(BYTES), tokenizer_file(PIECES))
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes, b_bytes = [pair.first_bytes[i] for i in a], [pair.second_bytes[i] for i in b]
        if text and not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        a_at, b_at = ({e: k for k, e in enumerate(x)} for x in (a_ends, b_ends))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(a_at.keys() & b_at.keys()):
            x, y = a_at[end], b_at[end]
            groups.append(",".join(map(str, a[i:x + 1])) + "|" + ",".join(map(str, b[j:y + 1])))
            links.append((a[x], b[y]))
            i, j = x + 1, y + 1
        counts.update(links)
        rows.append((len(a), len(b), links, ";".join(groups)))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(a, b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
             hashlib.sha256(text.encode()).hexdigest() if text else "") for a, b, links, text in rows]


def test_alignments_equal_whole_encodings(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, row string").repartition(3)
    files = tokenizer_file(BYTES), tokenizer_file(PIECES)
    parts = alignment.align_tokens(docs, *files).groupBy("key").agg(F.count("*"), F.sum(F.size("a_ids")), F.sum(F.size("b_sizes"))).collect()
    want = _expected(texts)
    assert {r[0]: tuple(r)[2:] for r in parts} == {k: (w[0], w[2]) for k, w in enumerate(want)}
    assert max(r[1] for r in parts) > 1
    assert [tuple(r)[1:] for r in sorted(alignment.link_tokens(docs, *files).collect())] == want


def test_an_empty_table_gives_no_alignments(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.link_tokens(docs, tokenizer_file(BYTES), tokenizer_file(PIECES)).count() == 0
