"""SimHash groups against brute force, on texts and fingerprints made up for the test."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from marketlens.llm import simhash


def _bits(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    found = [xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in found) > len(found))


def _components(marks, distance):
    """The smallest place reachable from each mark over pairs at ``distance`` or less."""
    label = list(range(len(marks)))
    for a in range(len(marks)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= distance and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_groups_equal_brute_force(spark, monkeypatch):
    rng = random.Random(2)
    names = ["".join(rng.choices("abcdefgÀé", k=rng.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(names, k=rng.randint(1, 400))) for _ in range(60)]
    base = rng.choices(names, k=900)
    for _ in range(80):
        copy = list(base)
        copy[rng.randrange(900)] = rng.choice(names)
        texts.append(" ".join(copy))
    texts += [texts[3], texts[3].upper(), None, "", " \n ", "one", "one two", "One\ttwo", "\x00", " ".join(rng.choices(names, k=400_000))]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, bits string, n int").repartition(3)
    marks = [_bits(t) for t in texts]
    want = [(k, f"{m:016x}", c) for k, (m, c) in enumerate(zip(marks, _components(marks, 2), strict=True))]
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == want
    monkeypatch.setattr(simhash, "CROWD", 2)
    assert sorted(map(tuple, simhash.near_duplicates(docs).collect())) == want


@pytest.mark.parametrize("crowd", [2, 64])
@pytest.mark.parametrize("distance", [1, 2])
def test_close_fingerprints_connect_what_brute_force_connects(spark, monkeypatch, crowd, distance):
    rng = random.Random(crowd)
    centres = [rng.getrandbits(64) for _ in range(4)] + [0, (1 << 64) - 1]
    marks = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(60)})
    monkeypatch.setattr(simhash, "CROWD", crowd)
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    links = [tuple(r) for r in simhash.close_fingerprints(spark.createDataFrame([(m,) for m in signed], "bits long"), distance).collect()]
    at = {m: k for k, m in enumerate(signed)}
    label = list(range(len(marks)))
    for a, b in links:
        assert (marks[at[a]] ^ marks[at[b]]).bit_count() <= distance
        low, high = sorted((label[at[a]], label[at[b]]))
        label = [low if x == high else x for x in label]
    assert label == _components(marks, distance)


def test_rows_without_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "x y z")], "doc_id long, text string")
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
