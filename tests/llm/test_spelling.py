"""Spelling variants against brute force, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from marketlens.llm import spelling


def _near(a, b):
    """Whether one inserted, deleted or replaced letter makes one word the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_variants_equal_brute_force(spark):
    rng = random.Random(4)
    bases = ["".join(rng.choices("abÀéß", k=rng.randint(4, 8))) for _ in range(30)]
    words = []
    for _ in range(4000):
        word = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "É", "bb"])
        words.append("".join(word))
    words += ["aaaaa", "aaaaaa", "aaaaaaa", "AAAAA", "z" * 3000, "z" * 3001, "z" * 3001] * 6
    words += ["chain"] * 40 + ["chaim"] * 18 + ["charm"] * 8 + ["chirm"] * 3  # each leads to the one before
    texts = [rng.choice([" ", "1", "\n", "_"]).join(words[k:k + 50]) for k in range(0, len(words), 50)] + [None, "", "12 34"]
    lowered = (re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in Counter(lowered).items() if len(w) >= 5 and k >= 3}
    near = {a: [b for b in n if abs(len(a) - len(b)) < 2 and _near(a, b)] for a in n}
    form = {a: min(bs, key=lambda b: (-n[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in form.items() if n[b] >= 2 * n[a]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    want = {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert sum(root(form[w]) != form[w] for w in form) > 0  # some forms have forms of their own
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    rows = spelling.spelling_variants(docs).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == want
    assert len(rows) == len(want)


def test_long_texts_are_counted_whole(spark):
    words = ["letter", "lettre", "liettre"] * 120_000
    docs = spark.createDataFrame([(" ".join(words),)], "text string")
    assert {tuple(r) for r in spelling.count_words(docs).collect()} == {(w, 120_000) for w in words[:3]}


def test_an_empty_table_has_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
