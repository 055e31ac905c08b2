"""Memory of fitting the toxicity classifier."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from marketlens.llm import toxicity


def test_landmarks_need_little_memory_for_many_word_pairs():
    # Made-up texts: 600,000 words from a small vocabulary, so that nearly every pair of neighbours is new; one opening marks toxic texts.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnoprstu", k=7)) for _ in range(4000)]
    toxic = np.arange(600) % 2
    texts = [" ".join(rng.choices(words, k=1000) + ["grumblefoot"] * t + rng.choices(words, k=1)) for t in toxic]
    tracemalloc.start()
    try:
        found = toxicity._find_landmarks(pa.array(texts), toxic, np.ones(600))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert any(b"grumblefoot".startswith(o) for o in found)
    assert peak < 120 << 20, peak
