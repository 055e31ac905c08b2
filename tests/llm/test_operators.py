"""The training-data operators against brute force, exact round trips and held-out labels, on small texts made up for the test."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import (decontamination, html_text, jobs, line_dedup, ngram_join, packing, quality_rules, sequence_files,
                            token_counts)
from marketlens.llm.encoding import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, p long"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _grams(text, n):
    w = _words(text)
    return {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()


@pytest.fixture(scope="module")
def texts():
    """Random texts, near and exact copies, a group of many near copies, odd and long ones."""
    rng = random.Random(3)
    names = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    found = [" ".join(rng.choices(names, k=rng.randint(1, 120))) for _ in range(60)]
    base = rng.choices(names, k=90)
    for _ in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(90)] = rng.choice(names)
        found.append(" ".join(copy))
    long = " ".join(rng.choices(names, k=30_000))
    return found + [found[5], found[5].upper(), "", None, " \n\t ", "one", "<|endoftext|> a b  c\r\n\r\nd", long, "a b c d " * 50]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "en", None, len(t or ""), "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_similar_documents_equal_brute_force(docs, texts):
    sets = [_grams(t, 4) for t in texts]
    parent = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if x == high else x for x in parent]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {k: (len(s), parent[k]) for k, s in enumerate(sets)}


def test_blocks_of_a_large_cluster_find_the_same_groups(docs, monkeypatch):
    whole = sorted(map(tuple, ngram_join.similar_documents(docs).collect()))
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", 2000)
    assert sorted(map(tuple, ngram_join.similar_documents(docs).collect())) == whole


def test_test_items_equal_brute_force(spark, docs, texts):
    items = [(k, " ".join(_words(texts[k])[5:45])) for k in range(0, 60, 4)] + [(100, None), (101, ""), (102, " ".join(_words(texts[-2])[999:1020]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {k for k, t in enumerate(texts) for _, i in items
            if (g := _grams(i, 5)) and len(g & _grams(t, 5)) >= 0.8 * len(g)}
    found = {r.doc_id for r in decontamination.find_test_items(docs, benchmark).collect()}
    assert found == want and len(texts) - 2 in found
    assert {r.doc_id for r in decontamination.without_test_items(docs, benchmark).collect()} == set(range(len(texts))) - want


def test_items_of_few_words_are_found_in_long_documents():
    rng = random.Random(6)
    items = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(5 + k % 4)) for k in range(300)]
    texts = [" ".join([*(f"v{rng.randrange(10**6)}" for _ in range(200)), item, *(f"v{rng.randrange(10**6)}" for _ in range(200))]) for item in items]
    found = decontamination.ItemIndex(list(range(300)), items, 5, 0.8).find(pa.array(texts))
    assert found == {k: [(k, 1.0)] for k in range(300)}


def test_token_files_round_trip(spark, docs, texts, scratch_dir):
    from tokenizers import Tokenizer

    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    sequence_files.write_sequences(docs, f"{scratch_dir}/ids", path, sequence_length=64)
    got = {r.doc_id: r for r in sequence_files.read_documents(spark, f"{scratch_dir}/ids").collect()}
    counted = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    start = 0
    for k, t in enumerate(texts):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert (got[k].start, got[k].n_tokens, got[k].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert counted[k] == len(ids) - 1
        start += len(ids)
    opened = sequence_files.SequenceFile(f"{scratch_dir}/ids", got[0].file)
    assert opened.sequence(0).tolist() == opened.tokens(0, 64).tolist() and opened.sequence(0, "mask").all()


def test_packing_leaves_no_gap(docs):
    rows = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=256).toPandas()
    used = rows.sort_values("offset").groupby("sequence_id")
    for _, s in used:
        assert (s.offset.to_numpy() == np.cumsum(s.length) - s.length).all() and s.length.sum() <= 256
    rooms: list[int] = []  # of plain best fit, longest first
    for n in sorted(rows.length, reverse=True):
        fits = [k for k, room in enumerate(rooms) if room >= n]
        if fits:
            rooms[min(fits, key=rooms.__getitem__)] -= n
        else:
            rooms.append(256 - n)
    assert used.ngroups <= len(rooms)


def test_main_text():
    page = ("<html><head><title>t</title><script>'</p>'</script></head><body><nav><a>menu</a></nav><div class=ad>buy</div>"
            "<article><h1>A &amp; B</h1><p>first \n <b>part</b><p>x</article><div class='comments'><p>me too</p></div><footer>f</footer></body>")
    assert html_text.main_text(page) == "A & B\nfirst part\nx"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


def test_main_text_keeps_titles_and_all_sections():
    long, short = "many words of the body " * 30, "fewer words of the end " * 5
    for page in (f"<body><article><h1>Title</h1><div><p>{long}</div><p>{short}</article>",
                 f"<body><article><h1>Title</h1><section><p>{long}</section><section><p>{short}</section></article>",
                 f"<body><div><h1>Title</h1><div><p>{long}</div><div><p>{short}</div></div>"):
        assert html_text.main_text(page).split("\n") == ["Title", long.strip(), short.strip()]
    links = "".join(f"<a>l{k}</a> " for k in range(9))
    assert html_text.main_text(f"<body><div>{links}</div><div>{links}</div><div>{links}</div><article><p>{long}</article>") == long.strip()


def test_left_out_elements_without_end_tag_end_where_html_ends_them():
    for page in ("<article><p class=notice>out<p>kept</p><p>too</p></article>", "<ul><li class=ad>out<ul><li>out</ul><li>kept</ul><p>too</p>",
                 "<div><p class=notice>out <b>out</b></div><p>kept<p>too", "<table><tr><td class=ad>out<td>kept</table><p>too</p>",
                 "<dl><dt class=ad>out<dd>kept</dl><p>too", "<ul><li class=ad><p>out</ul><p>kept</p><p>too"):
        assert html_text.main_text(page) == "kept\ntoo"


def test_repeated_lines(spark):
    rng = random.Random(4)
    line = " ".join("".join(rng.choices("abcdef", k=5)) for _ in range(40))
    near = line + " extra"
    rows = [(1, f"short\n{line}\nown words of the first document here"), (2, f"{near}\nshort\nown words of a second text, it seems"),
            (3, line), (4, None), (5, ""), (None, line), (6, "the very same line of text\nthe very same line of text")]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("short\nown words of a second text, it seems", 1), 3: ("", 1), 4: (None, 0), 5: ("", 0),
                   None: (line, 0), 6: ("the very same line of text", 1)}


def test_a_large_group_of_near_copies_keeps_one_line(spark):
    # Made-up lines: 60 that differ in their last word alone, and one of about the same length that shares nothing.
    line = " ".join(f"word{chr(97 + k % 26)}{k}" for k in range(30))
    rows = [(k, f"{line} end{k}") for k in range(60)] + [(60, " ".join(f"other{k}" for k in range(30)))]
    kept = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed = 0")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 60]


def test_copies_that_resemble_only_their_original_go(spark):
    # Made-up lines: copies of one line, each with other words replaced, so that two copies are less alike than the threshold.
    rng = random.Random(5)
    line = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(41)]
    texts = [" ".join(line)]
    for _ in range(200):
        copy = list(line)
        for k in rng.sample(range(1, 40), 2):
            copy[k] = "".join(rng.choices("qrstuvwxyz", k=5))
        texts.append(" ".join(copy))
    kept = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("n_removed = 0")
    assert [r.doc_id for r in kept.collect()] == [0]


def test_a_large_group_around_one_line_is_joined_at_once(spark, monkeypatch):
    # Made-up lines: copies of one line, each with other words replaced, so that two copies are less alike than the threshold.
    rng = random.Random(5)
    line = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(41)]
    texts = [" ".join(line)]
    for _ in range(200):
        copy = list(line)
        for k in rng.sample(range(1, 40), 2):
            copy[k] = "".join(rng.choices("qrstuvwxyz", k=5))
        texts.append(" ".join(copy))
    joined, join = [], line_dedup.connected_components
    monkeypatch.setattr(line_dedup, "connected_components", lambda links: joined.append(1) or join(links))
    kept = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("n_removed = 0")
    assert [r.doc_id for r in kept.collect()] == [0]
    assert len(joined) == 1


def test_bands_of_a_line_come_from_its_least_shingles_alone():
    # Made-up lines: one that repeats itself, short ones, an empty one and long ones, whose least shingles are looked for first.
    rng = random.Random(6)
    lines = ["ab" * 500, "", "abc", "abcdefgh", "日本語の文" * 3, *("".join(rng.choices("abcdefgh ", k=k)) for k in (15, 60, 900))]
    mask, together = (1 << 48) - 1, line_dedup._bands(pa.array(lines)).to_pylist()
    for line, bands in zip(lines, together, strict=True):
        assert line_dedup._bands(pa.array([line])).to_pylist() == [bands]
        runs = {line[k:k + 8] for k in range(max(len(line) - 7, 1))}
        found, size = line_dedup._shingles(pa.array([line]))
        assert len(runs) == size[0] == len(found)
        least = sorted(int(line_dedup._shingles(pa.array([run]))[0][0]) & mask for run in runs)[:line_dedup.MINIMA]
        assert [int(h) & mask for h in found[:line_dedup.MINIMA]] == least
        assert len(bands) == max(len(least) - line_dedup.BAND + 1, 1)


def test_lines_that_only_start_alike_stay(spark):
    # Made-up addresses, rows, numbers and unspaced sentences; the last line is a near copy of the one before.
    lines = ["https://example.org/garden/tomatoes-in-pots", "https://example.com/news/2021/bridge-reopened",
             "2021-03-04,north,blue,17,open,unpaid", "2021-03-09,harbour,green,4421,closed", "reference 1000004711081516234299871", "reference 1000009983120077465510384",
             "今天天气很好我们一起去公园散步然后在湖边喝茶聊天直到傍晚",
             "今天天气很好但是火车晚点了两个小时所以他错过了重要的会议",
             "https://example.net/archive/letters/1904/from-the-lighthouse-keeper-to-his-sister", "https://example.net/archive/letters/1904/from-the-lighthouse-keeper-to-his-sisters"]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).where("n_removed > 0")
    assert [r.doc_id for r in got.collect()] == [len(lines) - 1]


def test_rule_counts_and_bounds(docs, texts, spark):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    got = {r.doc_id: (r.n_words, r.n_repeat_words) for r in quality_rules.apply_rules(docs, labels).collect()}
    for k, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        seen = {r: runs.count(r) for r in set(runs)} if len(runs) < 1000 else None
        if seen is not None:
            assert got[k] == (len(w), len({j for i, r in enumerate(runs) if seen[r] > 1 for j in (i, i + 1, i + 2)}))
    # 0.99 ** 299 is the first such power below 0.05.
    assert [quality_rules.allowed_rejections(n, 0.01, 0.05) for n in (298, 299)] == [-1, 0]


@pytest.mark.parametrize(("job", "label", "fold", "cut"), [(jobs.quality_scores, "quality", 1, 0.98), (jobs.toxicity_scores, "toxic", 1, 0.85)])
def test_classifiers_rank_held_out_texts(spark, data_dir, job, label, fold, cut):
    folder = str(data_dir / "sf0.01")
    rows = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    good, bad = rows[rows[label] == 1].score.to_numpy(), rows[rows[label] == 0].score.to_numpy()
    assert ((good[:, None] > bad).mean() + 0.5 * (good[:, None] == bad).mean()) > cut


def test_toxicity_by_language_and_spelling(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    rows = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    found = rows[rows.toxic == 1].groupby("lang").predicted.mean()
    assert found.min() >= 0.5 and rows[rows.toxic == 0].predicted.mean() <= 0.01
    # Made-up insults, spelt to get past a word list, and a clean sentence with words that begin like them.
    model = jobs._toxicity_model(docs, labels)
    scores = model.scores(pa.array(["You w.o.r.t.h.l.e.s.s i d i o t, you are patheetic and disgustxing.", "The idiom lost its worth on a path to the stupa.", None, ""]))
    assert scores[0] >= 0.7 and scores[1:].max() < 0.1


def test_empty_tables(spark, empty, scratch_dir):
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    path = tokenizer_file("word_bpe_49k.json")
    sequence_files.write_sequences(empty, f"{scratch_dir}/none", path)
    for result in (ngram_join.similar_documents(empty), decontamination.find_test_items(empty, items), packing.pack_documents(empty, path),
                   line_dedup.without_repeated_lines(empty), quality_rules.apply_rules(empty, labels), token_counts.count_tokens(empty, path),
                   sequence_files.read_documents(spark, f"{scratch_dir}/none")):
        assert result.count() == 0
