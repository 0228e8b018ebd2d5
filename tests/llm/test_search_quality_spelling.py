"""Lexical search, compression quality and spelling variants against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from prosaic.llm import compression_quality, lexical_search, spelling_variants
from tests.llm.test_operators import prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, score int, rank int, word string, n int, quality int"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2, "w", 3, 4) for i, t in texts], DOCS).repartition(3)


def ranked(docs, items, k):
    """The ranking by its definition, one document at a time."""
    bags = [(i, TERM.findall((t or "").translate(LOWER))) for i, t in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    holding = Counter(w for _, b in bags for w in set(b))
    rows = []
    for item, text in items:
        scores = []
        for key, bag in bags:
            m = 25 + 75 * len(bag) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * bag.count(w) // (1000 * bag.count(w) + 8 * m))
                        for w in TERM.findall((text or "").translate(LOWER)))
            if score > 0 and key is not None:
                scores.append((-score, key))
        rows += [(item, r + 1, key, -s) for r, (s, key) in enumerate(sorted(scores)[:k])]
    return rows


@pytest.fixture(scope="module")
def library():
    rng = random.Random(3)
    words = [prose(rng, 1) for _ in range(60)] + ["É1", "naïve", "x\x1fy", "日本"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(120)]
    docs = list(enumerate(texts + texts[:3] * 9 + [None, "", " -- ", texts[0].upper(), "unrelated", "日本, 日本"]))
    return words, docs + [(None, texts[5]), (7, texts[7])]


def test_ranked_documents(spark, library, monkeypatch):
    words, docs = library
    rng = random.Random(4)
    items = [(i, " ".join(rng.choices(words, k=8)).title()) for i in range(12)] + [(20, None), (21, "?!"), (22, words[0]), (23, "日本 日本"), (None, words[1])]
    table = spark.createDataFrame([(i, t, "x") for i, t in items + items[:2]], "item_id long, text string, doc_id string")
    want = sorted(ranked(docs, items, 10), key=str)
    got = lexical_search.ranked_documents(frame(spark, docs), table)
    assert sorted(map(tuple, got.collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "SEARCH_BYTES", 300)
    monkeypatch.setattr(lexical_search, "SCORE_CELLS", 50)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 7)
    got = lexical_search.ranked_documents(frame(spark, docs), table)
    assert sorted(map(tuple, got.collect()), key=str) == want


def test_search_of_empty_tables(spark, library):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.ranked_documents(frame(spark, library[1]).limit(0), items).count() == 0
    assert lexical_search.ranked_documents(frame(spark, library[1]), items.limit(0)).count() == 0


def test_compression_tells_held_out_texts_apart(spark):
    rng = random.Random(6)
    words = [prose(rng, 1) for _ in range(300)]
    texts = []
    for i in range(900):
        body = rng.choices(words, k=rng.randint(30, 200))
        texts.append((i, " ".join(w.upper() + "!!" for w in body) if i % 5 == 0 else " ".join(body)))
    docs = texts + [(1000, None), (1001, ""), (1002, "z"), (None, texts[1][1]), (1, texts[1][1])]
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(600)] + [(5, None, 0), (7, 3, 0), (None, 1, 0)],
                                   "doc_id long, quality int, toxic int")
    rows = compression_quality.quality_scores(frame(spark, docs), labels).collect()
    assert len(rows) == len(docs) and all(0 <= r.score <= 1 for r in rows)
    unseen = [(r.score >= 0.7) == (r.doc_id % 5 > 0) for r in rows if r.doc_id is not None and 600 <= r.doc_id < 900]
    assert np.mean(unseen) > 0.98
    assert compression_quality.quality_scores(frame(spark, docs).limit(0), labels).count() == 0
    assert {r.score for r in compression_quality.quality_scores(frame(spark, docs), labels.limit(0)).collect()} == {0.5}


def test_probability_of_few_texts_that_are_well_apart():
    savings = np.array([-0.157, -0.078, -0.068, -0.045, -0.029] + [0.056, 0.067, 0.088, 0.097] * 23)
    base, slope = compression_quality.fit_probability(savings, (savings > 0).astype(int))
    p = 1 / (1 + np.exp(-(base + slope * compression_quality._bent(savings))))
    assert p[savings < 0].max() < 0.5 and p[savings > 0].min() > 0.9
    assert compression_quality.fit_probability(np.zeros(0), np.zeros(0, int)) == (0.0, 0.0)


def test_score_depends_on_the_whole_text():
    import pyarrow as pa

    good, bad = b"plain words in a row " * 50, b"LOUD!! WORDS!! " * 70
    clean = good.decode() * 30
    batch = pa.RecordBatch.from_pydict({"text": [clean, clean + bad.decode() * 30]})
    one, two = next(compression_quality._savings(iter([batch]), (bad, good))).column("saving").to_pylist()
    assert one > two


def edit_neighbours(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + x + word[i:] for x in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + x + word[i + 1:] for x in letters)


def spelled(texts, least, uses, times):
    """The variants by their definition, through all edits of every word."""
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "")) for w in [w.translate(LOWER)] if len(w) >= least)
    counts = {w: n for w, n in counts.items() if n >= uses}
    letters, forms, near = sorted(set("".join(counts))), {}, {}
    for word in counts:
        found = {w for w in edit_neighbours(word, letters) if w in counts and w != word}
        best = min(found, key=lambda w: (-counts[w], w), default=None)
        near[word] = len(found)
        forms[word] = best if best and counts[best] >= times * counts[word] else None
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return rows


@pytest.mark.parametrize("tile", [2048, 3])
def test_spelling_variants(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling_variants, "TILE_WORDS", tile)
    rng = random.Random(11)
    base = ["restaurant", "breakfast", "délicieux", "straßenbahn", "ÀÉÎèxyz", "aaaaaaa", "abcdefg×÷"] + ["".join(rng.choices("abcé", k=7)) for _ in range(40)]
    words = []
    for word in base:
        words += [word] * rng.choice([2, 40, 500])
        for _ in range(12):
            at = rng.randrange(len(word))
            words += [rng.choice([word[:at] + word[at + 1:], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1:]])] * rng.choice([1, 2, 3, 30])
    long = "long" * 700
    words += ["abacabb"] * 300 + ["abacabbé"] * 20 + ["abacabbéé"] * 2
    words += [long] * 30 + [long + "s"] * 2 + [long[1:]] * 3
    rng.shuffle(words)
    texts = [rng.choice([" ", ", ", "1", "日"]).join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", "one", "Restaurant RESTAURANT"]
    got = spelling_variants.spelling_variants(frame(spark, enumerate(texts)))
    want = spelled(texts, 7, 2, 10)
    assert set(map(tuple, got.collect())) == want and got.count() == len(want)
    assert any(form and root != form for _, form, root, *_ in want)


def test_spelling_of_no_words(spark):
    assert spelling_variants.spelling_variants(frame(spark, [(1, None), (2, "short words")])).count() == 0
    assert spelling_variants.spelling_variants(frame(spark, [(1, "x")]).limit(0)).count() == 0


def test_letter_products_keep_every_single_edit():
    rng = np.random.default_rng(1)
    words = rng.integers(97, 100, (300, 6), np.uint8)
    i, j = spelling_variants.close_pairs(words, words)
    edits = (words[:, None] != words[None]).sum(axis=2)
    assert {(a, b) for a, b in zip(*np.nonzero(edits <= 1))} <= set(zip(i, j))
