"""The training-data operators against brute force on small rows, odd ones included.

All texts, pages and keys are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from prosaic.llm import (components, near_duplicates, page_text, quality_rules, repeated_strings, secret_scan,
                         sequence_packing, source_mixing, token_counts, vector_search)
from prosaic.llm.components import connected_components
from prosaic.llm.text_hashing import shingle_hashes, word_hashes

DOCS = "doc_id long, text string, source string, words_ int, n int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_shingles(text, size=5):
    data = np.frombuffer(text.encode(), np.uint8)
    return shingle_hashes(word_hashes(data, np.array([0, len(data)]))[0], size)


def prose(rng, n):
    return " ".join("".join(rng.choice("abdeghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = prose(rng, 120)
    shared = prose(rng, 60)
    edited = base.split(" ")
    edited[40] = "changed"
    return [base, base, " ".join(edited), base.upper(), prose(rng, 40) + " " + shared + " " + prose(rng, 30),
            prose(rng, 10) + " " + shared, None, "", "  \n\t ", "one", "one", "one two three", "é€😀 ñ", "a" * 450,
            prose(rng, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "x", "y"][i % 3], 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text, k):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_near_duplicates(docs, texts, empty):
    sets = [shingles(t, 5) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}
    assert root[:4] == [0, 0, 0, 0]
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def edited_copies(rng, n, edits, length=200):
    """Copies of a text without the text itself; edits come from a small stock, so that copies share some."""
    origin = prose(rng, length).split(" ")
    stock = [(rng.randrange(length), prose(rng, 2).replace(" ", "")) for _ in range(length)]
    for _ in range(n):
        words = list(origin)
        for at, word in rng.sample(stock, edits):
            words[at] = word
        yield " ".join(words)


def test_components_of_random_links():
    rng = np.random.default_rng(3)
    for nodes in (2, 50, 2000):
        a, b = rng.permutation(nodes * 3)[:nodes].astype(np.int64), rng.integers(-nodes, nodes, nodes)
        below = {int(x): int(x) for x in np.concatenate([a, b])}
        changed = True
        while changed:
            changed = False
            for x, y in zip(a.tolist(), b.tolist()):
                low = min(below[x], below[y])
                changed |= below[x] != low or below[y] != low
                below[x] = below[y] = low
        found, low = components.lowest_reachable(a, b)
        assert dict(zip(found.tolist(), low.tolist())) == below


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("links_in_task", [components.LINKS_IN_TASK, 0])
def test_components_of_chains_and_stars(spark, monkeypatch, links_in_task):
    monkeypatch.setattr(components, "LINKS_IN_TASK", links_in_task)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 160), 100)}


def test_repeated_strings(docs, texts, empty):
    data = [(t or "").encode() for t in texts]
    counts = Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    want = {}
    for key, b in enumerate(data):
        gone = bytearray(len(b))
        for i in range(len(b) - 199):
            if counts[b[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        spans = sum(x and not y for x, y in zip(gone, b"\0" + bytes(gone)))
        want[key] = (len(b), sum(gone), spans, hashlib.sha256(bytes(x for x, g in zip(b, gone) if not g)).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in repeated_strings.remove_repeated_strings(docs).collect()}
    assert got == want and want[13][1] == 450
    assert repeated_strings.remove_repeated_strings(empty).count() == 0


def test_text_statistics_and_rules(spark, docs, texts, empty):
    got = {r.doc_id: r for r in quality_rules.text_statistics(docs).collect()}
    for key, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (got[key].n_words, got[key].word_chars, got[key].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    rng = random.Random(2)
    rows = [(i, prose(rng, 40).replace(" ", "### " if i % 4 == 0 else " "), "x", 0, 0) for i in range(400)]
    many = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    verdicts = quality_rules.judge_quality(many, labels)
    assert verdicts.filter("doc_id >= 200").select("doc_id", "kept").collect()
    assert all(r.kept == (r.doc_id % 4 > 0) for r in verdicts.collect())
    unlabelled = quality_rules.judge_quality(docs, labels.limit(0))
    assert unlabelled.filter("kept = base_failed").count() == 0
    assert quality_rules.judge_quality(empty, labels).count() == 0


def test_repeated_lines_and_windows(spark):
    line = "one two three four five six"
    row = spark.createDataFrame([(1, f"{line}\n{line}\n\n \nend", None, 0, 0)], DOCS)
    got = quality_rules.text_statistics(row).first()
    assert (got.n_dup_lines, got.n_repeat_words) == (1, 12)


def test_secrets(spark, empty):
    random_key = "q7Zp2LxV9sKd4TfW8bNc3RmY6hJg"  # made up for this test
    text = f'é😀 password = "abc" token: ab12cd34 {"0123456789abcdef" * 2} AKIA{"Q7" * 9} key {random_key} end'
    rows = [(1, text, None, 0, 0), (2, None, None, 0, 0), (3, "some-very-long-hyphenated-words-in-here", None, 0, 0)]
    got = {r.doc_id: r.found for r in secret_scan.find_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    found = [(secret_scan.KINDS[s.kind], text[s.start:s.end]) for s in got[1]]
    assert found == [("assign", "token: ab12cd34"), ("hex", "0123456789abcdef" * 2), ("access", "AKIA" + "Q7" * 9), ("random", random_key)]
    assert got[2] == got[3] == []
    assert secret_scan.find_secrets(empty).count() == 0


def test_random_keys_are_found_whatever_words_a_table_holds(spark):
    """The keys are made up for this test."""
    keys = ["x7kq2vz9mw4tb8rj5hn3pd6c", "qzjxkvwpfybgmhqjzxwvkcub", "".join(random.Random(7).choices(string.ascii_letters, k=32))]
    words = ["enkeitlichenzuversch", "internationalisierungen", "ANTIDISESTABLISHMENTARIANISM", "/images/2014/03/garden-party-photo"]
    rows = [(i, x, None, 0, 0) for i, x in enumerate(keys + words * 50)]
    got = {r.doc_id for r in secret_scan.find_secrets(spark.createDataFrame(rows, DOCS)).filter(F.size("found") > 0).collect()}
    assert got == {0, 1, 2}


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site <a href=/>home</a></header>
<nav><ul><li><a href=/a>menu</a></ul></nav><div class="cookie-notice">We use cookies</div>{open}<h1>Big  news</h1><p>First <b>par</b>agraph,
R&amp;D and more.<br>Next<!-- no --><div class="ad">Buy</div><p>Last words of the text.{close}<div id=comments><p>I like it</div>
<form><input>send</form><footer>&copy; us</footer></body>"""


def test_page_text(spark):
    marked = PAGE.format(open="<article>", close="</article>")
    plain = PAGE.format(open="<div>", close="</div>")
    rows = [(1, "a", marked), (2, "b", plain), (3, "c", None), (4, None, ""), (5, "e", "<p>unclosed <b")]
    got = {r.page_id: r for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = "Big news First paragraph, R&D and more. Next Last words of the text."
    assert got[1].text == got[2].text == want and got[1].n_chars == len(want)
    assert got[3].text == got[4].text == ""


def test_quotes_in_tags():
    read = lambda html: page_text.main_text(html, page_text.WEIGHTS)
    page = "<article><p>One two</p><p data-x=it's>Three four five don't stop</p><p title='a > b' id=x\">six</p></article>"
    assert read(page) == "One two Three four five don't stop six"
    start = time.monotonic()
    for part in ("<a href=\"x>word ", "<a b='c ", "<p a=\"b' ", "<div></b>", "<i "):
        read(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 30


def test_mix(docs, texts, empty):
    got = source_mixing.mix_sources(docs, block_words=8).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert all(r.taken <= 2 * r["size"] for r in got)
    taken, target = Counter(), {}
    for r in got:
        taken[r.doc_id % 3] += r.taken
        target[r.doc_id % 3] = r.target
    assert all(abs(taken[s] - target[s]) <= 24 for s in target)
    assert sorted(got) == sorted(source_mixing.mix_sources(docs.repartition(5), block_words=8).collect())
    assert source_mixing.mix_sources(empty).count() == 0


def test_source_targets_are_capped_and_reshared():
    assert source_mixing.source_targets([10, 100, 100], [5, 2, 1], 315) == pytest.approx([20, 2 / 3 * 295, 1 / 3 * 295])
    assert source_mixing.source_targets([10, 0], [1, 1], 15) == [15.0, 0.0]


def test_vector_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(150)]
    rows += [(150, None), (200, [1.0, None]), (250, [float("nan")]), (300, []), (301, rows[7][1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows if i < 150 or i > 299}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        dot = lambda i: int(whole[q][:len(whole[i])] @ whole[i][:len(whole[q])])
        best = sorted((-dot(i), i) for i in whole if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    got = vector_search.top_matches(df.filter("vec_id % 50 = 0"), df)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vector_search.top_matches(df.limit(0), df).count() == 0


def test_token_counts(docs, texts):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = [("<unk>", -9.0)] + [(p, -1.0 - i / 7) for i, p in enumerate(["▁", "a", "b", "e", "▁a", "ab", "ba", "▁ab", "bab", "s", "st", "▁st"])]
    vocabulary += [(f"<0x{i:02X}>", -20.0) for i in range(256)]
    exact = Tokenizer(models.Unigram(vocabulary, 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace()
    counter, rng = token_counts.PieceCounter(vocabulary), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice(" aabbest▁é€\n") for _ in range(rng.randint(0, 20)))
        assert counter.text(text) == len(exact.encode(text).ids), text
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, vocabulary).collect()}
    assert got == {i: len(exact.encode(t or "").ids) for i, t in enumerate(texts)}


def test_packing(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact = Tokenizer.from_file(path)
    special = spark.createDataFrame([(90, "a <|endoftext|> b", None, 0, 0), (90, "a <|endoftext|> b", None, 0, 0)], DOCS)
    got = sequence_packing.pack_documents(docs.unionAll(special), path).collect()
    for key, text in [*enumerate(texts), (90, "a <|endoftext|> b")]:
        ids = np.array(exact.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in got if r.doc_id == key)
        own = own[::2] if key == 90 else own
        assert sum(p[2] for p in own) == len(ids) and all(p[2] == 1024 for p in own[1:])
        assert all(zlib.crc32(ids[a:a + n]) == c for _, a, n, c in own)
    at = Counter()
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 1024
    assert sequence_packing.pack_documents(empty, path).count() == 0


def test_packing_of_long_blanks():
    tokens = sequence_packing.TokenIds(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a" + " " * 2_000_000 + "b", "\n" * 1_500_000):
        assert tokens(text).tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids


def test_genetic_search_saves_bins():
    rng = random.Random(4)
    lengths = [rng.randint(200, 520) for _ in range(300)]
    start = sequence_packing.best_fit([], list(range(300)), lengths, 1024)
    found = sequence_packing.evolve(lengths, 1024, [], 1)
    assert len(found) <= len(start) and sorted(x for b in found for x in b[1:]) == list(range(300))
    assert all(b[0] == sum(lengths[x] for x in b[1:]) <= 1024 for b in found)


def test_genetic_search_goes_on_after_four_generations():
    rng = random.Random(36)
    lengths = [rng.randint(200, 520) for _ in range(300)]
    assert len(sequence_packing.evolve(lengths, 1024, [], 1)) <= 112
