"""Similar components, token alignment and resampling against brute force, on made-up
texts with odd rows: nulls, empty texts, repeated rows, clashing names, empty tables."""

from __future__ import annotations

import hashlib
import itertools
import json
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from meridian.llm import alignment, hamming, resampling

SCHEMA = "doc_id long, text string, id string, pair string, place long, copies long"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = ["ra", "ti", "lo", "men", "su", "ke", "vor", "da", "nil", "po", "é", "ß2", "字"]


def passage(rng: random.Random, n: int) -> str:
    """Made-up prose of ``n`` words."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, i, 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    base, shared = passage(rng, 150).split(), passage(rng, 120)
    texts = [None, "", " \n\t ", "one", "One", "two  words", "a b c", "b a c", "a b c d", "b a c d", "née Ünal　x", "-" * 700, "\n\n\n" + "ab " * 30]
    # A chain of versions, each near the one before it but not near the first.
    for i in range(12):
        texts.append(" ".join(base))
        base[i * 12 : i * 12 + 3] = passage(rng, 3).split()
    # A common passage in otherwise different texts, some of them copied.
    texts += [passage(rng, 60) + "\n" + shared + " " + passage(rng, 60) for _ in range(12)] * 2
    texts += [passage(rng, n).upper() for n in (18, 20, 22, 3000)] + ["<|endoftext|> is plain text here, \U0001f600 too"]
    rng.shuffle(texts)
    return texts


def shingles(text):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORDS.findall(text or "")]
    k = min(4, len(words))
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if k else set()


def components_of(texts):
    sets = [shingles(t) for t in texts]
    low = list(range(len(sets)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    for _ in sets:
        for i, j in links:
            low[i] = low[j] = min(low[i], low[j])
    return {i: (len(s), low[i], low[i] == i) for i, s in enumerate(sets)}


def test_components_equal_brute_force(spark, texts):
    rows = hamming.similar_components(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == components_of(texts)


def test_links_that_no_hub_shows_are_found(spark, texts, monkeypatch):
    # No document is compared with a hub, so all links come from the second comparison.
    monkeypatch.setattr(hamming, "HUB_KEYS", hamming.VALUES + 1)
    monkeypatch.setattr(hamming, "BLOCK", 3)
    rows = hamming.similar_components(frame(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == components_of(texts)


@pytest.mark.parametrize("n", [0, 1, 3, 4, 5, 3000])
def test_shingle_sets_are_distinct_and_signatures_cover_all_of_them(n):
    text = passage(random.Random(n), n)
    grams = hamming.shingle_set(text + "\n" + text)
    assert len(grams) == len(shingles(text + "\n" + text)) and grams.tolist() == sorted(set(grams.tolist()))
    lowest = [min((g * s % (1 << 64) >> 32 for g in grams.tolist()), default=(1 << 32) - 1) for s in hamming._SEEDS.tolist()]
    assert hamming.signature(grams).tolist() == [v % (1 << 16) for v in lowest]


def test_signatures_within_the_distance_always_share_a_key():
    rng = np.random.default_rng(5)
    for _ in range(300):
        a = rng.integers(0, 1 << 16, (1, hamming.VALUES), np.uint16)
        b = a.copy()
        b[0, rng.choice(hamming.VALUES, hamming.DISTANCE, replace=False)] ^= 1
        shared = np.flatnonzero(hamming.keys(a) == hamming.keys(b))
        assert len(shared) and shared[0] == hamming.first_shared(a != b)[0]


@pytest.mark.parametrize("kind", [int, str])
def test_screening_many_places_at_once_keeps_the_close_pairs_of_each(monkeypatch, kind):
    monkeypatch.setattr(hamming, "PAIRS", 7)
    rng = np.random.default_rng(8)
    base, rows, expected = rng.integers(0, 1 << 16, hamming.VALUES, np.uint16), [], set()
    for place in range(-60, 60):
        group = []
        for i in range(rng.choice([1, 2, 3, 3, 3, 12])):
            sign = base.copy()
            sign[rng.choice(hamming.VALUES, rng.integers(0, 24), replace=False)] ^= rng.integers(1, 9, dtype=np.uint16)
            group.append((place, kind(i), kind(rng.integers(3)), place % 5, bool(rng.integers(2)), sign))
        for a, b in itertools.product(group, group):
            differs = a[5] != b[5]
            if a[4] and not b[4] and a[2] != b[2] and differs.sum() <= hamming.DISTANCE and hamming.first_shared(differs[None])[0] == place % 5:
                expected |= {a[:3], b[:3]}
        rows += [(*r[:5], r[5].tobytes()) for r in group]
    frame = pd.DataFrame(rows, columns=["place", "id", "root", "slot", "guest", "signature"])
    found = pd.concat(hamming._screen(iter([frame[:50], frame[50:], frame[:0]])))
    assert expected and sorted(found.itertuples(index=False, name=None)) == sorted(expected)


def test_rows_without_an_id_stay(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, None), (3, "a b c d e"), (3, "a b c d e")], "doc_id long, text string")
    rows = sorted(map(tuple, hamming.similar_components(docs).collect()), key=str)
    assert rows == [(3, 2, 3, True), (3, 2, 3, True), (None, 0, None, True), (None, 2, None, True)]
    drawn = resampling.resample(docs, docs).collect()
    assert len(drawn) == 4 and all(r.rank is None for r in drawn)


def groups_of(tool, text):
    """The groups of a text's tokens, by walking along both sides."""
    if not text or any(b"".join(side.tokens[i] for i in side.encode(text)) != (" " + text).encode() for side in (tool.a, tool.b)):
        return []
    a, b, groups = tool.a.encode(text), tool.b.encode(text), []
    i = j = at_a = at_b = 0
    group = ([], [])
    while i < len(a) or j < len(b):
        if at_a <= at_b and i < len(a):
            group[0].append(a[i]); at_a += len(tool.a.tokens[a[i]]); i += 1
        else:
            group[1].append(b[j]); at_b += len(tool.b.tokens[b[j]]); j += 1
        if at_a == at_b:
            groups.append(group)
            group = ([], [])
    return groups


def test_alignment_equals_brute_force(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    tool = alignment.aligner(alignment._model(folder, alignment.BYTE_BPE), alignment._model(folder, alignment.PIECE_BPE))
    groups = [groups_of(tool, t) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    counts = Counter(pair for held in links for pair in held)
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    rows = alignment.token_alignment(frame(spark, texts), folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        g, held = groups[r.doc_id], links[r.doc_id]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(held.values()))
        assert r.n_best == sum(n for p, n in held.items() if counts[p] == highest[p[0]])
        assert r.count_sum == sum(n * counts[p] for p, n in held.items())
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if g else "")


def test_texts_have_the_tokens_of_their_words():
    # Made-up texts of odd white space, marks that look like tokens, and combining characters.
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(4)
    tool = alignment.aligner(alignment._model(folder, alignment.BYTE_BPE), alignment._model(folder, alignment.PIECE_BPE))
    odd = [" ", "  ", "\n", "\t", "\r\n", "\u00a0", "\u180e", "\x1c", "\u3000", "a", "the", "don't", "12", "--", "字", "\u0301", "<s>", "<|endoftext|>"]
    for text in ["".join(rng.choices(odd, k=rng.randint(1, 15))) for _ in range(2000)]:
        words = tool.words(text)
        assert "".join(words) == " " + text
        for side in (tool.a, tool.b):
            assert [i for ids in side.encode_all(words) for i in ids] == side.encode(text)


def test_each_word_of_a_batch_is_tokenized_once(monkeypatch):
    folder, seen = os.environ["TOKENIZER_DIR"], []
    tool = alignment.aligner(alignment._model(folder, alignment.BYTE_BPE), alignment._model(folder, alignment.PIECE_BPE))
    encode_all = tool.b.encode_all
    monkeypatch.setattr(tool.b, "encode_all", lambda words: seen.extend(words) or encode_all(words))
    assert [row[2] for row in tool.align(["one two one two three", "two one", "three"])] == [5, 2, 1]
    assert sorted(seen) == [" one", " three", " two"]


def test_token_bytes_spell_the_vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    side = alignment.ByteBpe(alignment._model(folder, alignment.BYTE_BPE))
    with open(os.path.join(folder, alignment.BYTE_BPE)) as file:
        vocabulary = json.load(file)["model"]["vocab"]
    assert side.tokens[vocabulary["Ġthe"]] == b" the" and len({t for t in side.tokens if len(t) == 1}) == 256


def test_resampling_equals_brute_force(spark, texts):
    def runs(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
        return len(w), [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    target = [t for t in texts if t and len(t) > 900][:5] + [None, ""]
    held, wanted = [Counter(b for t in some for b in runs(t)[1]) for some in (texts, target)]
    s_all, t_all = sum(held.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((held[b] + 1) * (t_all + 10000)))) for b in range(10000)]
    expected, long_enough = {}, []
    for i, text in enumerate(texts):
        n, found = runs(text)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in found)
        expected[i] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
        if n >= 20:
            long_enough.append((-expected[i][2], i))
    drawn = {i: r + 1 for r, (_, i) in enumerate(sorted(long_enough)[: 40 * len(long_enough) // 100])}
    rows = resampling.resample(frame(spark, texts), frame(spark, target), percent=40).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in rows} == {i: (*v, drawn.get(i)) for i, v in expected.items()}


def test_gains_compare_shares_not_sizes():
    target = np.array([999, 1999, 2999])  # one more each: a sixth, a third and a half
    assert resampling.bucket_gains(target, target * 10 + 9).tolist() == [0, 0, 0]
    assert resampling.bucket_gains(target, np.array([19_999, 19_999, 19_999])).tolist() == [-694, 0, 405]


def test_radix_places_equal_a_sort(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK_BITS", 4)
    rng = random.Random(3)
    keys = [(rng.choice([0, 5, 1 << 40, rng.getrandbits(50)]), rng.choice([-(1 << 63), -1, 0, 7, (1 << 63) - 1])) for _ in range(300)]
    rows = resampling.radix_places(spark.createDataFrame(keys, "a long, b long").repartition(5), [F.col("a"), F.col("b")]).collect()
    assert sorted(r.place for r in rows) == list(range(300))
    ordered = [(r.a, r.b % (1 << 64)) for r in sorted(rows, key=lambda r: r.place)]
    assert ordered == sorted(ordered)


def test_empty_tables_give_no_rows(spark):
    empty = frame(spark, [])
    assert hamming.similar_components(empty).count() == 0
    assert alignment.token_alignment(empty).count() == 0
    assert resampling.resample(empty, empty).count() == 0
