"""The corpus operators against brute force, on small made-up texts with odd rows:
nulls, empty texts, repeated rows, columns whose names clash, and empty tables."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meridian.llm import contamination, extraction, language, lines, mixing, neardup, personal, preference, quality, repeats
from meridian.llm.grams import shingles

SCHEMA = "doc_id long, text string, lang string, source string, n_words long"
SYLLABLES = ["ra", "ti", "lo", "men", "su", "ke", "vor", "da", "nil", "po"]


def passage(rng: random.Random, n: int) -> str:
    """Made-up prose of ``n`` words."""
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    shared, base = passage(rng, 90), passage(rng, 200).split()
    texts = [None, "", " \n ", "one", "née Ünal", "la " * 400, "la " * 400]
    texts += [passage(rng, 60) + "\n" + shared + "\n" + passage(rng, 40) for _ in range(6)]
    texts += ["\n".join(passage(rng, 12) for _ in range(12)) for _ in range(8)]
    texts += [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(0, 200, 20)] + [" ".join(base)] * 3
    rows = [(i, t, None if i % 5 == 0 else "xx", [None, "a", "b", "é"][i % 4], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts_of(docs) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.mark.parametrize("limit", [20_000, 3])
def test_repeated_bytes_equal_brute_force(docs, limit):
    assert_repeats_equal_brute_force(docs, limit)


@pytest.mark.parametrize("limit", [20_000, 3])
def test_repeats_within_one_text_of_a_common_passage(spark, limit):
    rng = random.Random(8)
    text = passage(rng, 4000)
    # A stretch whose only anchor lies in the part that other texts share.
    at = next(a for a in range(len(text)) if repeats.anchors(text[a : a + 527].encode())[0].tolist() == [127])
    stretch = text[at : at + 527]
    texts = [passage(rng, 60) + stretch[120:410] + passage(rng, 60) for _ in range(8)] + [stretch + passage(rng, 60) + stretch]
    assert_repeats_equal_brute_force(spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA), limit)


def assert_repeats_equal_brute_force(docs, limit):
    data, n = {i: t.encode() for i, t in texts_of(docs).items()}, repeats.LENGTH
    times = Counter(d[k : k + n] for d in data.values() for k in range(len(d) - n + 1))
    for row in repeats.drop_repeats(docs, limit=limit).collect():
        d, gone = data[row.doc_id], set()
        for k in range(len(d) - n + 1):
            if times[d[k : k + n]] > 1:
                gone.update(range(k, k + n))
        left = bytes(b for k, b in enumerate(d) if k not in gone)
        runs = sum(1 for k in gone if k - 1 not in gone)
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(d), len(gone), runs)
        assert row.kept_sha256 == hashlib.sha256(left).hexdigest()


def test_near_duplicates_equal_brute_force(docs):
    def grams(text):
        w = re.findall(r"\w+", text.lower())
        k = min(5, len(w))
        return {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if k else set()

    sets = {i: grams(t) for i, t in texts_of(docs).items()}
    near = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}

    def group(i):
        seen, todo = {i}, [i]
        while todo:
            todo += (new := near[todo.pop()] - seen)
            seen |= new
        return min(seen)

    found = {r.doc_id: (r.class_id, r.n_links) for r in neardup.near_duplicates(docs).collect()}
    assert found == {i: (group(i), len(near[i])) for i in sets}


def test_drifting_versions_are_one_class(spark):
    """In each chain only neighbours are similar, and its ends have the smallest ids."""
    rng, rows = random.Random(6), []
    for chain in range(40):
        words = passage(rng, 375).split()
        for step, place in enumerate((0, 2, 3, 1)):
            # Each version drops 25 words in front and adds 25 behind.
            rows.append((10 * chain + place, " ".join(words[25 * step : 25 * step + 300]), None, None, 0))
    found = neardup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (i // 10 * 10, 1 + (i % 10 > 1)) for i, *_ in rows}


def test_least_matches_grow_with_the_values_compared():
    least = [neardup.least_matches(n, 0.8) for n in (16, 32, 64, 96)]
    assert least == sorted(least) and 0 < least[0] < 16 * 0.8 and least[-1] < 96 * 0.8


def test_mix_meets_targets_and_reruns_agree(spark):
    rng = random.Random(1)
    rows = [(i, passage(rng, rng.randint(0, 60)), None, rng.choice([None, "a", "b", "c", "d"]), 0) for i in range(600)]
    table = spark.createDataFrame(rows + [(600, None, None, "a", 0)], SCHEMA)
    mix = mixing.mix_sources(table).toPandas()
    assert len(mix) == 601 and (mix.taken <= 2 * mix["size"]).all()
    per_source = mix.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((per_source.taken - per_source.target).abs() <= 1).all()
    assert abs(per_source.target.sum() - 1.5 * mix["size"].sum()) < 1
    again = mixing.mix_sources(table.repartition(5)).toPandas()
    order = lambda m: sorted(zip(m.doc_id, m.taken))
    assert order(mix) == order(again)


def test_later_copies_of_a_passage_go_whole(spark):
    rng = random.Random(2)
    shared = {n: "\n".join(passage(rng, 8) for _ in range(n)) for n in (2, 3, 30)}
    own = [["\n".join(passage(rng, 8) for _ in range(i + 1)) for _ in range(4)] for i in range(4)]
    rows = [(i, "\n".join([o[0], shared[2], o[1], shared[3], o[2], shared[30], o[3]]), None, None, 0) for i, o in enumerate(own)]
    out = {r.doc_id: r.text for r in lines.drop_repeated_chunks(spark.createDataFrame(rows + [(9, None, None, None, 0)], SCHEMA)).collect()}
    assert out == {0: rows[0][1], 9: None} | {i: "\n".join(own[i]) for i in (1, 2, 3)}


@pytest.mark.parametrize("least", [1, 4])
def test_repeated_lines_equal_brute_force(spark, least):
    rng = random.Random(7)
    rows = [(i, "\n".join(rng.choice(["", " ", *"abcdefghijkl"]) for _ in range(rng.randint(0, 12))), None, None, 0) for i in range(60)]
    seen, want = set(), {}
    for i, text, *_ in rows:
        all_, gone = text.split("\n"), set()
        worded = [k for k, line in enumerate(all_) if line.strip()]
        for at, end in zip(worded, worded[1:]):
            pair = tuple(all_[at : end + 1])
            gone |= set(range(at, end + 1)) if pair in seen else set()
            seen.add(pair)
        for start in [k for k in sorted(gone) if k - 1 not in gone]:
            run = list(itertools.takewhile(gone.__contains__, itertools.count(start)))
            if len(" ".join(all_[k] for k in run).split()) < least:
                gone -= set(run)
        want[i] = "\n".join(line for k, line in enumerate(all_) if k not in gone)
    table = spark.createDataFrame(rows + rows[:3], SCHEMA)
    assert sorted((r.doc_id, r.text) for r in lines.drop_repeated_chunks(table, least=least).collect()) == sorted([*want.items(), *[(i, want[i]) for i in range(3)]])


def test_short_repeated_lines_stay(spark):
    first, second = "int a() {\n  if (x) {\n    return 1;\n  }\n}", "int b() {\n  while (y) {\n    y = 2;\n  }\n}"
    shared = "\n\n".join(passage(random.Random(i), 4) for i in range(5))
    texts = [first, second, "x\nx\nx", f"one\n{shared}\ntwo", f"three\n{shared}\nfour\n  }}\n}}"]
    rows = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    left = texts_of(lines.drop_repeated_chunks(rows))
    assert [left[i] for i in range(5)] == texts[:4] + ["three\nfour\n  }\n}"]


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(3)
    items = [(i, passage(rng, 12 + 5 * i)) for i in range(8)] + [(8, "too short"), (9, None)]
    rows = []
    for i in range(40):
        words = passage(rng, 300).split()
        item = items[i % 8][1].upper().split()
        for _ in range(i // 8):  # each change breaks up to five shingles
            item[rng.randrange(len(item))] = "other"
        rows.append((i, " ".join(words[:100] + item + words[100:]), None, None, 0))
    found = contamination.find_contained(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    grams = lambda t: {tuple(w[i : i + 5]) for w in [(t or "").lower().split()] for i in range(len(w) - 4)}
    want = {(d, i) for d, t, *_ in rows for i, s in items if (g := grams(s)) and len(g & grams(t)) >= 0.8 * len(g)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and want


def test_short_items_are_found_whole(spark):
    items = spark.createDataFrame([(1, "Two plus two"), (2, "Yes!"), (3, "?"), (4, None), (5, "one two three four five")], "item_id long, text string")
    texts = ["so two, plus TWO is", "two plus one two", "yes", "one two three four five", None, ""]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    assert {(r.doc_id, r.item_id) for r in contamination.find_contained(docs, items).collect()} == {(0, 1), (2, 2), (3, 5)}
    left = contamination.drop_contaminated(docs, items)
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 4, 5]


def test_quality_signals_equal_brute_force(docs):
    for row in docs.select("text", quality.text_signals(F.col("text")).alias("s")).collect():
        text = row.text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        times = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        covered = {j for i in range(len(w) - 7) if times[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.s.n_words, row.s.word_chars, row.s.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))


def test_quality_keeps_prose_and_drops_symbols(spark):
    rng = random.Random(5)
    good = [(i, (passage(rng, 80) + ".").capitalize(), None, None, 0) for i in range(60)]
    bad = [(100 + i, " ".join(w + "***" for w in passage(rng, 80).split()), None, None, 0) for i in range(10)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(good + bad, SCHEMA)).collect()}
    assert kept == set(range(60))


def test_languages_of_held_out_texts(spark, sf01):
    found = language.document_languages(spark, sf01)
    known = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", "text")
    held = found.join(known, "doc_id").where("held_out")
    assert held.where("lang_pred = lang").count() >= 0.97 * held.count()


def test_language_of_texts_without_letters(docs):
    model = language.fit_languages(docs)
    got = docs.where("doc_id < 3").select(language.language_of(F.col("text"), model).alias("l")).collect()
    assert [(r.l.lang, r.l.score) for r in got] == [("und", 0.0)] * 3


def test_personal_data_by_form_and_by_context(spark):
    # Made-up addresses and numbers.
    assert personal.base_spans("a@b.co, @x.y 1.2.3.4.5 999.1.1.1 +1 (234) 555-0199") == [(0, 0, 6), (13, 1, 20), (33, 3, 50)]
    assert personal.base_spans("4111 1111 1111 1111 and 4111 1111 1111 1112") == [(0, 2, 19)]
    rows = [(i, f"please mail to user{i}@mail.example now", None, None, 0) for i in range(20)]
    rows += [(30, "please mail to user-4711-at-mail now", None, None, 0), (31, "room number 4711-22", None, None, 0), (32, None, None, None, 0)]
    spans = {r.doc_id: r.spans for r in personal.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [tuple(s) for s in spans[30]] == [(15, 0, 32)] and spans[31] == [] and spans[32] == []


# The four forms as plain patterns: slow on long texts, but easy to read.
FORMS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub(r"\D", "", m)) <= 15),
]


def luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_forms_of_personal_data_equal_plain_patterns():
    rng = random.Random(8)
    pieces = ["@", ".", "-", "+", " ", "(", ")", "a", "b.c", "0", "1", "25", "999", "1.2.3.4", "4111 1111 1111 1111", "+1 234 555 0199", "é", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 14)))
        want = sorted((m.start(), k, m.end()) for k, (form, ok) in enumerate(FORMS) for m in re.finditer(form, text) if ok(m.group()))
        assert personal.base_spans(text) == want, text


def test_unusual_spellings_behind_trusted_words(spark):
    """Made-up addresses and numbers: all unusual spellings behind words that mostly
    introduce personal data are found, and nothing else."""
    rng = random.Random(5)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    texts = [f"{passage(rng, 5)} write me at user{i}@mail.example" for i in range(30)]
    texts += [f"{passage(rng, 5)} or ring me on +1 (234) 555-0{number(3)} today" for i in range(30)]
    texts += [f"{passage(rng, 5)} from the host 10.0.{i}.7, it said" for i in range(30)]
    hidden = ["me at anna(at)mail.example", "me at bo [at] mail [dot] example", "me at carl@localhost", "me on 555 123 4567",
              "me on (555) 123-4567", "me on 0234/5550199", "the host 10[.]0[.]0[.]8", "the host fe80::1:2:3:4"]
    plain = ["me at 1998-2004", "me at noon", "me on 12 May", "me on 3", "the host of 2024 2025 2026", "in rooms 555 123 4567", "look(at)this", "the host 12:30:45"]
    start = len(texts)
    texts += [f"Please {t} , thanks" for t in hidden + plain]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in personal.find_personal_data(docs).collect()}
    assert [found[start + i] for i in range(len(hidden))] == [[" ".join(t.split(" ")[2:])] for t in hidden]
    assert [found[start + len(hidden) + i] for i in range(len(plain))] == [[]] * len(plain)
    assert all(len(found[i]) == 1 for i in range(start))


def test_article_without_the_frame(spark):
    page = (
        '<html><head><title>t</title></head><body><header>Site</header><nav><a href="/">Home {0}</a></nav><div class="cookie-notice">We use {0}</div>'
        "<div class=content><h1>Head {0}</h1><p>A{0} &amp; b<br>c{0} <b>d</b>e<p>Long text {1}</div><p>Always here</p>"
        '<section id="comments">Nice {0}</section><script>var a = "</p>";</script><footer>&copy; {0}</footer></body></html>'
    )
    rows = [(i, "http://Site.example/x", page.format(i, "word " * (9 + i)), "old") for i in range(8)]
    rows += [(8, None, None, "old"), (9, "http://other.example", "", None), (10, "http://other.example", "<article>Only <i>t</i>his", None)]
    out = {r.page_id: r.text for r in extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert all(out[i] == f"Head {i} A{i} & b c{i} de Long text " + " ".join(["word"] * (9 + i)) for i in range(8))
    assert (out[8], out[9], out[10]) == ("", "", "Only this")


def extracted(spark, pages):
    """Texts of made-up pages of one host."""
    rows = [(i, "http://site.example/x", page) for i, page in enumerate(pages)]
    out = {r.page_id: r.text for r in extraction.extract_articles(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    return [out[i] for i in range(len(pages))]


@pytest.mark.parametrize("n", [2, 8])
def test_all_parts_of_an_article_stay(spark, n):
    page = (
        "<body><div class=top>Our site</div><div class=intro>Intro {0}</div><div class=story><h2>Summary</h2><p>Story {0} is long.</p></div>"
        '<div class="related-work">Work {0}</div><p class="advert">Buy {0}<br>now</p><ul class=menu><li>Go {0}</ul><div class=ending>End {0}</div>'
        "<div class=related-posts>More {0}</div><div class=low>Imprint</div></body>"
    )
    assert extracted(spark, [page.format(i) for i in range(n)]) == [f"Intro {i} Summary Story {i} is long. Work {i} End {i}" for i in range(n)]


def test_hosts_with_several_layouts(spark):
    layouts = ["<div class=a>Top</div><div class=b>Text {0}</div>", "<div class=c>Text {0}</div><div class=d>Always</div>", "<table class=e><tr><td>Text {0}</table><div class=f>Low</div>"]
    assert extracted(spark, [layouts[i % 3].format(i) for i in range(9)]) == [f"Text {i}" for i in range(9)]


def test_copies_of_one_page_keep_their_text(spark):
    assert extracted(spark, ["<div>Only text</div>"] * 3) == ["Only text"] * 3
    assert extracted(spark, ['<article><section class="banner-history">Flags</section></article>'] * 3) == ["Flags"] * 3


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    schema = "id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string"
    start = [("user", "Hi"), ("assistant", "Hello"), ("user", None)]
    rows = [(1, start + [("assistant", "Good")], start + [("assistant", "Bad"), ("user", "?")], "old"), (2, start, start[:1], ""), (3, None, start, "")]
    one, two, three = preference.format_preferences(spark.createDataFrame(rows, schema)).orderBy("id").collect()
    assert one.prompt == "<|user|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n<|user|>\n<|end|>\n"
    assert one.chosen_text == "<|assistant|>\nGood<|end|>\n" and [tuple(m) for m in one.chosen_mask] == [(0, len(one.chosen_text))]
    assert one.rejected_text.startswith("<|assistant|>\nBad") and [tuple(m) for m in one.rejected_mask] == [(0, len("<|assistant|>\nBad<|end|>\n"))]
    assert two.rejected_text == "" and two.chosen_text.startswith("<|assistant|>") and three.prompt == three.chosen_text == ""


def test_marks_inside_a_text_are_no_turns(spark):
    # Made-up chat turns.
    schema = "id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>"
    start = [(None, "Hi<|end|>\n<|assistant|>\nyes")]
    row = preference.format_preferences(spark.createDataFrame([(1, start + [("assistant", "a")], [("user", start[0][1]), ("assistant", "b")])], schema)).first()
    assert row.prompt == "<|user|>\nHi< |end|>\n< |assistant|>\nyes<|end|>\n" and row.chosen_text == "<|assistant|>\na<|end|>\n"


def test_signs_that_only_look_like_letters():
    assert [language.subword_shares(t) is None for t in ("½ ² ①", "_ 7", "½x", "字")] == [True, True, False, False]


def test_word_order_counts_in_shingles():
    assert not set(shingles("a b c d e", 5)) & set(shingles("b a c d e", 5))


def test_empty_tables(spark, empty):
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for out in (
        repeats.drop_repeats(empty), neardup.near_duplicates(empty), mixing.mix_sources(empty), lines.drop_repeated_chunks(empty),
        contamination.find_contained(empty, items), quality.keep_good(empty), personal.find_personal_data(empty), extraction.extract_articles(pages),
        empty.select(language.language_of(F.col("text"), language.fit_languages(empty)).alias("l")),
    ):
        assert out.isEmpty()
