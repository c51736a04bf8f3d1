"""Align the tokens that two tokenizers make of the same text.

Token boundaries are compared as byte offsets. Offsets where tokens of both end cut a
text into groups, and every token of the first tokenizer in a group is linked with
every token of the second in it. How many documents hold a pair of tokens linked tells
which pairs belong together.

Documents are shuffled by their full text, so each distinct text is tokenized and
aligned once. Its pairs count as often as the text occurs, and its measures are joined
back to all documents with that text. No token reaches from a word over the space behind it, so each distinct word
of a batch of texts is tokenized and aligned once, and a text is put together from its
words.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.spread import join_counted
from meridian.sinks import saved
from meridian.sources import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
# Pairs that more than one in so many links has are broadcast: 100,000 rows at most.
COMMON_PAIRS = 100_000

_MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
_NOTHING = (0, 0, 0, 0, "", [], [])
# Characters of the texts whose words are aligned together.
BATCH = 1 << 22

# A word with the white space before it, from a space on; other white space joins words,
# and what ends the text belongs to its last word.
_WORD = re.compile(r" \s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?| \s*\Z")


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it
    is printable, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Side:
    """A vocabulary: the bytes of every token and their number."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def spells(self, ids: list[int], data: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == data

    def encode_all(self, spaced: list[str]) -> list[list[int]]:
        """The tokens of each text; all begin with the space that is put before texts."""
        raise NotImplementedError

    def encode(self, text: str) -> list[int]:
        return self.encode_all([" " + text])[0]


class ByteBpe(Side):
    """A byte-level BPE tokenizer. Texts are encoded with a space before them."""

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.encode_special_tokens = True
        alphabet, special = _byte_alphabet(), {t["content"] for t in json.loads(model)["added_tokens"]}
        vocabulary = self.tokenizer.get_vocab()
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, id in vocabulary.items():
            tokens[id] = token.encode() if token in special else bytes(map(alphabet.__getitem__, token))
        super().__init__(tokens)

    def encode_all(self, spaced: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(spaced, add_special_tokens=False)]


class PieceBpe(Side):
    """A piece tokenizer with byte fallback, which puts the space before texts itself."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.pieces.get_piece_size())
        spelled = lambda i: self.pieces.id_to_piece(i)
        super().__init__([
            bytes([int(spelled(i)[3:5], 16)]) if self.pieces.is_byte(i) else spelled(i).replace("▁", " ").encode() for i in ids
        ])

    def encode_all(self, spaced: list[str]) -> list[list[int]]:
        return self.pieces.encode([t[1:] for t in spaced], num_threads=1)


class Aligner:
    """Aligns texts for one pair of tokenizers."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        # How a token is written before another of its side, and at the end of its side of a group.
        self.written = [f"{i}{end}" for n, ends in ((len(a.tokens), ",|"), (len(b.tokens), ",;")) for end in ends for i in range(n)]
        self.by_word = not any(re.search(r"\S ", t.decode("utf-8", "replace")) for t in a.tokens + b.tokens)

    def words(self, text: str) -> list[str]:
        """The text with a space before it, cut where no token of either side crosses."""
        return _WORD.findall(" " + text) if self.by_word else [" " + text]

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text, which must not be empty: sizes, the written groups' digest, and
        each linked pair with its number of links. Nothing if the tokens do not spell it."""
        parts = [self.words(t) for t in texts]
        numbers = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(parts)))}
        held = np.fromiter(map(numbers.__getitem__, chain.from_iterable(parts)), np.int64)
        ends = np.cumsum([len(p) for p in parts])
        starts = np.concatenate([[0], ends[:-1]])
        spelled, measures, written, links = self._align_words(list(numbers))
        whole = np.logical_and.reduceat(spelled[held], starts)
        sizes = np.add.reduceat(measures[held], starts).tolist()
        pairs, times, upto = _add_up(np.repeat(np.arange(len(texts)), ends - starts), held, *links)
        rows = []
        for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist())):
            if not whole[i]:
                rows.append(_NOTHING)
                continue
            groups = "".join(map(written.__getitem__, held[start:end].tolist()))
            own = slice(upto[i], upto[i + 1])
            rows.append((*sizes[i], hashlib.sha256(groups[:-1].encode()).hexdigest(), pairs[own], times[own]))
        return rows

    def _align_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[str], tuple]:
        """For each word: whether the tokens spell it, its sizes and its written groups;
        and the links of all words, as word, pair of tokens and number of links."""
        lists_a, lists_b = self.a.encode_all(words), self.b.encode_all(words)
        spelled = np.ones(len(words), bool)
        for i, word in enumerate(words):
            data = word.encode("utf-8", "replace")
            if not (self.a.spells(lists_a[i], data) and self.b.spells(lists_b[i], data)):
                spelled[i], lists_a[i], lists_b[i] = False, [], []
        a, b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (lists_a, lists_b))
        n_a, n_b = (np.fromiter(map(len, x), np.int64, len(words)) for x in (lists_a, lists_b))
        ends_a, ends_b = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        cuts = ends_a[ends_b[np.searchsorted(ends_b, ends_a)] == ends_a]
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        many_a, many_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        word = np.repeat(np.arange(len(words)), n_a)[np.cumsum(many_a) - 1]  # of each group
        n_groups = np.bincount(word, minlength=len(words))
        n_links = np.bincount(word, many_a * many_b, len(words)).astype(np.int64)

        tokens = self._written(a, b, group_a, group_b, many_a, many_b)
        upto = [0, *np.cumsum(n_a + n_b).tolist()]
        written = ["".join(tokens[i:j]) for i, j in zip(upto, upto[1:])]
        # Equal tokens of a group go together when a long group would make many links.
        together = n_links.sum() > 8 * (len(a) + len(b))
        group, pairs, times = _links((group_a << 32) | a, (group_b << 32) | b, together)
        return spelled, np.stack([n_a, n_b, n_groups, n_links], axis=1), written, (word[group], pairs, times)

    def _written(self, a, b, group_a, group_b, many_a, many_b) -> list[str]:
        upto_a, upto_b = np.cumsum(many_a), np.cumsum(many_b)
        places_a, places_b = np.arange(len(a)), np.arange(len(b))
        codes = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = places_a + 1 == upto_a[group_a], places_b + 1 == upto_b[group_b]
        codes[places_a + upto_b[group_a] - many_b[group_a]] = a + last_a * len(self.a.tokens)
        codes[places_b + upto_a[group_b]] = b + last_b * len(self.b.tokens) + 2 * len(self.a.tokens)
        return list(map(self.written.__getitem__, codes.tolist()))


def _spread(many: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``many`` rows each: the place of their owner, and places from ``start`` on."""
    owner = np.repeat(np.arange(len(many)), many)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(many) - many - start, many)


def _links(a: np.ndarray, b: np.ndarray, together: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups, pairs of tokens that share them, and how many links each has. ``a`` and
    ``b`` hold group and token, in order of the groups."""
    (a, times_a), (b, times_b) = (np.unique(x, return_counts=True) if together else (x, np.ones(len(x), np.int64)) for x in (a, b))
    groups_a, groups_b = a >> 32, b >> 32
    start = np.searchsorted(groups_b, groups_a)
    at_a, at_b = _spread(np.searchsorted(groups_b, groups_a, "right") - start, start)
    return groups_a[at_a], (a[at_a] << 32) | (b[at_b] & 0xFFFFFFFF), times_a[at_a] * times_b[at_b]


def _add_up(texts: np.ndarray, words: np.ndarray, word: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of each text and their links, and where those of each text start.
    ``texts`` and ``words`` say which text holds which word; the links are in order of ``word``."""
    n_words = int(words.max()) + 1
    both, copies = np.unique(texts * n_words + words, return_counts=True)
    text, held = np.divmod(both, n_words)
    many = np.bincount(word, minlength=n_words)
    owner, at = _spread(many[held], (np.cumsum(many) - many)[held])
    distinct, codes = np.unique(pairs, return_inverse=True)
    found, places = np.unique((text[owner] << 32) | codes[at], return_inverse=True)
    links = np.bincount(places, copies[owner] * times[at], len(found)).astype(np.int64)
    return distinct[found & 0xFFFFFFFF], links, np.searchsorted(found >> 32, np.arange(texts[-1] + 2))


@lru_cache(maxsize=1)
def aligner(byte_bpe: bytes, piece_bpe: bytes) -> Aligner:
    """The aligner of two model files, built once per Python worker."""
    return Aligner(ByteBpe(byte_bpe), PieceBpe(piece_bpe))


def _align(byte_bpe: bytes, piece_bpe: bytes):
    def align(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = aligner(byte_bpe, piece_bpe)
        for frame in frames:
            for _, part in frame.groupby(frame["text"].str.len().cumsum() // BATCH):
                aligned = tool.align(part["text"].tolist())
                rows = [(digest, copies, *row) for digest, copies, row in zip(part["digest"], part["copies"], aligned)]
                yield pd.DataFrame(rows, columns=["digest", "copies", *_MEASURES, "groups_sha256", "pairs", "times"])

    return align


def _model(folder: str | None, name: str) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_alignment(docs: DataFrame, tokenizers: str | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment measures of every document, one row per row of ``docs``.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups, ``n_links`` the linked
    pairs of token occurrences. The count of a pair of tokens is the number of documents
    that hold it linked: ``n_best`` counts the links whose count is the highest that
    their first token has, and ``count_sum`` adds up the counts of all links.
    ``groups_sha256`` is the digest of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    ``tokenizers`` is the folder of both model files, read where this is called; the
    environment variable TOKENIZER_DIR names it by default. Null and empty texts, and
    texts that the tokens of a tokenizer do not spell, have no tokens: all measures are
    zero and the digest is empty.
    """
    models = _model(tokenizers, BYTE_BPE), _model(tokenizers, PIECE_BPE)
    texts = docs.select(F.col(text).alias("text")).where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    fields = "digest binary, copies bigint, " + ", ".join(f"{m} bigint" for m in _MEASURES) + ", groups_sha256 string, pairs array<bigint>, times array<bigint>"
    digest = F.unhex(F.sha2("text", 256))
    aligned = saved(texts.select(digest.alias("digest"), "copies", "text").mapInPandas(_align(*models), fields), "aligned-texts")

    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("count"))
    counts = saved(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    counts = saved(counts.join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")), "best-pairs")

    links = aligned.select("digest", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), "times")))
    weighed = join_counted(links, counts, "pair", "count", COMMON_PAIRS).groupBy("digest").agg(
        F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    measures = saved(aligned.drop("pairs", "times").join(weighed.hint("merge"), "digest", "left").na.fill(0), "text-measures")

    own = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    columns = [*_MEASURES, "n_best", "count_sum"]
    with_text = own.where("text <> ''").select("id", F.unhex(F.sha2("text", 256)).alias("digest"))
    known = join_counted(with_text, measures, "digest", "copies").select("id", *columns, "groups_sha256")
    empty = own.where("text IS NULL OR text = ''").select("id", *[F.lit(0).cast("long").alias(c) for c in columns], F.lit("").alias("groups_sha256"))
    return known.unionByName(empty).withColumnRenamed("id", id)


def document_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How two public tokenizers split every document, and how well the splits agree."""
    return token_alignment(read_table(spark, tables, "documents"))
