"""Identify the language of texts.

A text is the average of the embeddings of its subwords (runs of one to four
letters, hashed into buckets), and a linear softmax over that average names the
language. Embeddings and softmax are trained together by stochastic gradient
descent on a bounded sample of labelled texts. A held-out part of the sample
sets the temperature that makes scores honest, and the score below which an
answer should be rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.sinks import saved
from meridian.sources import read_table

BUCKETS = 4096
DIMENSION = 16
LONGEST = 4
# Labelled texts that the model is fitted on, about, over all languages.
SAMPLE = 6000
UNKNOWN = "und"

_NOT_LETTERS = re.compile(r"[\W\d_]+")


def subword_shares(text: str) -> np.ndarray | None:
    """Share of each hash bucket among the text's subwords; None without a letter.
    Words are lower-cased and framed by spaces, which count as letters."""
    if not any(map(str.isalpha, text)):
        return None
    codes = np.frombuffer(f" {_NOT_LETTERS.sub(' ', text.lower())} ".encode("utf-32-le", "replace"), np.uint32)
    counts, run = np.zeros(BUCKETS), np.zeros(len(codes), np.uint32)
    for length in range(1, LONGEST + 1):
        if len(codes) < length:
            break
        tail = codes[length - 1 :]
        run = run[: len(tail)] * np.uint32(0x01000193) + tail + np.uint32(length)
        counts += np.bincount((run * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)
    return (counts / counts.sum()).astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # buckets x languages: embeddings times softmax weights
    bias: np.ndarray
    temperature: float = 1.0
    accept_from: float = 0.0

    def scores(self, shares: np.ndarray) -> np.ndarray:
        logits = (shares @ self.weights + self.bias) / self.temperature
        e = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)


def train(shares: np.ndarray, labels: list[str], epochs: int = 30, rate: float = 0.5, batch: int = 16) -> LanguageModel:
    """Fit on four rows in five and calibrate on the fifth."""
    languages = sorted(set(labels))
    y = np.searchsorted(languages, labels)
    rng = np.random.default_rng(0)
    order = rng.permutation(len(y))
    held, fit = order[: len(y) // 5], order[len(y) // 5 :]
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSION)).astype(np.float32)
    out, bias = np.zeros((DIMENSION, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    scale = np.float32(np.sqrt(BUCKETS))  # shares are small numbers; this evens out the steps
    for epoch in range(epochs):
        step = np.float32(rate * (1 - epoch / epochs))
        for rows in np.array_split(rng.permutation(fit), max(1, len(fit) // batch)):
            x = shares[rows] * scale
            hidden = x @ embed
            logits = hidden @ out + bias
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), y[rows]] -= 1
            p /= len(rows)
            back = x.T @ (p @ out.T)
            out -= step * hidden.T @ p
            bias -= step * p.sum(axis=0)
            embed -= step * back
    model = LanguageModel(languages, (scale * embed @ out).astype(np.float32), bias)
    if len(held):
        def loss(temperature: float) -> float:
            model.temperature = temperature
            return -np.log(model.scores(shares[held])[np.arange(len(held)), y[held]] + 1e-12).mean()

        model.temperature = min(np.geomspace(0.25, 8, 24), key=loss)
        p = model.scores(shares[held])
        best, right = p.max(axis=1), p.argmax(axis=1) == y[held]
        # Half of the wrong answers score lower.
        model.accept_from = float(np.quantile(best[~right], 0.5)) if (~right).any() else 1 / len(languages)
    return model


def fit_languages(docs: DataFrame, id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel | None:
    """Train on about ``sample`` rows with a language and a letter, as many of each
    language as there are. None when there is no such row."""
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    per_language = F.lit(float(sample)) / F.count(F.lit(1)).over(Window.partitionBy())
    # One row per language; once written it's small enough to broadcast, or a common language would be one task's work.
    quota = saved(counts.select(F.col("lang").alias("of"), (per_language / F.col("n")).alias("rate")), "language-quota")
    chance = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1_000_003)) / 1_000_003
    picked = known.join(quota, F.col("lang") == F.col("of")).where(chance < F.col("rate")).select("lang", "text")

    def shares(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [subword_shares(t) for t in frame["text"]]
            packed = [None if s is None else s.astype(np.float16).tobytes() for s in found]
            yield pd.DataFrame({"lang": frame["lang"], "shares": packed})

    rows = picked.mapInPandas(shares, "lang string, shares binary").where("shares is not null").toPandas()
    if rows.empty:
        return None
    rows = rows.sort_values(["lang", "shares"])  # the order of arrival must not matter
    return train(np.stack([np.frombuffer(s, np.float16) for s in rows["shares"]]).astype(np.float32), list(rows["lang"]))


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``accepted`` (the score is high
    enough to trust). Null texts and texts without a letter are ``und``, score 0,
    as is every text without a model."""

    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            rows = []
            for t in series:
                s = subword_shares(t) if t and model else None
                if s is None:
                    rows.append((UNKNOWN, 0.0, False))
                else:
                    p = model.scores(s)
                    k = int(p.argmax())
                    rows.append((model.languages[k], float(p[k]), bool(p[k] >= model.accept_from)))
            yield pd.DataFrame(rows, columns=["lang", "score", "accepted"])

    return identify(text)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled
    ones; ``held_out`` marks the quarter that the model never saw."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.accepted"
    )
