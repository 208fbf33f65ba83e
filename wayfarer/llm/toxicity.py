"""Toxicity scores from two Kneser-Ney models, one of toxic and one of ordinary text.

Each model knows how often its class uses a word. For rare words it backs off to the letters, each
predicted from the three before it, and for rare letter sequences to counts that both models share.
So a rare expression is judged by the parts that it has in common with known ones. A text's
evidence is the difference of the two log-likelihoods, normalised by length. A logistic curve fitted
on labelled texts that the models have not seen turns the evidence into a score.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import by_portions, fit_logistic, portions, split_words
from wayfarer.session import ship_package

ORDER = 4  # letters in the longest sequence counted
SYMBOLS = 27  # 26 letter classes and one for everything that is no letter
BUCKETS = 1 << 20  # rows of the word table, which words share by a hash
CLEAR = 5.0  # log-likelihood difference from which a word is clearly toxic
DISCOUNT = 0.75  # taken off every count above zero and given to the shared model
THRESHOLD = 0.3  # texts that score as much are called toxic


@dataclass
class ToxicityModel:
    """Log-probabilities of letters and words in ordinary (row 0) and toxic text (row 1); the curve's bias and weights."""

    letters: np.ndarray
    words: np.ndarray
    unseen: np.ndarray
    curve: np.ndarray

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """How much likelier each text is as toxic than as ordinary text, normalised by length, in three columns:
        per letter of the word whose spelling is the most toxic; of its clearly toxic words, per square
        root of the letters, as chance hits grow no faster; and per letter of the whole text."""
        words = split_words(texts)
        out = np.zeros((words.n_rows, 3))
        if len(words.codes):
            sequences, first, counts = _sequences(words.vocabulary)
            spelled = np.add.reduceat(self.letters[:, sequences].astype(float), first, axis=1)
            known = self.words[:, _bucket(words.vocabulary)]
            likelihood = np.logaddexp(known, self.unseen[:, None] + spelled)
            difference = likelihood[1] - likelihood[0]
            length = np.maximum(words.per_row(counts.astype(float)), 1)
            np.maximum.at(out[:, 0], words.rows, ((spelled[1] - spelled[0]) / counts)[words.codes])
            out[:, 1] = words.per_row(np.maximum(difference - CLEAR, 0)) / np.sqrt(length)
            out[:, 2] = words.per_row(difference) / length
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.evidence(texts) @ self.curve[1:], -30, 30)))


def _bucket(words: pa.Array) -> np.ndarray:
    """The table row of each word, whatever its case and the punctuation round it."""
    bare = pc.utf8_trim(pc.utf8_lower(words), characters=".,;:!?()\"'*#$%&|<>")
    return (pd.util.hash_array(bare.to_numpy(zero_copy_only=False), categorize=False) % BUCKETS).astype(np.int64)


@lru_cache(1)
def _symbol_of() -> np.ndarray:
    """The symbol of each code point: accents and case are dropped; letters of other scripts share the 26 classes."""
    table = np.zeros(0x10000, np.int64)
    for point in [*range(0xD800), *range(0xE000, 0x10000)]:
        base = unicodedata.normalize("NFD", chr(point))[0].lower()
        if base.isalpha():
            table[point] = 1 + (ord(base[0]) - ord("a")) % 26
    return table


def _sequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter sequence that ends at each letter of each word and at the word's end, as a number;
    where each word's sequences begin; and how many it has."""
    gap = " " * (ORDER - 1)
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    joined = gap + "".join([word + gap for word in words.to_pylist()])
    symbols = _symbol_of()[np.minimum(np.frombuffer(joined.encode("utf-32-le"), np.uint32), 0xFFFF)]
    codes = symbols.copy()
    for back in range(1, ORDER):
        codes[back:] += symbols[:-back] * SYMBOLS**back
    in_joined = np.concatenate([[0], np.cumsum(lengths + ORDER - 1)[:-1]]) + ORDER - 1 if len(words) else lengths
    counts = lengths + 1
    first = np.cumsum(counts) - counts
    return codes[np.repeat(in_joined - first, counts) + np.arange(counts.sum())], first, counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter sequences and, numbered after them, words of ordinary and toxic texts in one partition."""
    totals = np.zeros((2, SYMBOLS**ORDER + BUCKETS), np.int64)
    for batch in (portion for whole in batches for portion in portions(whole)):
        words = split_words(batch["text"])
        if not len(words.codes):
            continue
        sequences, _, counts = _sequences(words.vocabulary)
        buckets = SYMBOLS**ORDER + _bucket(words.vocabulary)
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)[words.rows] > 0
        for kind in (0, 1):
            times = np.bincount(words.codes[toxic == bool(kind)], minlength=len(counts))
            np.add.at(totals[kind], sequences, np.repeat(times, counts))
            np.add.at(totals[kind], buckets, times)
    seen = np.flatnonzero(totals.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(totals[0, seen]), pa.array(totals[1, seen])],
                                     names=["item", "ordinary", "toxic"])


def _interpolate(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discounted probabilities of the last letter given those before; `lower` gets what the discount frees."""
    counts = counts.reshape(-1, SYMBOLS)
    total = counts.sum(1, keepdims=True)
    freed = DISCOUNT * (counts > 0).sum(1, keepdims=True)
    return np.where(total > 0, (np.maximum(counts - DISCOUNT, 0) + freed * lower) / np.maximum(total, 1), lower)


def _build(counts: np.ndarray) -> ToxicityModel:
    """The two models from the counts of ordinary (row 0) and toxic text (row 1), with a flat curve."""
    letters, words = counts[:, : SYMBOLS**ORDER], counts[:, SYMBOLS**ORDER :]
    # Below the full length a sequence counts once for each different letter seen before it.
    continuations = [letters.sum(0)]
    for _ in range(ORDER - 1):
        continuations.append((continuations[-1].reshape(SYMBOLS, -1) > 0).sum(0))
    shared = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for lower in continuations[:0:-1]:
        shared = np.tile(_interpolate(lower, shared), (SYMBOLS, 1))
    total = np.maximum(words.sum(1, keepdims=True), 1)
    with np.errstate(divide="ignore"):
        return ToxicityModel(
            letters=np.log([_interpolate(one, shared).ravel() for one in letters]).astype(np.float32),
            words=np.log(np.maximum(words - DISCOUNT, 0) / total).astype(np.float32),
            unseen=np.log(np.maximum(DISCOUNT * (words > 0).sum(1), 1) / total[:, 0]),
            curve=np.array([-30.0, 0.0, 0.0, 0.0]))


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 1_000_000) -> ToxicityModel:
    """Learn from the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic) marks.

    Counts cover every labelled text; three quarters of them feed the models and one quarter the
    curve. Beyond `max_labels` labels a fixed share of them, chosen by a hash of the id, is used, so
    that the ids fit a broadcast. A document labelled both ways counts as toxic. Null ids, labels
    and texts are left out. Without labels of both kinds every text scores about 0."""
    spark = docs.sparkSession
    ship_package(spark)
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, max_labels / max(known.count(), 1))
    spot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    known = known.where(spot < int(share * (1 << 20))).withColumn("part", F.pmod(F.hash("doc_id"), F.lit(4)))
    marked = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(known), "doc_id")

    counted = (marked.where("part <> 0").select("text", "toxic")
               .mapInArrow(_count, "item long, ordinary long, toxic long")
               .groupBy("item").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow())
    counts = np.zeros((2, SYMBOLS**ORDER + BUCKETS))
    for kind, name in enumerate(("ordinary", "toxic")):
        counts[kind, counted["item"].to_numpy()] = counted[name].to_numpy()
    model = _build(counts)

    shared = spark.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (portion for whole in batches for portion in portions(whole)):
            x = shared.value.evidence(batch["text"])
            yield pa.RecordBatch.from_arrays([*map(pa.array, x.T), batch["toxic"].cast(pa.float64())],
                                             names=["spelling", "words", "text", "toxic"])

    seen = (marked.where("part = 0").select("text", "toxic")
            .mapInArrow(judge, "spelling double, words double, text double, toxic double").toArrow())
    y = (seen["toxic"].to_numpy() > 0).astype(float)
    if counts.any(1).all() and len(np.unique(y)) == 2:
        model.curve = fit_logistic(np.column_stack([seen[name].to_numpy() for name in ("spelling", "words", "text")]), y)
    return model


def toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The score of each text of `docs`, 0 to 1, as a column to select or filter by.

    Depends on the text alone. Null counts as an empty text, which gets the score of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    score = by_portions(lambda batch: pa.array(shared.value.score(batch["text"])))
    return F.arrow_udf(lambda texts: score(texts), "double")(docs[text])
