"""A quality classifier trained by co-training on two views of documents.

One classifier sees only a document's text, the other only what is known about it: language, source
and length. In each round both judge every document without a label, and each hands those it is most
sure of to the other as examples. In the end, both are calibrated on labelled documents that neither
has learned from, and together they score all documents.

Both are linear discriminants: they need no more of their examples than counts, sums and sums of
products, which Spark adds up over all documents. Only these sums and the labelled rows, whose number
is bounded, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import by_portions, fit_logistic, materialize, portions, split_words
from wayfarer.session import ship_package

WORDS = 128  # columns that words share by a hash
SOURCES = 64  # columns that languages and sources share by a hash
SIZES = 24  # classes of length, each twice as long as the one before
ROUNDS = 4
HANDED = 0.05  # of the documents a view puts in a class, the share it hands over in the first round; each round adds as much
SURE = 0.95  # probability of the label given that a document needs for it


def text_view(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of each byte and of words by hash; all 0 for an empty text."""
    words = split_words(texts)
    vocabulary = words.vocabulary.to_pylist()
    raw = np.frombuffer("".join(vocabulary).encode(), np.uint8)
    of_word = np.repeat(np.arange(len(vocabulary)), [len(word.encode()) for word in vocabulary]) if vocabulary else np.zeros(0, int)
    times = np.zeros((words.n_rows, 256 + WORDS))
    # Bytes of each different word first, then added up over the texts in which it stands.
    pairs, count = np.unique(words.rows * max(len(vocabulary), 1) + words.codes, return_counts=True)
    row, word = np.divmod(pairs, max(len(vocabulary), 1))
    sizes = np.bincount(of_word, minlength=len(vocabulary))
    starts = np.cumsum(sizes) - sizes
    reach = sizes[word]
    letter = np.repeat(starts[word] - np.cumsum(reach) + reach, reach) + np.arange(reach.sum())
    np.add.at(times, (np.repeat(row, reach), raw[letter]), np.repeat(count, reach))
    bucket = (pd.util.hash_array(np.array(vocabulary, object), categorize=False) % WORDS).astype(int) if vocabulary else np.zeros(0, int)
    np.add.at(times, (row, 256 + bucket[word]), count)
    for part in (times[:, :256], times[:, 256:]):
        part /= np.maximum(part.sum(1, keepdims=True), 1)
    return np.sqrt(times)


def metadata_view(lang: pa.Array, source: pa.Array, size: pa.Array) -> np.ndarray:
    """A mark for the language, one for the source and one for the class of length; nulls are values of their own."""
    out = np.zeros((len(lang), SOURCES + SIZES))
    rows = np.arange(len(lang))
    for name, values in (("lang", lang), ("source", source)):
        named = pc.binary_join_element_wise(name, pc.fill_null(values.cast(pa.string()), "\0"), "=").to_numpy(zero_copy_only=False)
        out[rows, (pd.util.hash_array(named, categorize=False) % SOURCES).astype(int)] = 1
    length = pc.fill_null(size.cast(pa.float64()), 0).to_numpy(zero_copy_only=False)
    out[rows, SOURCES + np.clip(np.log2(np.maximum(length, 1)), 0, SIZES - 1).astype(int)] = 1
    return out


@dataclass
class QualityModel:
    """Weights of the text view and of the metadata view, and of their combination, each after its bias."""

    text: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray

    def score(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = np.column_stack([_logit(self.text, text), _logit(self.metadata, metadata)])
        return 1 / (1 + np.exp(-_logit(self.combined, views)))


def _logit(weights: np.ndarray, x: np.ndarray) -> np.ndarray:
    return np.clip(weights[0] + x @ weights[1:], -30, 30)


@dataclass
class Examples:
    """What a discriminant needs of its examples: their number and sum in each class, and the sum of their products."""

    count: np.ndarray
    total: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, y: np.ndarray) -> Examples:
        return cls(np.array([(y == c).sum() for c in (0, 1)], float), np.array([x[y == c].sum(0) for c in (0, 1)]), x.T @ x)

    def __add__(self, other: Examples) -> Examples:
        return Examples(self.count + other.count, self.total + other.total, self.products + other.products)

    def __mul__(self, weight: float) -> Examples:
        return Examples(self.count * weight, self.total * weight, self.products * weight)

    def flat(self) -> np.ndarray:
        return np.concatenate([self.count, self.total.ravel(), self.products.ravel()])

    @classmethod
    def from_flat(cls, values: np.ndarray, width: int) -> Examples:
        return cls(values[:2], values[2 : 2 + 2 * width].reshape(2, width), values[2 + 2 * width :].reshape(width, width))


def discriminant(examples: Examples) -> np.ndarray:
    """Bias and weights of the line between the two classes, both of which need examples.

    The fewer the examples, the less the columns' dependence on each other counts."""
    n, width = examples.count.sum(), examples.total.shape[1]
    means = examples.total / examples.count[:, None]
    within = examples.products / n - (means.T * examples.count / n) @ means
    spread = np.maximum(within.diagonal(), 0)
    trust = n / (n + width)
    within = trust * within + np.diag((1 - trust) * spread + 0.01 * spread.mean() + 1e-9)
    weights = np.linalg.solve(within, means[1] - means[0])
    return np.concatenate([[-weights @ means.mean(0)], weights])


def _calibrated(weights: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The weights scaled and shifted so that they give the log-odds of the labels y."""
    bias, slope = fit_logistic((weights[0] + x @ weights[1:])[:, None], y, pull=0.5)
    return np.concatenate([[bias + slope * weights[0]], slope * weights[1:]])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(-1, width).astype(float)


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [_matrix(batch["text_view"], 256 + WORDS), _matrix(batch["metadata_view"], SOURCES + SIZES)]


def _sure_from(unlabelled: DataFrame, weights: list[np.ndarray], share: float) -> np.ndarray:
    """For each view, the log-odds up to which and from which it hands documents over as low and as high quality."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_logit(w, x)) for w, x in zip(weights, _views(batch))], names=["text", "metadata"])

    rank = lambda name, high: F.percentile_approx(F.when((F.col(name) > 0) == F.lit(high), F.col(name)), 1 - share if high else share, 10_000)
    found = unlabelled.mapInArrow(judge, "text double, metadata double").agg(*[rank(name, high) for name in ("text", "metadata") for high in (False, True)]).first()
    least = np.log(SURE / (1 - SURE))
    return np.array([[min(-least, low if low is not None else -least), max(least, high if high is not None else least)] for low, high in (found[:2], found[2:])])


def _handed(unlabelled: DataFrame, weights: list[np.ndarray], sure: np.ndarray) -> list[Examples]:
    """For each view, the sums over all documents that the other view is sure of."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = None
        for batch in batches:
            views = _views(batch)
            logits = [_logit(w, x) for w, x in zip(weights, views)]
            label = [np.where(z >= high, 1, np.where(z <= low, 0, -1)) for z, (low, high) in zip(logits, sure)]
            sums = [Examples.of(x[y >= 0], y[y >= 0]) for x, y in zip(views, reversed(label))]
            totals = [a + b for a, b in zip(totals, sums)] if totals else sums
        if totals:
            flat = np.concatenate([one.flat() for one in totals])
            seen = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(flat[seen])], names=["cell", "total"])

    added = unlabelled.mapInArrow(add_up, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    widths = [len(w) - 1 for w in weights]
    sizes = [2 + 2 * width + width * width for width in widths]
    flat = np.zeros(sum(sizes))
    flat[added["cell"].to_numpy()] = added["total"].to_numpy()
    return [Examples.from_flat(part, width) for part, width in zip(np.split(flat, sizes[:1]), widths)]


def co_train(views: list[np.ndarray], label: np.ndarray, unlabelled: DataFrame) -> QualityModel:
    """Learn from labelled rows of the two views and from all rows of `unlabelled` (text_view, metadata_view).

    A quarter of the labelled rows of each class only calibrates. What was handed over is judged anew in
    each round, and together it weighs no more than the labelled rows, however many documents there are."""
    held = np.zeros(len(label), bool)
    for kind in (0, 1):
        held[np.flatnonzero(label == kind)[1::4]] = True
    if min(np.bincount(label[held], minlength=2)) == 0:
        return QualityModel(*(np.zeros(view.shape[1] + 1) for view in views), np.zeros(3))
    taught = [Examples.of(view[~held], label[~held]) for view in views]
    fit_view = lambda k, examples: _calibrated(discriminant(examples), views[k][held], label[held].astype(float))
    weights = [fit_view(k, taught[k]) for k in (0, 1)]
    for turn in range(ROUNDS):
        handed = _handed(unlabelled, weights, _sure_from(unlabelled, weights, HANDED * (turn + 1)))
        weights = [fit_view(k, taught[k] + handed[k] * min(1.0, taught[k].count.sum() / max(handed[k].count.sum(), 1))) for k in (0, 1)]
    logits = np.column_stack([_logit(w, view[held]) for w, view in zip(weights, views)])
    return QualityModel(*weights, fit_logistic(logits, label[held].astype(float), pull=0.5))


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 20_000) -> QualityModel:
    """Learn from `docs` (doc_id, text, lang, source, n_chars) and `labels` (doc_id, quality).

    All documents take part. Of the labels, about max_labels at most are used, half of them for each
    class, chosen by a hash of the id; other documents count as having none. Conflicting labels count as
    low quality, null ids and labels as none, and repeated documents teach once by their label. Unless
    both classes have two labelled documents, every document scores 0.5."""
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).cast("int").alias("label"))
    counts = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    part = lambda kind: int(min(1.0, max_labels / 2 / max(counts.get(kind, 0), 1)) * (1 << 30))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.when(F.col("label") == 1, part(1)).otherwise(part(0)))

    def views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (portion for whole in batches for portion in portions(whole)):
            both = text_view(batch["text"]), metadata_view(batch["lang"], batch["source"], batch["n_chars"])
            packed = [pa.array([row.tobytes() for row in view.astype(np.float16)], pa.binary()) for view in both]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], *packed], names=["doc_id", "label", "text_view", "metadata_view"])

    rows = docs.select("doc_id", "text", "lang", "source", "n_chars").join(F.broadcast(known), "doc_id", "left")
    seen = materialize(rows.mapInArrow(views, "doc_id long, label int, text_view binary, metadata_view binary"), "document-views")
    labelled = (seen.where("label is not null").groupBy("doc_id", "label").agg(F.min(F.struct("text_view", "metadata_view")).alias("view"))
                .select("doc_id", "label", "view.*").toArrow().sort_by("doc_id").combine_chunks())
    return co_train(_views(labelled), labelled["label"].to_numpy().astype(int), seen.where("label is null").select("text_view", "metadata_view"))


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """The probability of good quality of each document, from its whole text, lang, source and n_chars."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(shared.value.score(text_view(batch["text"]), metadata_view(batch["1"], batch["2"], batch["3"])))

    judged = F.arrow_udf(lambda text, lang, source, size: by_portions(score)(text, lang, source, size), "double")
    return judged(docs["text"], docs["lang"], docs["source"], docs["n_chars"])
