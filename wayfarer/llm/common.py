"""Helpers shared by the corpus operators: reading, cutting lineage and splitting texts into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wayfarer.session import scratch_path, ship_package


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, with this package made importable in Python workers."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once below the shared checkpoint folder and read them back.

    Later steps start from these files: nothing is computed twice, and a lost executor
    costs only its own tasks."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def portions(batch: pa.RecordBatch, text: str = "text", limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts come to about `limit` bytes, or a single longer text, so that what is
    worked out for each word fits in memory however large a batch arrives."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 16)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, done + limit, "right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def by_portions(work: Callable[[pa.RecordBatch], pa.Array]) -> Callable[..., pa.Array]:
    """A function of columns, the first of them texts, that lets `work` turn one slice after the other
    into results. The slices' columns are named text, 1, 2 and so on."""
    def whole(*columns: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays(list(columns), names=["text", *map(str, range(1, len(columns)))])
        results = [work(portion) for portion in portions(batch)] or [work(batch)]
        return pa.concat_arrays(results)

    return whole


@dataclass
class Words:
    """The words of a batch of texts: each different word once, and for every occurrence
    the word's code and the row it stands in, in text order."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_rows: int

    def per_row(self, value_of_word: np.ndarray) -> np.ndarray:
        """Sum over each row of a number known per different word."""
        return np.bincount(self.rows, weights=value_of_word[self.codes], minlength=self.n_rows)


def split_words(texts: pa.Array) -> Words:
    """Words are runs of anything but space, tab, newline, vertical tab, form feed and return."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    vocabulary = encoded.dictionary
    blank = pc.index(vocabulary, "").as_py()
    if blank >= 0:
        keep = codes != blank
        codes, rows = codes[keep], rows[keep]
    return Words(vocabulary, codes, rows, len(texts))


def dense(*keys: np.ndarray) -> np.ndarray:
    """Number the different combinations of the given non-negative integer keys from 0."""
    out = pd.factorize(keys[0])[0]
    for key in keys[1:]:
        out = pd.factorize(out * (int(key.max(initial=0)) + 1) + key)[0]
    return out


def fit_logistic(x: np.ndarray, y: np.ndarray, pull: float = 0.05) -> np.ndarray:
    """Bias and weights of a logistic regression of y (0 or 1); `pull` draws the weights of the scaled columns to 0."""
    scale = x.std(0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    ones = np.column_stack([np.ones(len(x)), x / scale])
    ridge = np.array([1e-6, *[pull] * x.shape[1]])
    weights = np.zeros(ones.shape[1])
    loss = lambda w: np.logaddexp(0, np.where(y > 0, -1, 1) * (ones @ w)).sum() + ridge @ (w * w) / 2
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(ones @ weights, -30, 30)))
        slope = (ones * (p * (1 - p))[:, None]).T @ ones + np.diag(ridge)
        step = np.linalg.solve(slope, ones.T @ (y - p) - ridge * weights)
        # A full step can overshoot where the curve is flat.
        while abs(step).max() >= 1e-6 and loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if abs(step).max() < 1e-6:
            break
    return weights / np.array([1.0, *scale])
