"""Packing of tokenized documents into training sequences of even attention cost.

Attention within a document costs a linear and a quadratic part of its length. Documents are taken
from the longest down, and each goes to the sequence that has cost least so far and still has room
for it. What fits nowhere whole is cut. So sequences fill up completely and take similar time.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wayfarer.llm.common import portions, split_words

END = 2  # the id that ends every document
LENGTH = 4096
WINDOW = 256  # sequences that are filled together
QUADRATIC = 1 / 4096  # cost of a pair of tokens in a document, against 1 for a token
REMEMBERED = 300_000  # words whose ids a worker keeps

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
PLAIN = re.compile(f"[!-~{LETTERS}]+")
PIECES = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
# Byte-level vocabularies write bytes that don't print as the characters from 256 on.
_PRINTED = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
AS_CHARACTERS = dict(zip((b for b in range(256) if b not in _PRINTED), range(256, 512)))


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that drops white space, so that each word can be
    tokenized once and its ids used wherever it returns.

    Words of Western letters and ASCII signs are split and handed to the vocabulary directly, which
    gives the same ids in a fraction of the time; all others take the tokenizer's full way."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.full = Tokenizer.from_file(path)
        self.vocabulary = self.full.model
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        if (ids := self.pieces.get(piece)) is None:
            tokens = self.vocabulary.tokenize(piece.encode().decode("latin-1").translate(AS_CHARACTERS))
            ids = self.pieces[piece] = np.array([token.id for token in tokens], "<u4").tobytes()
        return ids

    def _learn(self, words: list[str]) -> None:
        """Make sure that the ids of all the words are known, forgetting others when there are too many."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.pieces.clear()
        rest = []
        for word in words:
            if word in self.known:
                continue
            if PLAIN.fullmatch(word) and "<|" not in word:
                self.known[word] = b"".join([self._piece(piece) for piece in PIECES.findall(word.lower())])
            else:
                rest.append(word)
        for word, found in zip(rest, self.full.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after another, END after each text; and each text's number of ids."""
        words = split_words(texts)
        vocabulary = words.vocabulary.to_pylist()
        self._learn(vocabulary)
        ids = [self.known[word] for word in vocabulary]
        # One more word at the end of each text: END itself.
        ids.append(np.array([END], "<u4").tobytes())
        per_text = np.bincount(words.rows, minlength=words.n_rows)
        codes = np.full(len(words.codes) + words.n_rows, len(vocabulary))
        codes[np.arange(len(words.codes)) + words.rows] = words.codes
        sizes = np.array([len(one) // 4 for one in ids])
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        ends = np.cumsum(lengths)
        flat = np.frombuffer(b"".join(ids), "<u4")
        out = flat[np.repeat(starts[codes] - (ends - lengths), lengths) + np.arange(lengths.sum())]
        last = np.cumsum(per_text + 1) - 1
        return out, np.diff(ends[last], prepend=0)


def fill(lengths: list[int], room: list[int]) -> list[tuple[int, int, int, int]]:
    """Deal pieces out to sequences: (piece, start, length, sequence) for each part, in dealing order.

    `room` is the space of each sequence. Each piece, the longest first, goes to the cheapest
    sequence with room for all of it. Where none has, the cheapest takes what it can hold and the
    rest is dealt like any other piece. What finds no space at all is not returned."""
    left, cost = list(room), [0.0] * len(room)
    todo = [(-length, i, 0) for i, length in enumerate(lengths) if length]
    heapq.heapify(todo)
    order = [(0.0, s) for s in range(len(room)) if room[s]]
    heapq.heapify(order)
    out = []
    while todo and order:
        size, piece, start = heapq.heappop(todo)
        size = -size
        passed = []
        while order and left[order[0][1]] < size:
            passed.append(heapq.heappop(order))
        if order:
            _, s = heapq.heappop(order)
        else:
            _, s = passed.pop(0)
        for one in passed:
            heapq.heappush(order, one)
        take = min(size, left[s])
        out.append((piece, start, take, s))
        left[s] -= take
        cost[s] += take + QUADRATIC * take * take
        if left[s]:
            heapq.heappush(order, (cost[s], s))
        if take < size:
            heapq.heappush(todo, (take - size, piece, start + take))
    return out


def _pack(tokenizer_path: str, length: int) -> callable:
    """The function that packs one partition's documents, a window of sequences at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = WordTokenizer(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 40
        # Pieces that wait: doc_id, start in the document, ids, the document's number of ids.
        waiting: list[tuple[int | None, int, np.ndarray, int]] = []
        tokens = 0

        def deal(room: list[int]) -> pa.RecordBatch:
            nonlocal waiting, tokens, sequence
            used = [0] * len(room)
            taken = [0] * len(waiting)
            rows = []
            for i, start, size, s in fill([len(piece[2]) for piece in waiting], room):
                doc_id, before, ids, total = waiting[i]
                rows.append((doc_id, before + start, size, total, sequence + s, used[s], ids[start : start + size].tobytes()))
                used[s] += size
                taken[i] += size
            waiting = [(d, before + t, ids[t:], total) for (d, before, ids, total), t in zip(waiting, taken) if t < len(ids)]
            tokens -= sum(used)
            sequence += len(room)
            columns = zip(*rows) if rows else [[]] * len(SCHEMA)
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, SCHEMA.types)], schema=SCHEMA)

        for batch in batches:
            for part in portions(batch):
                ids, sizes = tokenize(part["text"])
                for doc_id, one in zip(part["doc_id"].to_pylist(), np.split(ids, np.cumsum(sizes)[:-1])):
                    waiting.append((doc_id, 0, one, len(one)))
                    tokens += len(one)
                    if tokens >= WINDOW * length:
                        yield deal([length] * (tokens // length))
        if tokens:
            rest = tokens % length
            yield deal([length] * (tokens // length) + [1 << bit for bit in range(rest.bit_length()) if rest >> bit & 1])

    return pack


SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
COLUMNS = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH) -> DataFrame:
    """The pieces of all `docs` (doc_id, text) in sequences of `length` tokens.

    A document is its ids followed by END; a null text is empty, so it is END alone. A row holds a
    piece: where it starts in its document, its length, the document's number of ids, its sequence and
    offset there, and the ids themselves as little-endian unsigned 32-bit integers. Each partition
    packs its own rows, holding a window of sequences at a time. Only at its end are there shorter
    sequences, whose lengths are powers of two, so no sequence needs padding. Other columns are
    ignored, and repeated rows are packed like any other."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pack(tokenizer_path, length), COLUMNS)
