"""Different tokenizations of one text, sampled without replacement (subword regularization).

All ways to cut a text into vocabulary pieces form a lattice. Sampling k of them without replacement is
the same as adding Gumbel noise to every way's log-probability and taking the k largest. The noise need
not be drawn for every way: the largest noisy value of all ways that start alike has a known distribution,
so a best-first (A*) search draws it for such sets and opens the set with the highest one.
"""

from __future__ import annotations

import re
from bisect import bisect
from functools import lru_cache
from heapq import heappop, heappush
from itertools import accumulate
from math import exp, expm1, inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

CHUNK = re.compile("▁*[^▁]+|▁+")  # pieces don't reach over the start of a word
FIRST_BYTE = 3  # id of the piece for byte 0
ENDING = 8  # longest word ending whose places are kept in memory
ENDINGS = 100_000  # how many of them


class Place:
    """A place in a text: the pieces that may follow, each with its size, ids and log-weight together with
    all that may come after it, and the log of their sum."""

    __slots__ = ("ways", "total", "pieces", "sums")

    def __init__(self, ways: list[tuple[int, tuple[int, ...], float]]):
        self.ways, self.sums = ways, None
        top = max([way[2] for way in ways])
        self.total = top + log(sum([exp(way[2] - top) for way in ways])) if len(ways) > 1 else top

    def open(self) -> None:
        """Work out, when a cut first comes by, the pieces as size, ids, log-probability and the probability
        of all others together, and running sums of their probabilities to draw one by."""
        shares = [exp(way[2] - self.total) for way in self.ways]
        # A difference is exact enough but for a piece that takes nearly everything.
        self.pieces = [(size, ids, weight - self.total, 1 - share if share < 0.5 else sum(shares[:i]) + sum(shares[i + 1:]))
                       for i, ((size, ids, weight), share) in enumerate(zip(self.ways, shares))]
        self.sums = [*accumulate(shares[:-1]), inf]


class Lattice:
    """The pieces of a SentencePiece model as a lattice over any text.

    Merge models rank their pieces instead of giving probabilities; a piece of rank r counts 1 / r,
    raised to `sharpness`. A character that no piece holds is spelled in bytes."""

    def __init__(self, path: str, sharpness: float = 1.0):
        self.model = SentencePieceProcessor(model_file=path)
        self.weight: dict[str, tuple[int, float]] = {}
        for i in range(self.model.get_piece_size()):
            piece, rank = self.model.id_to_piece(i), 2 - self.model.get_score(i)
            # Merges that the model never makes have a rank beyond all others; a single character is no merge.
            if (rank < 1e8 or len(piece) == 1) and not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)):
                self.weight[piece] = i, -sharpness * log(min(rank, self.model.get_piece_size()))
        self.longest = max(map(len, self.weight))
        self.endings: dict[str, Place] = {}
        self.steps = lru_cache(30_000)(self._steps)

    def _steps(self, chunk: str) -> list[Place]:
        """The places of a chunk. A place depends only on the text after it, so short word endings are kept."""
        size, longest, weight, kept = len(chunk), self.longest, self.weight.get, self.endings
        if len(kept) > ENDINGS:
            kept.clear()
        steps: list = [None] * size
        below = [0.0] * (size + 1)
        for at in range(size - 1, -1, -1):
            ahead = chunk[at : at + longest]
            short = size - at <= ENDING
            if not (short and (place := kept.get(ahead))):
                ways = [(end, (one[0],), one[1] + below[at + end]) for end in range(1, len(ahead) + 1) if (one := weight(ahead[:end]))]
                if ahead[0] not in self.weight:
                    ways.append((1, tuple(FIRST_BYTE + byte for byte in ahead[0].encode()), -20.0 + below[at + 1]))
                place = Place(ways)
                if short:
                    kept[ahead] = place
            steps[at] = place
            below[at] = place.total
        return steps

    def sample(self, text: str, k: int, seed: int) -> list[tuple[list[int], float, float]]:
        """Up to k different cuts as (ids, log-probability, inclusion), the highest noisy value first.

        Inclusion is the probability that a cut is among those returned, given the first value left out.
        A text with k ways or fewer gives each of them, with inclusion 1."""
        noise = np.random.Generator(np.random.PCG64(seed & (1 << 64) - 1))
        places = []  # of the whole text, one chunk after the other
        for chunk in CHUNK.findall(self.model.normalize(text)):
            places += self.steps(chunk)
        # A set of cuts: its highest noisy value, a tie-break, the pieces that its cuts share, the place
        # after them, and the pieces that may follow there (None: all).
        heap = [(log(noise.standard_exponential()), 0, [], 0, None)]
        done, count = [], 1
        while heap and len(done) < k:
            value, _, shared, at, allowed = heappop(heap)
            # One cut of the set has this value. Draw it by its probability.
            pieces, draws = list(shared), noise.random(len(places) - at + 1).tolist()
            others = []  # pieces that remain at the place where the set parted from earlier cuts
            starts = [at]
            if allowed:
                shares = list(accumulate(exp(way[2]) for way in allowed))
                i = min(bisect(shares, draws.pop() * shares[-1]), len(allowed) - 1)
                others = allowed[:i] + allowed[i + 1:]
                pieces.append(allowed[i])
                at += allowed[i][0]
                starts.append(at)
            while at < len(places):
                place = places[at]
                if place.sums is None:
                    place.open()
                way = place.pieces[bisect(place.sums, draws.pop())]
                pieces.append(way)
                at += way[0]
                starts.append(at)
            log_p = np.cumsum([0.0, *(way[2] for way in pieces)])
            done.append((pieces, float(log_p[-1])))
            # The set's other cuts part from this one at some place. Those that part at one place are a set
            # again, whose highest value is a Gumbel value for their summed probability, below this one's.
            first = len(shared)
            rest = np.array([way[3] for way in pieces[first:]])
            if allowed:
                rest[0] = sum(exp(way[2]) for way in others)
            with np.errstate(divide="ignore"):
                mass = log_p[first:-1] + np.log(rest)
            highest = np.minimum(mass - np.log(np.exp(mass + value) + noise.standard_exponential(len(mass))), -value)
            for i in np.argsort(-highest, kind="stable")[: k + 1 - len(done)].tolist():
                if highest[i] > -inf:
                    left = others if allowed and i == 0 else [way for way in places[starts[i]].pieces if way is not pieces[first + i]]
                    heappush(heap, (-float(highest[i]), count, pieces[: first + i], starts[i], left))
                    count += 1
        limit = -heap[0][0] if heap else -inf
        return [([i for way in pieces for i in way[1]], log_p, -expm1(-exp(min(log_p - limit, 700.0)))) for pieces, log_p in done]


@lru_cache(2)
def _lattice(path: str, sharpness: float) -> Lattice:
    return Lattice(path, sharpness)


def sampled_segmentations(text: Column, model_path: str, key: list[Column], k: int = 4, sharpness: float = 1.0) -> Column:
    """k different tokenizations of each whole text: an array of structs of ids, log_prob and inclusion.

    `key` names the row and seeds its noise, so a row gets the same samples on every run, and rows with
    equal keys and texts get equal ones. A null text is empty and has one tokenization, without ids."""
    kind = pa.list_(pa.struct([("ids", pa.list_(pa.int32())), ("log_prob", pa.float64()), ("inclusion", pa.float64())]))

    def sample(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        lattice = _lattice(model_path, sharpness)
        return pa.array([[dict(zip(("ids", "log_prob", "inclusion"), one)) for one in lattice.sample(text or "", k, seed)]
                         for text, seed in zip(texts.to_pylist(), seeds.to_pylist())], kind)

    return F.arrow_udf(sample, "array<struct<ids: array<int>, log_prob: double, inclusion: double>>")(text, F.xxhash64(*key))


def decode(ids: Column, model_path: str) -> Column:
    """The text of each array of ids; null gives null."""
    def join(rows: pa.Array) -> pa.Array:
        model = _lattice(model_path, 1.0).model
        return pa.array([None if row is None else model.decode(row) for row in rows.to_pylist()], pa.string())

    return F.arrow_udf(join, "string")(ids)
