"""Destinations that share visitors.

Destinations are dealt into groups, each packed into one row with all of its visitors. Every two groups meet in
one task, which counts the visitors that their destinations have in common and keeps only the best of each. So the
many pairs of destinations that someone visited are never shuffled or stored, and no task holds more than two groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.ranking import top_k_per_group
from wayfarer.session import ship_package

GROUP = 1 << 22  # visitors of all destinations of a group, about
SHARE = 1 << 22  # pairs of destinations of one traveler that are counted at once, about

_SCALE = 10**9  # overlaps are compared rounded to nine decimals


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All visits of a group in one row, by traveler."""
    held = [[column.to_numpy() for column in batch.columns] for batch in batches if batch.num_rows]
    if held:
        users, places = (np.concatenate(parts) for parts in zip(*held))
        order = np.argsort(users, kind="stable")
        yield pa.record_batch([pa.array([users[order].tobytes()], pa.binary()), pa.array([places[order].tobytes()], pa.binary())], ["users", "places"])


def _shared(users: np.ndarray, seeds: np.ndarray, others: np.ndarray, places: np.ndarray, k: int, share: int) -> Iterator[pa.RecordBatch]:
    """For every seed, the k places with the highest overlap; both sides hold one entry per visitor, sorted by traveler."""
    low = np.searchsorted(others, users)
    width = np.searchsorted(others, users, "right") - low
    order = np.argsort(seeds, kind="stable")
    low, width = low[order], width[order]
    seeds, first, seed, seed_visitors = np.unique(seeds[order], return_index=True, return_inverse=True, return_counts=True)
    places, place, place_visitors = np.unique(places, return_inverse=True, return_counts=True)
    before = (np.cumsum(width) - width)[first]
    cuts = first[np.flatnonzero(np.diff(before // share)) + 1]
    for start, end in zip([0, *cuts], [*cuts, len(low)]):
        n = width[start:end]
        at = np.repeat(low[start:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
        pair, shared = np.unique(np.repeat(seed[start:end], n) * len(places) + place[at], return_counts=True)
        one, other = np.divmod(pair, len(places))
        apart = seeds[one] != places[other]
        one, other, shared = one[apart], other[apart], shared[apart]
        overlap = shared / (seed_visitors[one] + place_visitors[other] - shared)
        # By seed, then falling overlap, then place, in which order they are already.
        best = np.argsort((one + 1) * (_SCALE + 1) - np.floor(overlap * _SCALE + 0.5).astype(np.int64), kind="stable")
        best = best[np.arange(len(best)) - np.searchsorted(one, one) < k]
        yield pa.record_batch([seeds[one[best]], places[other[best]], shared[best], overlap[best]],
                              ["SeedID", "DestinationID", "shared_visitors", "overlap"])


def also_visited(visits: DataFrame, destinations: DataFrame, k: int = 10, share: int = SHARE, group: int = GROUP) -> DataFrame:
    """For every destination, the k others with the most visitors in common, measured against the visitors of either.

    Visitors are counted once however often they came, and only for known destinations."""
    ship_package(visits.sparkSession)
    pairs = (visits.select("UserID", "DestinationID").dropna().distinct()
             .join(destinations.select("DestinationID"), "DestinationID", "left_semi").select("UserID", "DestinationID").checkpoint())
    cores = visits.sparkSession.sparkContext.defaultParallelism
    groups = max(math.ceil(math.sqrt(2 * cores)), -(-pairs.count() // group))
    packed = (pairs.repartitionById(groups, F.pmod(F.xxhash64("DestinationID"), groups).cast("int"))
              .mapInArrow(_pack, "users binary, places binary").checkpoint())

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                yield from _shared(*(np.frombuffer(value.as_buffer(), np.int64) for value in row), k, share)

    # Every task reads two groups where they are stored.
    found = (packed.crossJoin(packed.toDF("others", "others_places").hint("shuffle_replicate_nl"))
             .mapInArrow(meet, "SeedID long, DestinationID long, shared_visitors long, overlap double"))
    return top_k_per_group(found, ["SeedID"], "overlap", k).select("SeedID", "rank", "DestinationID", "shared_visitors", "overlap")
