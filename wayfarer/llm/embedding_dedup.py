"""Near-duplicate vectors by products of int8 tiles.

Vectors are scaled to length 1 and rounded to int8, and each keeps the length of what rounding took
away. The product of two rounded vectors then lies within a known distance of their cosine. Tiles of
vectors are multiplied in int8, and only pairs that may reach the threshold are worked out in full
precision. Equal vectors count as one with a number of copies. Every two tiles meet once, so the
work grows with the square of the number of different vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import materialize
from wayfarer.llm.components import components
from wayfarer.session import ship_package

TILE = 8192  # vectors in a tile, about
STRIP = 1024  # rows of a tile multiplied at once
ROUNDING = 1e-6  # more than single precision can add to a product


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 rows, the step of each row, and the length of its rounding error."""
    step = np.abs(vectors).max(1) / 127
    rounded = np.rint(vectors / step[:, None]).astype(np.int8)
    return rounded, step, np.linalg.norm(vectors - rounded * step[:, None], axis=1)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows whose cosine in double precision is at least the threshold, by left index.

    With errors e and f, the cosine exceeds the rounded product by e + f + e * f at most."""
    left, right = (rows / np.linalg.norm(rows, axis=1, keepdims=True) for rows in (left.astype(float), right.astype(float)))
    (a, a_step, a_error), (b, b_step, b_error) = quantise(left), quantise(right)
    b_wide, b_step, widest = b.astype(np.float32).T, b_step.astype(np.float32), b_error.max()
    # Sums of int8 products stay exact in single precision up to 1,000 dimensions.
    least = ((threshold - a_error - widest - a_error * widest - ROUNDING) / a_step).astype(np.float32)
    found = []
    for at in range(0, len(a), STRIP):
        product = a[at : at + STRIP].astype(np.float32) @ b_wide
        product *= b_step
        i, j = np.nonzero(product >= least[at : at + STRIP, None])
        for part in range(0, len(i), 1 << 18):
            x, y = i[part : part + (1 << 18)] + at, j[part : part + (1 << 18)]
            sure = np.einsum("ij,ij->i", left[x], right[y]) >= threshold
            found.append((x[sure], y[sure]))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))


def _spanning(i: np.ndarray, j: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Few of the pairs, sorted by i, that connect the same items as all of them."""
    label, out = np.arange(size), []
    starts = np.flatnonzero(np.diff(i, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(i)]):
        roots, first = np.unique(label[j[start:end]], return_index=True)
        out.append(start + first)
        if len(roots) > 1:
            label[np.isin(label, roots)] = roots[0]
    chosen = np.concatenate(out) if out else np.zeros(0, int)
    return i[chosen], j[chosen]


LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, tile: int = TILE) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, embedding).

    n_links counts the other rows with a cosine of at least the threshold; component_id is the
    smallest vec_id reachable over such links, and a row is kept if that is its own. Vectors that are
    null, empty, zero, or hold a null or non-finite number link with nothing, and vectors of different
    lengths don't link either. Other columns are ignored, and repeated rows link like any copies."""
    ship_package(vectors.sparkSession)
    e = F.col("embedding")
    usable = (F.size(e) > 0) & F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(e, lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    key = [F.xxhash64("embedding").alias("key"), F.xxhash64(F.lit(1), "embedding").alias("key2")]
    good = rows.where("usable").select("vec_id", "embedding", *key)
    distinct = good.groupBy("key", "key2").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    nodes = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")

    sizes = {row["length"]: row["n"] for row in nodes.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("n")).collect()}
    tiles = F.create_map(*[F.lit(x) for length, n in sizes.items() for x in (length, -(-n // tile))]) if sizes else F.create_map(F.lit(0), F.lit(1))
    dealt = (nodes.select("node", "copies", "embedding", F.size("embedding").alias("length"))
             .withColumn("tiles", F.element_at(tiles, F.col("length"))).withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    pairs = dealt.select("length", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "node", "copies", "embedding")

    def compare(table: pa.Table) -> pa.Table:
        node, copies, of = (table[name].to_numpy() for name in ("node", "copies", "tile"))
        matrix, same = _matrix(table["embedding"]), table["low"][0] == table["high"][0]
        left = np.flatnonzero(of == table["low"][0].as_py())
        right = left if same else np.flatnonzero(of == table["high"][0].as_py())
        if not len(left) or not len(right):
            return LINKS.empty_table()
        i, j = close_pairs(matrix[left], matrix[right], threshold)
        if same:
            i, j = i[i < j], j[i < j]
        a, b = left[i], right[j]
        links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
        linked = np.flatnonzero(links)
        x, y = _spanning(a, b, len(node))
        return pa.table([np.concatenate([node[linked], node[x]]), pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(node[y], pa.int64())]),
                         np.concatenate([links[linked], np.zeros(len(x))]).astype(np.int64)], schema=LINKS)

    found = materialize(pairs.groupBy("length", "low", "high").applyInArrow(compare, "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    rooted = materialize(nodes.drop("embedding").join(counts, "node", "left").join(components(found.where("b is not null")), "node", "left")
                         .withColumn("root", F.coalesce("root", "node")), "vector-roots")
    named = rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    linked = good.drop("embedding").join(named, ["key", "key2"]).select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
