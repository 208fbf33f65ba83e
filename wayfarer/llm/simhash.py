"""SimHash near-duplicates by multi-index hashing.

A fingerprint is cut into segments, one more than half the allowed distance. If two fingerprints
are close enough, some segment differs by one bit at most. So each fingerprint looks up its own
segment values, and those with one more bit set, in a table of all segment values, and only what it
meets there is compared in full. The work grows with the number of different fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.common import materialize
from wayfarer.llm.components import components

BITS = 64
AT_ONCE = 1 << 16  # shingles whose bits are counted together


def fingerprint_of(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer.

    Bit i is set if it is set in over half of the XXH64 hashes of all runs of `shingle` words, A-Z
    lower-cased. A shorter text is one run; a text without words gives 0."""
    words = text.lower().split()  # of bytes: only ASCII letters and white space count
    if not words:
        return 0
    runs = [b" ".join(words)] if len(words) < shingle else map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, 42) for run in runs), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), AT_ONCE):
        part = hashes[at : at + AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of each whole text; null counts as an empty text."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(one.as_py() or b"", shingle) for one in texts], pa.int64())

    return simhash(text.cast("binary"))


def close_pairs(prints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b) of different values of `prints` (one column, fingerprint) that differ in at most
    max_distance bits. A pair may come more than once."""
    known = prints.select("fingerprint").distinct()
    n = max_distance // 2 + 1
    edges = [BITS * i // n for i in range(n + 1)]
    segments = F.array(*[
        F.struct(F.lit(i).alias("segment"), F.lit(high - low).alias("width"),
                 F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1 if high - low < BITS else -1)).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))])
    table = known.select("fingerprint", F.inline(segments))
    near = F.expr("concat(array(value), filter(transform(sequence(0, width - 1), i -> value | shiftleft(1L, i)), v -> v <> value))")
    probes = table.select(F.col("fingerprint").alias("a"), "segment", F.explode(near).alias("value"))
    met = probes.join(table.withColumnRenamed("fingerprint", "b"), ["segment", "value"])
    return met.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).select("a", "b")


def near_duplicate_groups(signed: DataFrame, max_distance: int = 3) -> DataFrame:
    """Each different fingerprint of `signed` (doc_id, fingerprint), with `component_id`: the smallest
    doc_id of all rows reachable over links of at most max_distance bits.

    Equal texts share one fingerprint, so a group of copies is a single node however large it is.
    Null ids are linked but never name a group, unless it has no other."""
    prints = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = components(close_pairs(signed, max_distance)).withColumnRenamed("node", "fingerprint")
    rooted = materialize(prints.join(linked, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "roots")
    return rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select("fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id of every row of `docs` (doc_id, text); other columns are ignored.

    An empty table gives no rows; repeated rows are each returned."""
    signed = materialize(docs.select("doc_id", fingerprint(docs["text"], shingle).alias("fingerprint")), "fingerprints")
    return signed.join(near_duplicate_groups(signed, max_distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3) -> DataFrame:
    """`docs` with one row of each near-duplicate group: that with the smallest doc_id, and one of its repeats.

    Columns stay as they are. Rows whose id is null stay only if no row of their group has one."""
    names = docs.columns
    row, mark = "_row", "_fingerprint"
    while {row, mark} & set(names):
        row, mark = row + "_", mark + "_"
    stored = materialize(docs.select("*", F.monotonically_increasing_id().alias(row), fingerprint(docs["text"], shingle).alias(mark)),
                         "fingerprinted")
    signed = stored.select("doc_id", F.col(mark).alias("fingerprint"), F.col(row).alias("row"))
    groups = near_duplicate_groups(signed, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    # Reduced to one row for each fingerprint before the groups are joined on.
    kept = (signed.groupBy("fingerprint").agg(first.alias("first")).join(groups, "fingerprint")
            .groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint"))).agg(F.min("first").alias("first"))
            .select(F.col("first.row").alias(row)))
    return stored.join(kept, row, "left_semi").select(*names)
