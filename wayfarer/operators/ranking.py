"""Ranking primitives: per-group top-k, global top-k and distributed global numbering.

Per-group top-k filters the row number on a literal bound, which lets Spark insert a
partial `WindowGroupLimit` before the shuffle, so a hot group never ships more than k
rows per input partition. Global numbering never funnels a table through one task: it
sorts with Spark's range partitioner, fixes that layout with a reliable checkpoint, and
adds per-partition offsets (one small row per partition on the driver).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.columns import rank_key
from wayfarer.session import ensure_checkpoint_dir


def top_k_per_group(df: DataFrame, group_cols: list[str], score_col: str, k: int,
                    id_col: str = "DestinationID", places: int = 9, rank_col: str = "rank",
                    limit_col: str | Column | None = None) -> DataFrame:
    """Keep the k best rows per group: score rounded to `places` descending, then id ascending.

    `limit_col` optionally cuts each group further to its own length (at most k)."""
    w = Window.partitionBy(*group_cols).orderBy(rank_key(F.col(score_col), places).desc(),
                                                F.col(id_col).asc())
    ranked = df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(int(k)))
    if limit_col is not None:
        lim = F.col(limit_col) if isinstance(limit_col, str) else limit_col
        ranked = ranked.where(F.col(rank_col) <= lim)
    return ranked.withColumn(rank_col, F.col(rank_col).cast("int"))


def top_k(df: DataFrame, score_col: str, k: int, id_col: str = "DestinationID", places: int = 9,
          rank_col: str = "rank") -> DataFrame:
    """The k best rows of a whole table (a distributed take-ordered), numbered 1..k."""
    order = [rank_key(F.col(score_col), places).desc(), F.col(id_col).asc()]
    best = df.orderBy(*order).limit(int(k))
    # At most k rows remain, so numbering them in one window is bounded.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_position(df: DataFrame, order_cols: list[Column], position_col: str = "position",
                    base: int = 1) -> DataFrame:
    """Number all rows of `df` in the given order (base, base+1, ...), without a global window."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_cols).checkpoint(eager=True)
    tagged = (ordered.withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    counts = {r["_pid"]: r["count"] for r in tagged.groupBy("_pid").count().collect()}
    offsets, running = [], 0
    for pid in sorted(counts):
        offsets.append((pid, running))
        running += counts[pid]
    if not offsets:
        return tagged.drop("_pid", "_mid").withColumn(position_col, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for pid, off in offsets for x in (F.lit(pid), F.lit(off))])
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = tagged.withColumn(position_col, (offset_map[F.col("_pid")] + within + F.lit(base)).cast("bigint"))
    return out.drop("_pid", "_mid")


def dense_index(df: DataFrame, col: str, index_col: str) -> DataFrame:
    """Distinct non-null values of `col` with their 0-based position in ascending order."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return global_position(values, [F.col(col).asc()], index_col, base=0)


def rank_within_group(df: DataFrame, group_col: str, order_cols: list[Column], rank_col: str) -> DataFrame:
    """Number rows 1.. within each group in the given order, safe for very large groups.

    A global position over (group, order) minus the group's first position gives the rank;
    the group minimum is a partial aggregate, so a hot group is never sorted in one task."""
    keyed = global_position(df, [F.col(group_col).asc()] + order_cols, "_gpos", base=0)
    starts = keyed.groupBy(group_col).agg(F.min("_gpos").alias("_start"))
    return (keyed.join(starts, group_col)
            .withColumn(rank_col, (F.col("_gpos") - F.col("_start") + 1).cast("bigint"))
            .drop("_gpos", "_start"))
