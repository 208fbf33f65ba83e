"""The traveler-destination matrix, its rank-k factors and collaborative scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.operators.blocks import blocked_top_k
from wayfarer.operators.factors import SvdResult, truncated_svd
from wayfarer.operators.ranking import dense_index
from wayfarer.session import ensure_checkpoint_dir

MAX_RANK = 50


def user_item_matrix(interactions: DataFrame) -> DataFrame:
    """Scored pairs with dense 0-based row (user) and column (destination) indices."""
    ensure_checkpoint_dir(interactions.sparkSession)
    scored = interactions.where(F.col("InteractionScore").isNotNull()).select(
        "UserID", "DestinationID", "InteractionScore").checkpoint(eager=True)
    users = dense_index(scored, "UserID", "user_idx")
    items = dense_index(scored, "DestinationID", "item_idx")
    return (scored.join(users, "UserID").join(items, "DestinationID")
            .select("UserID", "DestinationID", "InteractionScore", "user_idx", "item_idx"))


def matrix_rank(n_users: int, n_items: int, max_rank: int = MAX_RANK) -> int:
    """k = min(max_rank, min(rows, columns) - 1)."""
    return min(max_rank, min(n_users, n_items) - 1)


def factorize(matrix: DataFrame, exact: bool = True, max_rank: int = MAX_RANK, **kwargs) -> SvdResult:
    """Rank-k SVD of the matrix; factor tables keyed by UserID and DestinationID."""
    ensure_checkpoint_dir(matrix.sparkSession)
    matrix = matrix.checkpoint(eager=True)
    sizes = matrix.agg(F.max("user_idx").alias("u"), F.max("item_idx").alias("i")).first()
    n_users = 0 if sizes["u"] is None else int(sizes["u"]) + 1
    n_items = 0 if sizes["i"] is None else int(sizes["i"]) + 1
    k = matrix_rank(n_users, n_items, max_rank)
    cells = matrix.select("user_idx", "item_idx", F.col("InteractionScore").alias("value"))
    res = truncated_svd(cells, n_users, n_items, k, exact=exact, **kwargs)
    if res.item_factors is not None:
        item_ids = matrix.select("item_idx", "DestinationID").distinct()
        user_ids = matrix.select("user_idx", "UserID").distinct()
        res.item_factors = res.item_factors.join(item_ids, "item_idx").select("DestinationID", "item_idx", "v")
        res.user_factors = res.user_factors.join(user_ids, "user_idx").select("UserID", "user_idx", "f")
    return res


def fold_in(scores: DataFrame, res: SvdResult) -> SvdResult:
    """The factors with the travelers of `scores` (UserID, DestinationID, InteractionScore) in place of the fitted ones.

    A traveler's factors are their scores times the item factors, which gives a fitted traveler their own
    factors again. Scores of other destinations count nothing, and travelers with no other scores are left
    out. Directions too weak to be told from rounding are dropped."""
    if res.item_factors is None:
        return res
    live = sum(value >= 1e-6 * res.singular_values[0] for value in res.singular_values)
    items = res.item_factors.withColumn("v", F.slice("v", 1, live))
    sums = [F.sum(F.col("InteractionScore") * F.get("v", F.lit(i))) for i in range(live)]
    users = (scores.where("InteractionScore is not null and UserID is not null").join(items, "DestinationID")
             .groupBy("UserID").agg(F.array(*sums).alias("f")))
    return SvdResult(live, res.n_users, res.n_items, res.singular_values[:live], items, users, res.iterations)


def reconstruction_error(matrix: DataFrame, res: SvdResult) -> DataFrame:
    """users, items, k, ||A||_F and ||A - A_k||_F = sqrt(||A||^2 - sum of top-k sigma^2)."""
    spark = matrix.sparkSession
    fro2 = matrix.agg(F.sum(F.col("InteractionScore") * F.col("InteractionScore"))).first()[0] or 0.0
    kept = float(sum(s * s for s in res.singular_values))
    residual = max(fro2 - kept, 0.0) ** 0.5
    return spark.createDataFrame([(res.n_users, res.n_items, int(res.k), float(fro2) ** 0.5, float(residual))],
                                 "users bigint, items bigint, k int, frobenius_norm double, residual_norm double")


def singular_values(spark, res: SvdResult) -> DataFrame:
    return spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(res.singular_values)],
                                 "i int, singular_value double")


def collaborative_top_k(res: SvdResult, interactions: DataFrame, k: int, users: DataFrame | None = None,
                        block_rows: int = 2048) -> DataFrame:
    """Per traveler of the matrix (or only `users`): the k unvisited matrix destinations with the
    highest factor score. Pairs in `interactions` (null scores included) count as visited.
    Returns (UserID, rank, DestinationID, CFScore)."""
    if res.user_factors is None:
        spark = interactions.sparkSession
        return spark.createDataFrame([], "UserID bigint, rank int, DestinationID bigint, CFScore double")
    left = res.user_factors.select(F.col("UserID").alias("lid"), F.col("f").alias("lv"))
    if users is not None:
        left = left.join(users.select(F.col("UserID").alias("lid")).distinct(), "lid", "left_semi")
    right = res.item_factors.select(F.col("DestinationID").alias("rid"), F.col("v").alias("rv"))
    visited = interactions.select(F.col("UserID").alias("lid"), F.col("DestinationID").alias("rid")).where(
        F.col("lid").isNotNull() & F.col("rid").isNotNull())
    top = blocked_top_k(left, right, k, skip_pairs=visited, block_rows=block_rows)
    return top.select(F.col("lid").alias("UserID"), "rank", F.col("rid").alias("DestinationID"),
                      F.col("score").alias("CFScore"))
