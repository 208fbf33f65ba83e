"""Keeping the interaction table current by merging batches instead of rebuilding.

Visits, reviews and interactions lie in the same hash buckets of their (traveler, destination) pair. Every
batch is appended to the stored rows, and the interactions of the buckets it touches are worked out from the
rows of those buckets alone. Since interactions count rows equal in every column once, merging a batch twice
changes nothing, and a merge that stops half-way leaves the table as it was until it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.operators.interactions import PAIR, user_destination_interactions
from wayfarer.sources.buckets import BucketedTable, bucket_of
from wayfarer.sources.tables import REVIEWS, VISIT_HISTORY, conform

INTERACTIONS_SCHEMA = T.StructType([
    T.StructField("UserID", T.LongType()), T.StructField("DestinationID", T.LongType()),
    T.StructField("AvgInteractionRating", T.DoubleType()), T.StructField("InteractionCount", T.LongType()),
    T.StructField("InteractionScore", T.DoubleType())])


def interactions_table(spark: SparkSession, table_path: str) -> BucketedTable:
    return BucketedTable(spark, table_path, INTERACTIONS_SCHEMA, PAIR)


def current_version(spark: SparkSession, table_path: str) -> int:
    """Number of merges so far."""
    return interactions_table(spark, table_path).version()


def read_interactions(spark: SparkSession, table_path: str) -> DataFrame:
    return interactions_table(spark, table_path).read()


def _append(rows: DataFrame, path: str, buckets: int) -> None:
    """Add the rows that name a pair, by bucket."""
    named = rows.dropna(subset=PAIR).withColumn("bucket", bucket_of(PAIR, buckets))
    named.repartition("bucket").write.mode("append").partitionBy("bucket").parquet(path)


def merge_batch(spark: SparkSession, table_path: str, rows_path: str, batch_id: str,
                visits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Merge one batch of raw visit and review rows into the interaction table; returns the new table."""
    table = interactions_table(spark, table_path)
    batch = {"visits": conform(visits, VISIT_HISTORY), "reviews": conform(reviews, REVIEWS)}
    for name, rows in batch.items():
        _append(rows, f"{rows_path}/{name}", table.buckets)
    touched = table.touched(*(rows.dropna(subset=PAIR) for rows in batch.values()))

    def stored(name: str) -> DataFrame:
        schema = T.StructType(batch[name].schema.fields + [T.StructField("bucket", T.IntegerType())])
        return spark.read.schema(schema).parquet(f"{rows_path}/{name}").where(F.col("bucket").isin(touched)).drop("bucket")

    table.merge(str(batch_id), touched, lambda: user_destination_interactions(stored("visits"), stored("reviews")))
    return table.read()
