"""Tables kept current by merges that read and rewrite only the parts they touch.

Rows lie in buckets by a hash of their key. A merge writes new copies of the buckets its keys fall into,
then a commit record that names them. Readers take the newest committed copy of every bucket, so a merge
is seen whole or not at all, and its work grows with what it touches. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.sources.store import read_or_none

_COMMITS = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType()),
                         T.StructField("merge_id", T.StringType()), T.StructField("buckets", T.ArrayType(T.IntegerType()))])


def bucket_of(keys: list[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), buckets).cast("int")


class BucketedTable:
    """A table of the given schema and key columns; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], buckets: int = 64):
        self.spark, self.path, self.schema, self.keys, self.buckets = spark, path.rstrip("/"), schema, keys, buckets

    def commits(self) -> DataFrame:
        """version, folder, merge_id and touched buckets of every finished merge."""
        found = read_or_none(self.spark, f"{self.path}/_commits", _COMMITS)
        return self.spark.createDataFrame([], _COMMITS) if found is None else found

    def version(self) -> int:
        """Number of finished merges."""
        return self.commits().agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Current rows, of all buckets or of some."""
        newest = (self.commits().select("version", "folder", F.explode("buckets").alias("bucket"))
                  .groupBy("bucket").agg(F.max_by("folder", "version").alias("folder")))
        if buckets is not None:
            newest = newest.where(F.col("bucket").isin(buckets))
        # At most one row per bucket.
        folders: dict[str, list[int]] = {}
        for row in newest.collect():
            folders.setdefault(row["folder"], []).append(row["bucket"])
        stored = self.spark.read.schema(T.StructType(self.schema.fields + [T.StructField("bucket", T.IntegerType())]))
        parts = [stored.parquet(f"{self.path}/{folder}").where(F.col("bucket").isin(held)).drop("bucket") for folder, held in sorted(folders.items())]
        return reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], self.schema)

    def touched(self, *changes: DataFrame) -> list[int]:
        """The buckets that the keys of the changes fall into."""
        found = reduce(DataFrame.union, [rows.select(bucket_of(self.keys, self.buckets).alias("bucket")) for rows in changes])
        return sorted(row["bucket"] for row in found.distinct().collect())

    def merge(self, merge_id: str, touched: list[int], update: Callable[[], DataFrame]) -> None:
        """Replace all rows of the touched buckets by those of `update`."""
        version, folder = self.version() + 1, f"v={uuid.uuid4().hex}"
        placed = update().select(*self.schema.names, bucket_of(self.keys, self.buckets).alias("bucket"))
        placed.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/{folder}")
        (self.spark.createDataFrame([(version, folder, merge_id, touched)], _COMMITS).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/_commits"))
