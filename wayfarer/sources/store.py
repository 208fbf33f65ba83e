"""Storage of what jobs produce: releases of whole runs, and batches of streams.

A release holds all tables and models of one run. They are written below `<base>/runs/<run>`, each as a
plain folder, and a manifest that names them all is written last. Readers go by manifests, so they see a
release whole or not at all: a run that stops half-way changes nothing for them, and a rerun takes the
place of the run before it at once. Older releases stay readable by name.

Stream batches are written the same way (one folder per batch and run, plus a commit record), so a batch
replayed after a restart is counted once. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = T.StructType([T.StructField("run", T.StringType()), T.StructField("finished_ns", T.LongType()),
                          T.StructField("tables", T.MapType(T.StringType(), T.StringType()))])
_BATCH_COMMITS = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("run", T.StringType())])
_TIMES = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _new_run() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def read_or_none(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


class Release:
    """The tables and models of one run: written by the run until `finish`, then only read."""

    def __init__(self, spark: SparkSession, base: str, run: str, tables: dict[str, str]):
        self.spark, self.base, self.run, self.tables = spark, base, run, tables

    @property
    def folder(self) -> str:
        return f"{self.base}/runs/{self.run}"

    def path(self, name: str) -> str:
        """The folder of a stored table or model."""
        if name not in self.tables:
            raise FileNotFoundError(f"release {self.run} of {self.base} has no {name!r}")
        return f"{self.folder}/{name}"

    def add(self, name: str, fmt: str) -> str:
        """A new folder for a table or model that the caller writes."""
        if name in self.tables:
            raise ValueError(f"{name!r} is already part of release {self.run}")
        self.tables[name] = fmt
        return self.path(name)

    def write(self, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
        """Store a table and read it back; CSV gets a header row and keeps strings exactly as they
        are, and text formats keep timestamps to the microsecond."""
        writer = df.write.mode("errorifexists").option("timestampNTZFormat", _TIMES.replace("[", "").replace("]", ""))
        if fmt == "csv":
            writer = (writer.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
                      .option("ignoreTrailingWhiteSpace", False))
        writer.format(fmt).save(self.add(name, fmt))
        return self.table(name, df.schema)

    def table(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """A stored table; text formats need the schema."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        if self.tables.get(name) == "csv":
            reader = reader.option("header", True).option("escape", '"')
        return reader.option("timestampNTZFormat", _TIMES).format(self.tables.get(name, "parquet")).load(self.path(name))

    def finish(self) -> Release:
        """Make the release visible to readers."""
        (self.spark.createDataFrame([(self.run, time.time_ns(), self.tables)], _MANIFEST).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.base}/manifests/{self.run}"))
        return self


def begin(spark: SparkSession, base: str) -> Release:
    """A new, empty release below `base`."""
    return Release(spark, base.rstrip("/"), _new_run(), {})


def releases(spark: SparkSession, base: str) -> DataFrame:
    """run, finished_ns and tables (name to format) of every finished release."""
    found = read_or_none(spark, f"{base.rstrip('/')}/manifests/*", _MANIFEST)
    return spark.createDataFrame([], _MANIFEST) if found is None else found


def release(spark: SparkSession, base: str, run: str | None = None) -> Release:
    """A finished release: the named one, or the newest."""
    known = releases(spark, base)
    chosen = known.orderBy(F.desc("finished_ns"), F.desc("run")) if run is None else known.where(F.col("run") == run)
    row = chosen.first()
    if row is None:
        raise FileNotFoundError(f"no finished release{'' if run is None else ' ' + run} in {base}")
    return Release(spark, base.rstrip("/"), row["run"], row["tables"])


def write_table(df: DataFrame, base: str, name: str, fmt: str = "parquet") -> str:
    """Store a single table as a release of its own and return its folder."""
    one = begin(df.sparkSession, base)
    one.write(df, name, fmt)
    return one.finish().path(name)


def read_stored(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A table of the newest release."""
    return release(spark, base).table(name)


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one stream batch under base/batch_id=N/run=R and commit it."""
    run = _new_run()
    df.write.mode("errorifexists").parquet(f"{base.rstrip('/')}/batch_id={batch_id}/run={run}")
    (df.sparkSession.createDataFrame([(int(batch_id), run)], _BATCH_COMMITS).coalesce(1)
     .write.mode("append").parquet(f"{base.rstrip('/')}/_commits"))


def read_batches(spark: SparkSession, base: str, schema: T.StructType) -> DataFrame:
    """Rows of all committed batches (one committed run per batch), with a batch_id column."""
    full = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType()),
                                         T.StructField("run", T.StringType())])
    commits = read_or_none(spark, f"{base.rstrip('/')}/_commits", _BATCH_COMMITS)
    data = read_or_none(spark, base, full) if commits is not None else None
    if commits is None or data is None:
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    chosen = commits.groupBy("batch_id").agg(F.min("run").alias("run"))
    return data.join(chosen, ["batch_id", "run"], "left_semi").drop("run")
