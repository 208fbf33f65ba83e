"""Declared schemas of the raw input tables and readers that apply them.

Tables are read by name from a folder holding one Parquet file (or folder) per table.
Columns are selected by name and cast to the declared type, so a reader never depends
on schema inference and never reads columns it does not need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DESTINATIONS = T.StructType([
    T.StructField("DestinationID", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("State", T.StringType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Popularity", T.DoubleType()),
    T.StructField("BestTimeToVisit", T.StringType()),
])

TRAVELERS = T.StructType([
    T.StructField("UserID", T.LongType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Email", T.StringType()),
    T.StructField("Preferences", T.StringType()),
    T.StructField("Gender", T.StringType()),
    T.StructField("NumberOfAdults", T.LongType()),
    T.StructField("NumberOfChildren", T.LongType()),
])

VISIT_HISTORY = T.StructType([
    T.StructField("HistoryID", T.LongType()),
    T.StructField("UserID", T.LongType()),
    T.StructField("DestinationID", T.LongType()),
    T.StructField("VisitDate", T.StringType()),
    T.StructField("ExperienceRating", T.DoubleType()),
])

REVIEWS = T.StructType([
    T.StructField("ReviewID", T.LongType()),
    T.StructField("DestinationID", T.LongType()),
    T.StructField("UserID", T.LongType()),
    T.StructField("Rating", T.DoubleType()),
    T.StructField("ReviewText", T.StringType()),
])

FEEDBACK_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("line", T.StringType()),
])

PREFERENCES = T.StructType([
    T.StructField("season", T.StringType()),
    T.StructField("budget", T.StringType()),
    T.StructField("interests", T.StringType()),
    T.StructField("state", T.StringType()),
])

TRIP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("seed_destination_id", T.LongType()),
    T.StructField("top_n", T.IntegerType()),
    T.StructField("preferences", PREFERENCES),
])

SCHEMAS = {
    "destinations": DESTINATIONS,
    "travelers": TRAVELERS,
    "visit_history": VISIT_HISTORY,
    "reviews": REVIEWS,
    "feedback_log": FEEDBACK_LOG,
    "trip_requests": TRIP_REQUESTS,
}

RAW_TABLES = ("destinations", "travelers", "visit_history", "reviews")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stamp(spark: SparkSession, base_dir: str) -> str:
    """Changes whenever a file of the raw tables is added, removed or written anew (no file is opened)."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([table_path(base_dir, name) for name in SCHEMAS]).select("path", "length", "modificationTime"))
    return str(tuple(files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast each to its declared type."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet", multi_line: bool = True) -> DataFrame:
    """Read one raw table with its declared schema.

    CSV texts may hold line breaks. Where a file has none, `multi_line=False` lets Spark split it over tasks."""
    schema = SCHEMAS[name]
    if fmt == "parquet":
        return conform(spark.read.parquet(table_path(base_dir, name)), schema)
    if fmt == "csv":
        # Headered CSV exports: the usual missing-value tokens and NaN become NULL.
        raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .csv(f"{base_dir.rstrip('/')}/{name}.csv"))
        tokens = ["", "NA", "N/A", "null", "NULL", "NaN", "nan"]
        cols = []
        for f in schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, T.StringType):
                cols.append(F.when(c.isin(tokens[1:]), F.lit(None)).otherwise(c).alias(f.name))
            else:
                value = c.try_cast(f.dataType)
                if isinstance(f.dataType, T.DoubleType):
                    value = F.nanvl(value, F.lit(None).cast("double"))
                cols.append(value.alias(f.name))
        return raw.select(cols)
    raise ValueError(f"unknown format {fmt!r}")


class Tables:
    """Lazy access to the raw tables of one folder; each table is read once per instance."""

    def __init__(self, spark: SparkSession, base_dir: str):
        from wayfarer.session import ensure_checkpoint_dir
        # Jobs cut lineage with reliable checkpoints: make sure the session names a folder.
        ensure_checkpoint_dir(spark)
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def replaced(self, **tables: DataFrame) -> Tables:
        """The same tables but for those given."""
        other = Tables(self.spark, self.base_dir)
        other._cache = {**self._cache, **tables}
        return other
