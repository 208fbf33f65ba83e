"""Validation and typing of raw feedback log lines, as built-in column expressions.

A valid line is exactly one JSON object whose `timestamp` is a string
yyyy-MM-ddTHH:mm:ss with 0 to 6 fractional digits naming a real time, whose
`destination_id` is a JSON integer, whose `user_id` is a JSON integer, null or absent,
and whose `feedback` is exactly 'interested' or 'not_interested'. Other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The typed event each valid line yields.
EVENT_SCHEMA = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("destination_id", T.LongType()),
    T.StructField("feedback", T.StringType()),
])

FEEDBACK_VALUES = ["interested", "not_interested"]

_TS_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
_OBJECT_SHAPE = r"(?s)^\s*\{.*\}\s*$"
_INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _kind(path: str) -> Column:
    """Variant type name of a field of the parsed line (NULL when absent, VOID for JSON null)."""
    return F.expr(f"schema_of_variant(variant_get(_v, '$[0]{path}'))")


def parse_lines(log: DataFrame) -> DataFrame:
    """Add `_valid` and the typed event columns to rows of (log_offset, line).

    Each line is parsed once. The typed fields and the validity flag leave through a
    one-row `inline` generator: a filter on generator output cannot be pushed below it, so
    the optimizer never copies the parse into a filter condition."""
    if not log.isStreaming:
        parallelism = log.sparkSession.sparkContext.defaultParallelism
        if log.rdd.getNumPartitions() < parallelism:
            # A log stored as one small file is a single split: spread the parsing.
            log = log.repartition(parallelism)
    # The parser ignores what follows the first value. Read as the only item of an array, and as the only
    # field of an object where a bracket could end that array, a line has no place for more than one object.
    line = F.col("line")
    parsed = log.select("log_offset", "line", F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).alias("_v"))
    alone = F.expr("variant_get(_v, '$[1]')").isNull() & F.when(
        line.contains("]"), F.try_parse_json(F.concat(F.lit('{"line":'), line, F.lit("}"))).isNotNull()).otherwise(True)
    ts_text = F.expr("try_variant_get(_v, '$[0].timestamp', 'string')")
    user_kind, dest_kind = _kind(".user_id"), _kind(".destination_id")
    feedback = F.expr("try_variant_get(_v, '$[0].feedback', 'string')")
    obj = F.coalesce(F.col("line").rlike(_OBJECT_SHAPE) & _kind("").startswith("OBJECT<") & alone,
                     F.lit(False))
    timestamp = F.when((_kind(".timestamp") == "STRING") & ts_text.rlike(_TS_SHAPE),
                       ts_text.try_cast("timestamp_ntz"))
    user_id = F.when(user_kind.isin(*_INTEGER_KINDS), F.expr("try_variant_get(_v, '$[0].user_id', 'bigint')"))
    user_ok = F.coalesce(user_kind.isNull() | (user_kind == "VOID") | user_kind.isin(*_INTEGER_KINDS), F.lit(False))
    dest_id = F.when(dest_kind.isin(*_INTEGER_KINDS), F.expr("try_variant_get(_v, '$[0].destination_id', 'bigint')"))
    fb = F.when((_kind(".feedback") == "STRING") & feedback.isin(*FEEDBACK_VALUES), feedback)
    fields = F.struct(timestamp.alias("timestamp"), user_id.alias("user_id"), dest_id.alias("destination_id"),
                      fb.alias("feedback"), obj.alias("_object"), user_ok.alias("_user_ok"))
    typed = parsed.select("log_offset", "line", F.inline(F.array(fields)))
    valid = (F.col("_object") & F.col("timestamp").isNotNull() & F.col("_user_ok")
             & F.col("destination_id").isNotNull() & F.col("feedback").isNotNull())
    return typed.select("log_offset", "line", "timestamp", "user_id", "destination_id", "feedback",
                        valid.alias("_valid"))


def valid_events(log: DataFrame) -> DataFrame:
    """Typed events of the valid lines, one per line (repeated lines included)."""
    return parse_lines(log).where(F.col("_valid")).select(*[f.name for f in EVENT_SCHEMA.fields])


def corrupt_lines(log: DataFrame) -> DataFrame:
    """The lines that are not valid events, unchanged."""
    return parse_lines(log).where(~F.col("_valid")).select("log_offset", "line")
