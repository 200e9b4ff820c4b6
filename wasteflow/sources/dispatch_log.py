"""Reading the dispatch log back: every record from the earliest offset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.functions.jsontext import json_object, json_value
from wasteflow.functions.once import with_computed
from wasteflow.operators.rejects import Staged, ledger_rows

LOG_SCHEMA = "offset bigint, key string, value string"


def read_dispatch_source(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """The dispatch log stored as ``offset, key, value`` files, from its start.

    A Kafka topic read with ``startingOffsets = earliest`` and its
    ``offset, key, value`` columns cast to these types fits the same parser.
    """
    if streaming:
        return spark.readStream.schema(LOG_SCHEMA).parquet(path)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_dispatch(log: DataFrame) -> Staged:
    """Parse dispatch values; values that are not a JSON object with a string
    ``terminal`` are rejects (``bad_json``).  ``data_json`` is the ``data``
    object re-serialised with sorted keys, each value as written."""
    term_type = F.schema_of_variant(F.try_variant_get("_v", "$.terminal", "variant"))  # null unless the value is an object
    parsed = with_computed(log, log.columns, {"_v": F.try_parse_json("value")})
    tagged = with_computed(parsed, parsed.columns, {"reason": F.when(~F.coalesce(term_type == "STRING", F.lit(False)), F.lit("bad_json"))})
    rejects = ledger_rows(tagged, "read_dispatch", F.col("offset"), F.lit(0))

    def g(path, type_):
        return F.try_variant_get(F.col("_v"), path, type_)

    # Values keep the text they were written with: read as raw JSON text,
    # with strings quoted again (the variant types tell strings apart).
    raw = F.from_json("value", "struct<data:map<string,string>>")["data"]
    data = F.map_zip_with(raw, g("$.data", "map<string,variant>"), lambda k, r, t: (
        F.when(F.schema_of_variant(t) == "STRING", json_value(r)).when(r.isNull(), F.lit("null")).otherwise(r)))
    out = tagged.filter(F.col("reason").isNull()).select(
        "offset", g("$.terminal", "string").alias("terminal"), g("$.cmd", "int").alias("cmd"),
        g("$.respCmd", "int").alias("resp_cmd"), g("$.content", "string").alias("content"),
        g("$.owner", "string").alias("owner"), g("$.time", "bigint").alias("time"),
        json_object(data).alias("data_json"))
    return Staged(out, rejects)
