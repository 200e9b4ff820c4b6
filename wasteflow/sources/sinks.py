"""Replay-safe sinks: dispatch log, outbox and scratch folders.

A sink write is tagged with a batch id and replaces exactly that batch's
partition (dynamic partition overwrite), so re-running a batch after a
failure or a restart leaves one copy of each row.  Folders come from the
caller or, for jobs that need a place of their own, from the session's
shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wasteflow.functions.jsontext import json_value

OUTBOX_KEY = ["msg_id", "item_no", "kind", "req_no"]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: the session's
    ``spark.checkpoint.dir``, else the SparkContext's checkpoint folder."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, one per run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written_once(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a fresh folder and read back, so that several later steps don't compute them again."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch of rows, replacing that batch's earlier copy if any."""
    write_batches(rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path)


def write_batches(rows: DataFrame, path: str) -> None:
    """Write rows tagged with a ``batch_id`` column in one job; each batch
    present replaces its earlier copy, other batches stay as they are."""
    write_partitions(rows.withColumn("batch_id", F.col("batch_id").cast("bigint")), path, ["batch_id"])


def write_partitions(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Write rows into partitions by ``keys``, replacing the partitions present in ``rows`` and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, in whatever file system Spark reads it from."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder ``path`` came to its end."""
    return exists(spark, f"{path}/_SUCCESS")


def last_snapshot(spark: SparkSession, path: str) -> int | None:
    """The number of the latest finished snapshot under ``path``."""
    places = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/snapshot=*/_SUCCESS")
    found = places.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(places) or []
    return max((int(f.getPath().getParent().getName().removeprefix("snapshot=")) for f in found), default=None)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The latest finished snapshot of a table that is written whole each time."""
    n = last_snapshot(spark, path)
    return None if n is None else spark.read.schema(schema).parquet(f"{path}/snapshot={n}")


def write_snapshot(rows: DataFrame, path: str, n: int | None = None) -> None:
    """Write a table whole, by default as the next snapshot.  Earlier ones stay, as readers may still use them; expire them as you
    do old files.  A snapshot that a lost run left unfinished is replaced."""
    if n is None:
        last = last_snapshot(rows.sparkSession, path)
        n = 0 if last is None else last + 1
    rows.write.mode("overwrite").parquet(f"{path}/snapshot={n}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row written to a batch sink of rows with this schema, and its ``batch_id``.

    The schema is given, because a sink that only got empty batches has no file to read it from."""
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(path)


def outbox_rows(bin_requests: DataFrame, bag_requests: DataFrame, downlinks: DataFrame) -> DataFrame:
    """Partner requests and downlinks in the outbox's shape."""
    a = bin_requests.select("msg_id", "item_no", F.lit("request").alias("kind"), F.lit(0).alias("req_no"),
                            "action", F.col("params_json").alias("payload"))
    b = bag_requests.select("msg_id", "item_no", F.lit("request").alias("kind"), F.col("req_no").cast("int"),
                            "action", F.col("params_json").alias("payload"))
    c = downlinks.select("msg_id", "item_no", F.lit("downlink").alias("kind"), F.lit(0).alias("req_no"),
                         F.lit(None).cast("string").alias("action"), F.col("frame_hex").alias("payload"))
    return a.unionByName(b).unionByName(c)


def write_outbox(rows: DataFrame, path: str, batch_id: int) -> None:
    """Hand one batch of outbox rows to delivery; re-running the batch id
    replaces its rows instead of adding to them."""
    write_batch(rows.select("msg_id", "item_no", "kind", "req_no", "action", "payload"), path, batch_id)


def dispatch_values(records: DataFrame) -> DataFrame:
    """Dispatch records as ``key`` (terminal) and JSON ``value``.

    The value holds ``terminal, cmd, respCmd, content, data, time, owner``
    with ``data`` as a JSON object, so parsing it gives the record back.
    """
    value = F.concat(
        F.lit('{"terminal":'), json_value(F.col("terminal")),
        F.lit(',"cmd":'), F.coalesce(F.col("cmd").cast("string"), F.lit("null")),
        F.lit(',"respCmd":'), F.coalesce(F.col("resp_cmd").cast("string"), F.lit("null")),
        F.lit(',"content":'), json_value(F.col("content")),
        F.lit(',"data":'), F.coalesce(F.col("data_json"), F.lit("null")),
        F.lit(',"time":'), F.coalesce(F.col("time").cast("string"), F.lit("null")),
        F.lit(',"owner":'), json_value(F.col("owner")),
        F.lit("}"))
    return records.select("msg_id", "item_no", F.col("terminal").alias("key"), value.alias("value"))
