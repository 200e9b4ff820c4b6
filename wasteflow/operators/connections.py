"""How well each terminal's connections work: valid and rejected frames by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.functions.scan import id_block, running_count
from wasteflow.operators import transport as tr
from wasteflow.operators.state import utc_day


def _closing_frames(chunks: DataFrame, walked: DataFrame) -> DataFrame:
    """The bad frame that closed a GB/T 32960 connection, with the time of the chunk that holds its first byte and all bytes from there on."""
    closed = walked.filter("frame_no < 0").select("conn_id", "offset")
    sizes = chunks.select("conn_id", "seq", "gw_time", F.octet_length("data").alias("size"), id_block("seq", 4096).alias("block")).join(closed, "conn_id")
    placed = running_count(sizes, ["conn_id"], ["seq"], "block", "start", weight="size", total_out="total")
    return (placed.filter((F.col("start") <= F.col("offset")) & (F.col("offset") < F.col("start") + F.col("size")))
            .select("conn_id", F.lit(None).cast("int").alias("frame_no"), F.lit(None).cast("string").alias("terminal"), F.lit(False).alias("valid"),
                    "gw_time", (F.col("total") - F.col("offset")).alias("n_bytes")))


def connection_stats(chunks: DataFrame) -> DataFrame:
    """``n_connections``, ``n_frames``, ``n_rejected`` and ``rejected_bytes`` of each terminal and UTC day with any bytes.

    A connection belongs to the terminal of its first valid frame; those without one are the terminal null.  A frame counts on the
    day of its last byte.  The frame that closes a GB/T 32960 connection counts on the day of its first byte, with all bytes after it.
    """
    walked = tr.gb32960_walk(chunks)
    columns = ["conn_id", "frame_no", "terminal", "valid", "gw_time", F.col("n_bytes").cast("long").alias("n_bytes")]
    frames = (tr.jt808_messages(tr.jt808_frames(chunks)).out.select(*columns)
              .unionByName(tr.gb32960_messages(walked).withColumns({"valid": F.lit(True), "n_bytes": F.lit(0)}).select(*columns))
              .unionByName(_closing_frames(chunks.filter("protocol = 'gb32960'"), walked)))
    valid = F.col("valid")
    daily = frames.groupBy("conn_id", utc_day("gw_time").alias("day")).agg(
        F.count_if(valid).alias("n_frames"), F.count_if(~valid).alias("n_rejected"),
        F.coalesce(F.sum(F.when(~valid, F.col("n_bytes"))), F.lit(0)).alias("rejected_bytes"), F.min(F.when(valid, F.struct("frame_no", "terminal"))).alias("first"))
    present = chunks.select("conn_id", utc_day("gw_time").alias("day")).distinct()
    placed = present.join(daily, ["conn_id", "day"], "left").withColumn("terminal", F.min("first").over(Window.partitionBy("conn_id"))["terminal"])
    return placed.groupBy("terminal", "day").agg(
        F.count("*").alias("n_connections"), *(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("n_frames", "n_rejected", "rejected_bytes")))
