"""Recovering device events from captured gateway bytes when the log of messages is lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import payloads as pl
from wasteflow.operators import state as st
from wasteflow.operators import transport as tr
from wasteflow.operators.events import decode_events
from wasteflow.operators.rejects import Staged, union_ledgers
from wasteflow.plans import jobs
from wasteflow.plans.common import registry_from
from wasteflow.sources import sinks
from wasteflow.sources.tables import table


def _number(conn_id: str) -> Column:
    return -1 - F.xxhash64(conn_id).bitwiseAND(F.lit(2**63 - 1))


def recovered_events(chunks: DataFrame, registry: DataFrame) -> Staged:
    """Events with parameters of every payload in the chunks of both transports, with ``conn_id`` and ``frame_no``.

    A captured frame has no message id, so ``msg_id`` is a negative number made from its connection and ``item_no`` its frame number.
    Equal frames are messages of their own.  The ledger has what framing, routing and decoding reject.
    """
    jt, gb = tr.jt808_ingest(chunks), tr.gb32960_ingest(chunks)
    messages = tr.frames_with_protocol(jt.out, gb.out).withColumns({"msg_id": F.struct("conn_id", "frame_no"), "body": F.unhex("body_hex")})
    supported = pl.supported_commands(messages.drop("body_hex"), distinct=False)
    payloads = supported.out.select(_number("msg_id.conn_id"), "msg_id.frame_no", "terminal", "cmd", "gw_time", "payload_hex").toDF(*pl.PAYLOAD_COLUMNS)
    routed = pl.route_payloads(payloads, registry)
    events = decode_events(routed.out)
    connections = chunks.select("conn_id").distinct().withColumn("msg_id", _number("conn_id"))
    return Staged(events.out.filter("n_params > 0").join(connections, "msg_id").withColumn("frame_no", F.col("item_no")),
                  union_ledgers([jt.rejects, gb.rejects, supported.rejects, routed.rejects, events.rejects]))


def run_recovery(spark: SparkSession, root: str, out: str) -> None:
    """Write ``recovered`` events and ``recovery_rejects``, and add the events to the work history under ``out`` unless they are there."""
    staged = recovered_events(table(spark, root, "uplink_chunks"), registry_from(spark, root))
    staged.rejects.write.mode("overwrite").parquet(f"{out}/recovery_rejects")
    staged.out.drop("params", "payload_hex").write.mode("overwrite").parquet(f"{out}/recovered")
    rows = st.work_history(spark.read.parquet(f"{out}/recovered"))
    days = [r.date for r in rows.select("date").distinct().collect()]
    known = jobs.history(spark, out).filter(F.col("date").isin(days)).select("msg_id", "item_no")
    jobs.append_history(rows.join(known, ["msg_id", "item_no"], "left_anti"), out)


def recover_from_capture(spark: SparkSession, root: str) -> DataFrame:
    """The events that a recovery into a fresh folder finds."""
    out = sinks.fresh_dir(spark, "recovery")
    run_recovery(spark, root, out)
    return spark.read.parquet(f"{out}/recovered").select("conn_id", "frame_no", "terminal", "device_id", "owner", "trash_type", "fn", "rw", "gw_time", "params_json")
