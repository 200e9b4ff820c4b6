"""The reject ledger of the whole pipeline and its summary, as functions of (spark, root).

Every stage that discards rows reports them with a reason; the ledger is
the union of those reports, and the summary sets each stage's rejects
against the rows that entered it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import bags as bag_ops
from wasteflow.operators import bins as bin_ops
from wasteflow.operators import dispensers as dsp
from wasteflow.operators import partners as pt
from wasteflow.operators import payloads as pl
from wasteflow.operators import registry as reg_ops
from wasteflow.operators import transport as tr
from wasteflow.operators.events import decode_events
from wasteflow.operators.rejects import reject_summary as summarise
from wasteflow.operators.rejects import union_ledgers
from wasteflow.plans.common import message_rates, registry_from, reports_from, uplinks_from
from wasteflow.plans.state import default_now
from wasteflow.sources import sinks
from wasteflow.sources.tables import table


class Stage(NamedTuple):
    name: str
    input: DataFrame
    rejects: DataFrame


def pipeline_stages(spark: SparkSession, root: str) -> list[Stage]:
    """Every stage that discards rows, with its input rows and its rejects."""
    chunks = table(spark, root, "uplink_chunks")
    uplinks = uplinks_from(spark, root)
    reports = reports_from(spark, root)
    registry = registry_from(spark, root)
    answers = table(spark, root, "partner_answers")

    jt_frames = tr.jt808_frames(chunks)
    jt_msgs = tr.jt808_messages(jt_frames)
    gb_frames = tr.gb32960_frames(chunks)
    distinct = reg_ops.distinct_messages(uplinks)
    registered = reg_ops.registered_messages(uplinks, registry)
    supported = pl.supported_commands(uplinks)
    positions = pl.report_positions(reports)
    report_payloads = pl.report_payloads(reports)
    items = reports.dropDuplicates(["msg_id"]).select(F.explode("items").alias("item")).select(
        F.explode("item").alias("key", "value"))
    payload_rows = pl.payload_rows(supported.out, report_payloads.out)
    routed = pl.route_payloads(payload_rows, registry)
    routed = routed._replace(out=sinks.written_once(routed.out, "payloads"))
    bins = bin_ops.bin_frames(routed.out)
    bags = bag_ops.bag_frames(routed.out)
    events = decode_events(routed.out)
    frames_in = bins.out.select("msg_id").unionByName(bags.out.select("msg_id"))
    decode_rejects = events.rejects.filter(F.col("stage") == "decode_events")

    records = sinks.written_once(pt.dispatch_records(events.out, default_now(spark, root)), "dispatch")
    routed_records = pt.route_to_partner(records, table(spark, root, "partner_catalog"))
    bin_requests = pt.bin_partner_requests(routed_records.out)
    bin_replies = pt.bin_replies(bin_requests, answers)
    rates = message_rates(uplinks, reports)
    sessioned = dsp.with_sessions(dsp.bag_events(bags.out), dsp.answer_book(answers), rates=rates)
    sessioned = dsp.with_partner(sessioned.drop("password", "worker_pw", "payload_hex"), routed_records.out)
    sessioned = sinks.written_once(sessioned, "sessions")
    bag_replies = dsp.bag_replies(sessioned)
    bag_writes = sessioned.filter((F.col("rw") == bag_ops.WRITE) & F.col("action").isNotNull() & F.col("decoded"))

    return [
        Stage("jt808_messages", jt_frames, jt_msgs.rejects),
        Stage("gb32960_frames", gb_frames.out, gb_frames.rejects),
        Stage("registered_messages", distinct, registered.rejects),
        Stage("supported_commands", distinct, supported.rejects),
        Stage("report_positions", items.filter(F.lower("key") == "position"), positions.rejects),
        Stage("report_payloads", items.filter(F.col("key") == "AA"), report_payloads.rejects),
        Stage("route_payloads", payload_rows, routed.rejects),
        Stage("bin_frames", routed.out.filter(F.col("trash_type") == "trash-bin"), bins.rejects),
        Stage("bag_frames", routed.out.filter(F.col("trash_type") == "trash-bag"), bags.rejects),
        Stage("decode_events", frames_in, decode_rejects),
        Stage("route_to_partner", records, routed_records.rejects),
        Stage("bin_replies", bin_requests, bin_replies.rejects),
        Stage("bag_replies", bag_writes, bag_replies.rejects),
    ]


def reject_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every row discarded by any stage, with stage, source, item and reason."""
    return union_ledgers([s.rejects for s in pipeline_stages(spark, root)])


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per stage and reason with their share of the stage's input."""
    stages = pipeline_stages(spark, root)
    inputs = None
    for s in stages:
        part = s.input.select(F.lit(s.name).alias("stage"))
        inputs = part if inputs is None else inputs.unionByName(part)
    counts = inputs.groupBy("stage").agg(F.count(F.lit(1)).alias("n_input"))
    return summarise(union_ledgers([s.rejects for s in stages]), counts)
