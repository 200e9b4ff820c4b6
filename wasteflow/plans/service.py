"""The service job and its stages, each as a function of (spark, root).

The service reads dispatch records, routes them to the owner's partner,
builds partner requests (bins directly, dispensers under their card and
worker sessions), matches recorded partner answers and turns them into
device replies, numbers them per terminal, wraps them in the terminal's
transport and hands requests and downlinks to an outbox.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import bags as bag_ops
from wasteflow.operators import dispensers as dsp
from wasteflow.operators import downlinks as dl
from wasteflow.operators import partners as pt
from wasteflow.operators.events import decode_events
from wasteflow.operators.rejects import Staged, union_ledgers
from wasteflow.plans.common import message_rates, reports_from, uplinks_from
from wasteflow.plans.processor import events_staged, routed_staged
from wasteflow.plans.state import default_now
from wasteflow.sources import sinks
from wasteflow.sources.tables import table

# Reference SQL (DuckDB, tables as views under their names): the catalog
# entries once each, used to test read_partners.
READ_PARTNERS_SQL = """
SELECT DISTINCT kind, position, key, name, url, device_suffix FROM partner_catalog
"""

DISPATCH_COLUMNS = ["msg_id", "item_no", "terminal", "cmd", "resp_cmd", "content", "owner", "time", "data_json"]
OUTBOX_BATCHES = 4


def _now(spark, root, now):
    return default_now(spark, root) if now is None else now


def _catalog(spark, root):
    return table(spark, root, "partner_catalog")


def _answers(spark, root):
    return table(spark, root, "partner_answers")


class Decoded(NamedTuple):
    """Routed payloads, the dispatch records made from them and, if kept too, dispenser events with their sessions, for jobs that
    use them several times."""

    payloads: DataFrame
    records: DataFrame
    sessions: DataFrame | None = None


def decoded_once(spark: SparkSession, root: str, now: dt.datetime | None = None) -> Decoded:
    """Route and decode all payloads once and keep both in the shared folder.  Dispatch records hold passwords in clear."""
    payloads = sinks.written_once(routed_staged(spark, root).out, "payloads")
    return Decoded(payloads, sinks.written_once(pt.dispatch_records(decode_events(payloads).out, _now(spark, root, now)), "dispatch"))


# --- dispatch and routing ---------------------------------------------------------

def read_partners(spark: SparkSession, root: str) -> DataFrame:
    """The partner catalog, one row per entry with its list position."""
    return pt.catalog_entries(_catalog(spark, root))


def dispatch_records_full(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    return pt.dispatch_records(events_staged(spark, root).out, _now(spark, root, now))


def dispatch_records(spark: SparkSession, root: str, now: dt.datetime | None = None) -> DataFrame:
    """Dispatch records of events with parameters, keyed by terminal."""
    return dispatch_records_full(spark, root, now).select(*DISPATCH_COLUMNS)


def routed_records(spark: SparkSession, root: str, once: Decoded | None = None) -> Staged:
    return pt.route_to_partner(once.records if once else dispatch_records_full(spark, root), _catalog(spark, root))


def route_to_partner(spark: SparkSession, root: str) -> DataFrame:
    """The first partner entry for each dispatch record's device kind and owner."""
    return routed_records(spark, root).out.select("msg_id", "item_no", "kind", "position", "partner_name", "url",
                                                  "device_suffix")


def write_dispatch_to(spark: SparkSession, root: str, path: str, batch_id: int = 0,
                      now: dt.datetime | None = None) -> DataFrame:
    """Publish dispatch records as key-value rows into the sink at ``path``."""
    rows = sinks.dispatch_values(dispatch_records_full(spark, root, now))
    sinks.write_batch(rows, path, batch_id)
    return sinks.read_batches(spark, path, rows.schema).drop("batch_id")


def write_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Dispatch records published as JSON values keyed by terminal, read back
    from a fresh sink folder."""
    return write_dispatch_to(spark, root, sinks.fresh_dir(spark, "dispatch"))


# --- bins ---------------------------------------------------------------------------

def bin_requests_full(spark: SparkSession, root: str, once: Decoded | None = None) -> DataFrame:
    return pt.bin_partner_requests(routed_records(spark, root, once).out)


def bin_partner_requests(spark: SparkSession, root: str) -> DataFrame:
    """One partner request per routed bin event."""
    return bin_requests_full(spark, root).select("msg_id", "item_no", "method", "action", "params_json")


def bin_replies_staged(spark: SparkSession, root: str, once: Decoded | None = None) -> Staged:
    return pt.bin_replies(bin_requests_full(spark, root, once), _answers(spark, root))


def bin_replies(spark: SparkSession, root: str) -> DataFrame:
    """The reply frame owed to each answered bin request."""
    return bin_replies_staged(spark, root).out.select("msg_id", "item_no", "success", "reply_hex")


# --- dispensers ---------------------------------------------------------------------

def bag_events(spark: SparkSession, root: str, once: Decoded | None = None) -> DataFrame:
    return dsp.bag_events(bag_ops.bag_frames(once.payloads if once else routed_staged(spark, root).out).out)


def terminal_rates(spark: SparkSession, root: str) -> DataFrame:
    """Uplinks and report items per terminal, bounding the events, replies and acks of each."""
    return message_rates(uplinks_from(spark, root), reports_from(spark, root))


def sessioned_events(spark: SparkSession, root: str, once: Decoded | None = None) -> DataFrame:
    """Dispenser events with the sessions in force before each."""
    if once and once.sessions is not None:
        return once.sessions
    return dsp.with_sessions(bag_events(spark, root, once), dsp.answer_book(_answers(spark, root)),
                             rates=terminal_rates(spark, root))


def card_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The card session (card and token) in force before each dispenser event."""
    return sessioned_events(spark, root).select("msg_id", "item_no", "terminal", "card_id", "card_token")


def worker_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The worker session in force before each dispenser event."""
    return sessioned_events(spark, root).select("msg_id", "item_no", "terminal",
                                                F.col("worker_id_before").alias("worker_id"), "worker_token")


def bag_requests_full(spark: SparkSession, root: str, once: Decoded | None = None) -> DataFrame:
    return dsp.bag_partner_requests(sessioned_events(spark, root, once))


def bag_partner_requests(spark: SparkSession, root: str) -> DataFrame:
    """Partner requests of dispenser events under their sessions."""
    return bag_requests_full(spark, root).select("msg_id", "item_no", "req_no", "action", "params_json")


def masked_customers(spark: SparkSession, root: str) -> DataFrame:
    """The masked customer record of each successful card lookup."""
    return dsp.masked_customers(_answers(spark, root))


def product_slots(spark: SparkSession, root: str) -> DataFrame:
    """The five-slot product record of each successful product list."""
    return dsp.product_slots(_answers(spark, root))


def bag_replies_staged(spark: SparkSession, root: str, once: Decoded | None = None) -> Staged:
    once = once or decoded_once(spark, root)
    return dsp.bag_replies(dsp.with_partner(sessioned_events(spark, root, once), routed_records(spark, root, once).out))


def bag_replies(spark: SparkSession, root: str) -> DataFrame:
    """The reply frame of each answered dispenser write event."""
    return bag_replies_staged(spark, root).out.select("msg_id", "item_no", "reply_hex")


# --- downlinks and outbox ---------------------------------------------------------------

def serialised_replies(spark: SparkSession, root: str, once: Decoded | None = None) -> DataFrame:
    once = once or decoded_once(spark, root)
    replies = dl.device_replies(bin_replies_staged(spark, root, once).out, bag_replies_staged(spark, root, once).out)
    return dl.downlink_serials(replies, rates=terminal_rates(spark, root))


def downlink_serials(spark: SparkSession, root: str) -> DataFrame:
    """A wrapping 16-bit sequence number per terminal for every device reply."""
    return serialised_replies(spark, root).select("msg_id", "item_no", "terminal", "serial")


def downlinks(spark: SparkSession, root: str, now: dt.datetime | None = None, once: Decoded | None = None) -> DataFrame:
    """Device replies wrapped in their terminal's transport frame."""
    return dl.downlinks(serialised_replies(spark, root, once), _now(spark, root, now))


def outbox_rows(spark: SparkSession, root: str) -> DataFrame:
    once = decoded_once(spark, root)
    once = once._replace(sessions=sinks.written_once(sessioned_events(spark, root, once), "sessions"))
    return sinks.outbox_rows(bin_requests_full(spark, root, once), bag_requests_full(spark, root, once),
                             downlinks(spark, root, once=once))


def write_outbox_to(rows: DataFrame, path: str, batches: int = OUTBOX_BATCHES) -> DataFrame:
    """Write outbox rows as ``batches`` batches (by key hash, in one job) and
    read the outbox back.  Re-running writes the same batches over themselves."""
    batch = F.pmod(F.xxhash64("msg_id", "item_no", "kind", "req_no"), F.lit(batches))
    rows = rows.select("msg_id", "item_no", "kind", "req_no", "action", "payload")
    sinks.write_batches(rows.withColumn("batch_id", batch), path)
    return sinks.read_batches(rows.sparkSession, path, rows.schema).drop("batch_id")


def write_outbox(spark: SparkSession, root: str) -> DataFrame:
    """Partner requests and downlinks handed to delivery through the outbox."""
    return write_outbox_to(outbox_rows(spark, root), sinks.fresh_dir(spark, "outbox"))


def service_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """The service job's request side: each partner request with its partner's
    address, written to the outbox and read back."""
    once = decoded_once(spark, root)
    routed = routed_records(spark, root, once).out
    bins = pt.bin_partner_requests(routed)
    partners = routed.select("msg_id", "item_no", "kind", "position", "partner_name", "url")
    bags = bag_requests_full(spark, root, once).join(partners, ["msg_id", "item_no"], "inner")
    reqs = (bins.select("msg_id", "item_no", F.lit(0).alias("req_no"), "method", "action", "params_json")
            .join(partners, ["msg_id", "item_no"], "inner")
            .unionByName(bags.select("msg_id", "item_no", "req_no", F.lit("GET").alias("method"), "action",
                                     "params_json", "kind", "position", "partner_name", "url")))
    path = sinks.fresh_dir(spark, "requests")
    sinks.write_batch(reqs, path, 0)
    return sinks.read_batches(spark, path, reqs.schema).drop("batch_id")


def service_replies(spark: SparkSession, root: str) -> DataFrame:
    """The service job's reply side: downlink frames with their sequence
    numbers and transport, written to the outbox and read back."""
    frames = downlinks(spark, root)
    rows = frames.select("msg_id", "item_no", F.lit("downlink").alias("kind"), F.lit(0).alias("req_no"),
                         F.lit(None).cast("string").alias("action"), F.col("frame_hex").alias("payload"),
                         "terminal", "protocol_type", "serial")
    path = sinks.fresh_dir(spark, "replies")
    sinks.write_batch(rows, path, 0)
    return sinks.read_batches(spark, path, rows.schema).drop("batch_id")


def partner_answer_rates(spark: SparkSession, root: str) -> DataFrame:
    """Requests per partner and action answered with success, failure, an
    unusable body, or not at all."""
    once = decoded_once(spark, root)
    routed = routed_records(spark, root, once).out
    partners = routed.select("msg_id", "item_no", "kind", "position")
    bins = pt.bin_partner_requests(routed).select("msg_id", "action", "kind", "position")
    bags = bag_requests_full(spark, root, once).join(partners, ["msg_id", "item_no"], "inner").select(
        "msg_id", "action", "kind", "position")
    return pt.answer_rates(bins.unionByName(bags), _answers(spark, root))


def service_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejects of the service stages: unroutable records and unanswered requests."""
    once = decoded_once(spark, root)
    return union_ledgers([routed_records(spark, root, once).rejects, bin_replies_staged(spark, root, once).rejects,
                          bag_replies_staged(spark, root, once).rejects])
