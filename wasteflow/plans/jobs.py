"""The three jobs end to end, each writing its outputs as tables.

A data team runs these rather than the per-stage functions: every job
reads its inputs once, writes each output as a parquet table under
``out``, and the next job reads those tables.  Written tables cut the
lineage, so a lost executor costs the stage it was running, not the whole
chain from the raw bytes; and the processor's decode runs once for all of
its outputs.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow import schemas
from wasteflow.functions.jsontext import json_object
from wasteflow.functions.scan import key_rates
from wasteflow.operators import carried
from wasteflow.operators import dispensers as dsp
from wasteflow.operators import downlinks as dl
from wasteflow.operators import geo
from wasteflow.operators import partners as pt
from wasteflow.operators import payloads as pl
from wasteflow.operators import state as st
from wasteflow.operators import transport as tr
from wasteflow.operators import versions as vs
from wasteflow.operators.bags import bag_frames
from wasteflow.operators.bins import bin_frames
from wasteflow.operators.events import decode_events, redact
from wasteflow.operators.rejects import union_ledgers
from wasteflow.plans.common import latest_gw_time, registry_from, reports_from, uplinks_from
from wasteflow.sources import sinks
from wasteflow.sources.tables import table


def _write(df, path, partition_by=None):
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def run_gateway(spark: SparkSession, root: str, out: str) -> None:
    """Cut raw chunks into messages; write ``messages``, ``gateway_rejects``, ``acks``."""
    chunks = table(spark, root, "uplink_chunks")
    jt = tr.jt808_ingest(chunks)
    gb = tr.gb32960_ingest(chunks)
    _write(tr.frames_with_protocol(jt.out, gb.out), f"{out}/messages")
    _write(union_ledgers([jt.rejects, gb.rejects]), f"{out}/gateway_rejects")
    _write(tr.gateway_acks(uplinks_from(spark, root)), f"{out}/acks")


def run_processor(spark: SparkSession, root: str, out: str, now: dt.datetime | None = None, upsert: bool = False,
                  run: str | None = None, uplinks: DataFrame | None = None, reports: DataFrame | None = None) -> None:
    """Decode the payloads of new messages and bring history and state up to date.

    ``uplinks`` and ``reports`` are the messages of this run, by default the whole tables.  Runs may cut the messages
    anywhere and come in any order: history and state are those of one run over all of them.  Messages that an earlier run had
    add nothing.  ``run`` names the run; one that was lost is repeated under its name and carries on where it stopped.

    Each run searches its messages for device payloads once and writes them as its own part of ``payloads``, from which it makes
    its parts of ``dispatch_records`` and ``dispatch`` (key-value records), of ``events`` with parameters, of ``processor_rejects``,
    and of ``unregistered``, the payloads of unknown terminals (see ``process_late_registrations``).  ``events`` masks passwords and
    ``processor_rejects`` leaves them out; the others hold them in clear.  ``history`` is added to by date.  ``work_state`` starts from ``device_work``
    and ``position_state`` from nothing; read them with ``current_state``.
    """
    run = run or uuid.uuid4().hex
    uplinks = uplinks_from(spark, root) if uplinks is None else uplinks
    reports = reports_from(spark, root) if reports is None else reports
    now = latest_gw_time(uplinks) if now is None else now
    registry = registry_from(spark, root)
    days = [r.date for r in uplinks.select(st.utc_day("gw_time").alias("date")).union(reports.select(st.utc_day("gw_time"))).distinct().collect()]
    sup, rep, pos = pl.supported_commands(uplinks), pl.report_payloads(reports), pl.report_positions(reports)
    found, unregistered = f"{out}/payloads/run={run}", f"{out}/unregistered/run={run}"
    if not sinks.finished(spark, found):
        _write(pl.payload_rows(sup.out, rep.out), found)
    payloads = spark.read.schema(schemas.PAYLOADS).parquet(found)
    if not sinks.finished(spark, unregistered):
        _write(payloads.join(registry.select("terminal"), "terminal", "left_anti"), unregistered)
    _process(spark, root, out, run, payloads, registry, days, now, upsert, [sup.rejects, rep.rejects, pos.rejects])

    stored = sinks.read_snapshot(spark, f"{out}/position_state", schemas.VERSIONED_POSITION_STATE)
    if stored is None:
        stored = spark.createDataFrame([], schemas.VERSIONED_POSITION_STATE)
    located = geo.locate_positions(pos.out, table(spark, root, "geo_areas"))
    sinks.write_snapshot(vs.merge_position_state(stored, vs.position_changes(located, registry), now), f"{out}/position_state")


def _process(spark: SparkSession, root: str, out: str, run: str, payloads: DataFrame, registry: DataFrame, days: list[dt.date],
             now: dt.datetime | None, upsert: bool, earlier_rejects: list[DataFrame]) -> None:
    """Decode payloads of these ``days`` and add their events to the run's tables, the history and the work state."""
    known = history(spark, out).filter(F.col("date").isin(days)).select("msg_id", "item_no")
    records, dispatch, kept, rejects = (f"{out}/{name}/run={run}" for name in ("dispatch_records", "dispatch", "events", "processor_rejects"))
    if not (sinks.finished(spark, records) and sinks.finished(spark, rejects)):
        routed = pl.route_payloads(payloads, registry)
        ev = decode_events(routed.out)
        if not sinks.finished(spark, records):  # before the history gets these events, as it tells which are new
            _write(pt.dispatch_records(ev.out.join(known, ["msg_id", "item_no"], "left_anti"), now), records)
        _write(union_ledgers([*earlier_rejects, routed.rejects, ev.rejects]), rejects)
    published = spark.read.parquet(records)
    _write(sinks.dispatch_values(published), dispatch)
    params = redact("params")
    _write(published.select("msg_id", "item_no", "terminal", "device_id", "owner", "trash_type", "protocol_type", "resp_cmd", "cmd", "gw_time", "fn", "rw",
                            params.alias("params"), F.size("params").alias("n_params"), json_object(params).alias("params_json")), kept)

    events = spark.read.parquet(kept)
    append_history(st.work_history(events).join(known, ["msg_id", "item_no"], "left_anti"), out)
    stored = sinks.read_snapshot(spark, f"{out}/work_state", schemas.WORK_STATE)
    if stored is None:
        stored = table(spark, root, "device_work").withColumn("latest", F.lit(None).cast(schemas.CHANGES))
    sinks.write_snapshot(vs.merge_work_state(stored, vs.work_changes(events), now, upsert), f"{out}/work_state")


def process_late_registrations(spark: SparkSession, root: str, out: str, registry: DataFrame | None = None, run: str | None = None,
                               now: dt.datetime | None = None, upsert: bool = False) -> DataFrame:
    """Process the payloads that processor runs rejected as unregistered and whose terminal is in ``registry`` by now.

    By default the registry is read from the tables under ``root``.  History and work state become those of terminals registered
    from the start; positions follow with the next report.  Payloads that fail again are rejected for their new reason, see
    ``open_rejects``.  Each payload is taken once, so a further run finds only terminals registered since.  ``run`` works as in
    ``run_processor``.  Returns the recovered events with parameters.
    """
    run = run or uuid.uuid4().hex
    registry = registry_from(spark, root) if registry is None else registry
    taken = f"{out}/late_payloads/run={run}"
    if not sinks.finished(spark, taken):
        waiting = spark.read.schema(schemas.PAYLOADS).parquet(f"{out}/unregistered").dropDuplicates(["msg_id", "item_no"])
        due = waiting.filter("terminal != ''").join(registry.select("terminal"), "terminal", "left_semi")
        _write(due.join(_late_payloads(spark, out).select("msg_id", "item_no"), ["msg_id", "item_no"], "left_anti"), taken)
    payloads = spark.read.schema(schemas.PAYLOADS).parquet(taken)
    days = [r.date for r in payloads.select(st.utc_day("gw_time").alias("date")).distinct().collect()]
    _process(spark, root, out, run, payloads, registry, days, latest_gw_time(payloads) if now is None else now, upsert, [])
    return spark.read.parquet(f"{out}/events/run={run}")


def _late_payloads(spark: SparkSession, out: str) -> DataFrame:
    """Payloads that runs over late registrations have taken."""
    if not sinks.exists(spark, f"{out}/late_payloads"):
        return spark.createDataFrame([], schemas.PAYLOADS)
    return spark.read.schema(schemas.PAYLOADS).parquet(f"{out}/late_payloads")


def open_rejects(spark: SparkSession, out: str) -> DataFrame:
    """What the processor has rejected so far, without payloads taken up again since their terminal was registered."""
    rejects = spark.read.schema(schemas.REJECTS).parquet(f"{out}/processor_rejects").select(*schemas.REJECTS.names)
    taken = _late_payloads(spark, out).select(F.lit("route_payloads").alias("stage"), F.lit("unregistered").alias("reason"),
                                              F.col("msg_id").cast("string").alias("source"), F.col("item_no").cast("long").alias("item"))
    return rejects.join(taken, ["stage", "reason", "source", "item"], "left_anti").select(*schemas.REJECTS.names)


def history(spark: SparkSession, out: str) -> DataFrame:
    """The work history that runs have written under ``out`` so far."""
    if not sinks.exists(spark, f"{out}/history"):
        return spark.createDataFrame([], schemas.WORK_HISTORY)
    return spark.read.schema(schemas.WORK_HISTORY).parquet(f"{out}/history")


def append_history(rows: DataFrame, out: str) -> None:
    """Add rows to the work history, in files of even size for each date."""
    rows.hint("rebalance", "date").write.mode("append").partitionBy("date").parquet(f"{out}/history")


def current_state(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The latest ``work_state`` or ``position_state`` under ``out``."""
    schema = {"work_state": schemas.WORK_STATE, "position_state": schemas.VERSIONED_POSITION_STATE}[name]
    return sinks.read_snapshot(spark, f"{out}/{name}", schema).drop("latest", "version")


def device_overview(spark: SparkSession, root: str, out: str) -> DataFrame:
    """What the runs so far know of each registered device: its work state, number of history rows and last position."""
    devices = registry_from(spark, root).select("device_id").distinct()
    events = history(spark, out).groupBy("device_id").agg(F.count("*").alias("n_history"))
    return (devices.join(current_state(spark, out, "work_state"), "device_id", "left").join(events, "device_id", "left")
            .join(current_state(spark, out, "position_state").drop("modified_date"), "device_id", "left")
            .select("device_id", "data_json", F.coalesce("n_history", F.lit(0).cast("long")).alias("n_history"), "longitude", "latitude", "area", "gps_time"))


def run_service(spark: SparkSession, root: str, out: str, now: dt.datetime | None = None, run: str | None = None,
                records: DataFrame | None = None, answers: DataFrame | None = None) -> None:
    """Route new dispatch records, build requests and replies, and hand them to the outbox.

    ``records`` are by default all that the processor has written under ``out``, ``answers`` the whole table.  Records that an
    earlier run served add nothing.  Sessions, serials and counts go on from the run before, so runs over successive stretches
    of time, with the answers to their records, write what one run over everything writes.  ``run`` names the run.  One that was
    lost must be repeated under its name before the next; it carries on where it stopped.  Repeating a finished run does nothing.

    Each run writes its own part of ``served`` (the new records, with passwords in clear), ``sessions`` (without them),
    ``bin_requests``, ``bag_requests``, ``replies`` (with serials), ``downlinks``, the ``outbox`` and ``service_rejects``.
    """
    run = run or uuid.uuid4().hex
    if sinks.finished(spark, f"{out}/service_rejects/run={run}"):  # written last
        return

    def written(name: str, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = f"{out}/{name}/run={run}"
        if not sinks.finished(spark, path):
            _write(rows, path, partition_by)
        return spark.read.schema(rows.schema).parquet(path)

    records = (spark.read.parquet(f"{out}/dispatch_records") if records is None else records).drop("run")
    answers = table(spark, root, "partner_answers") if answers is None else answers
    new = written("served", _unserved(records.withColumn("date", st.utc_day("gw_time")), out, run), ["date"]).drop("date")
    if now is None:
        now = new.agg(F.timestamp_millis(F.max("time"))).first()[0] or dt.datetime.now()
    state = sinks.read_snapshot(spark, f"{out}/service_state", schemas.SERVICE_STATE)
    if state is None:
        state = spark.createDataFrame([], schemas.SERVICE_STATE)
    rates = key_rates(new, ["terminal"], "gw_time")

    routed = pt.route_to_partner(new, table(spark, root, "partner_catalog"))
    bin_requests = written("bin_requests", pt.bin_partner_requests(routed.out))
    bin_replies = pt.bin_replies(bin_requests, answers)
    events = dsp.bag_events(bag_frames(new.withColumnRenamed("content", "payload_hex")).out)
    sessioned = dsp.with_sessions(events, dsp.answer_book(answers), rates=rates, carried=state).persist()
    bag_requests = written("bag_requests", dsp.bag_partner_requests(sessioned))
    sessions = written("sessions", sessioned.drop("password", "worker_pw", "payload_hex"))
    sessioned.unpersist()
    bag_replies = dsp.bag_replies(dsp.with_partner(sessions, routed.out))
    replies = written("replies", dl.downlink_serials(dl.device_replies(bin_replies.out, bag_replies.out), rates=rates, carried=state))
    downlinks = written("downlinks", dl.downlinks(replies, now))
    written("outbox", sinks.outbox_rows(bin_requests, bag_requests, downlinks))
    if state.filter(F.col("run") == run).isEmpty():
        requests = bin_requests.select("terminal").unionByName(bag_requests.select("terminal"))
        sinks.write_snapshot(carried.merge_service_state(state, sessions, replies, requests, downlinks, run), f"{out}/service_state")
    written("service_rejects", union_ledgers([routed.rejects, bin_replies.rejects, bag_replies.rejects]))


def _unserved(records: DataFrame, out: str, run: str) -> DataFrame:
    """Each record once, without those that other runs served.  Only the dates of ``records`` are compared."""
    spark = records.sparkSession
    once = records.dropDuplicates(["msg_id", "item_no"])
    if not sinks.exists(spark, f"{out}/served"):
        return once
    days = [r.date for r in records.select("date").distinct().collect()]
    served = spark.read.schema("msg_id long, item_no int, run string, date date").parquet(f"{out}/served")
    return once.join(served.filter(F.col("date").isin(days) & (F.col("run") != run)).select("msg_id", "item_no"), ["msg_id", "item_no"], "left_anti")


def terminal_overview(spark: SparkSession, out: str, payloads: DataFrame) -> DataFrame:
    """What the service runs so far know of each terminal with a device frame among ``payloads`` (see ``route_payloads``)."""
    terminals = bin_frames(payloads).out.select("terminal").unionByName(bag_frames(payloads).out.select("terminal"))
    return carried.terminal_overview(terminals, sinks.read_snapshot(spark, f"{out}/service_state", schemas.SERVICE_STATE))


def outbox(spark: SparkSession, out: str) -> DataFrame:
    """The outbox written by ``run_service``."""
    return spark.read.schema(schemas.OUTBOX).parquet(f"{out}/outbox").select(*schemas.OUTBOX.names)
