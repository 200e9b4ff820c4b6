"""Dispenser card and worker sessions as a stream.

Uplinks, report batches and partner answers arrive in any order and any
batches.  Each micro-batch adds its dispenser events and answers to a log; the
log is the state that survives restarts.  Sessions are computed from it by the
batch scan over a terminal's events in time order, so an event or answer
counts however late it arrives, and rows given earlier are corrected.  The log
holds no passwords.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wasteflow import schemas
from wasteflow.operators import bags as bag_ops
from wasteflow.operators import dispensers as dsp
from wasteflow.operators import payloads as pl
from wasteflow.sources import sinks
from wasteflow.streaming.processor import RegistryCache, empty
from wasteflow.streaming.runner import run_available

EVENTS = ("msg_id bigint, item_no int, terminal string, gw_time timestamp, rw int, fn int, action string, decoded boolean, "
          "user_id string, worker_id string, batch_id bigint, source string")


def session_events(uplinks: DataFrame, reports: DataFrame, registry: DataFrame) -> DataFrame:
    """What sessions depend on of each dispenser event."""
    rows = pl.payload_rows(pl.supported_commands(uplinks).out, pl.report_payloads(reports).out)
    events = dsp.bag_events(bag_ops.bag_frames(pl.route_payloads(rows, registry).out).out)
    return events.selectExpr("msg_id", "cast(item_no as int) item_no", "terminal", "gw_time", "cast(rw as int) rw", "cast(fn as int) fn",
                             "action", "decoded", "user_id", "worker_id")


def stream_sessions(spark: SparkSession, uplinks: DataFrame, reports: DataFrame, answers: DataFrame, registry: RegistryCache,
                    out_dir: str, checkpoint_dir: str) -> None:
    """Log everything available on the three streams under ``out_dir``; read the result with ``current_sessions``."""
    def log_events(source: str):
        def run_batch(batch: DataFrame, batch_id: int) -> None:
            up, rep = (batch, empty(spark, "report_batches")) if source == "uplinks" else (empty(spark, "uplinks"), batch)
            sinks.write_batch(session_events(up, rep, registry.get()), f"{out_dir}/events/source={source}", batch_id)
        return run_batch

    run_available(uplinks, f"{checkpoint_dir}/uplinks", for_each_batch=log_events("uplinks"))
    run_available(reports, f"{checkpoint_dir}/reports", for_each_batch=log_events("reports"))
    run_available(answers, f"{checkpoint_dir}/answers",
                  for_each_batch=lambda batch, batch_id: sinks.write_batch(batch, f"{out_dir}/answers", batch_id))


def current_sessions(spark: SparkSession, out_dir: str, terminals: DataFrame | None = None) -> DataFrame:
    """Each dispenser event logged so far with the sessions in force before it; of some ``terminals`` only, if given."""
    events = spark.read.schema(EVENTS).parquet(f"{out_dir}/events").drop("batch_id", "source").dropDuplicates(["msg_id", "item_no"])
    if terminals is not None:
        events = events.join(terminals.select("terminal").distinct(), "terminal", "left_semi")
    answers = sinks.read_batches(spark, f"{out_dir}/answers", schemas.INPUTS["partner_answers"]).drop("batch_id")
    return dsp.with_sessions(events, dsp.answer_book(answers)).select(
        "msg_id", "item_no", "terminal", "card_id", "card_token", "worker_token")
