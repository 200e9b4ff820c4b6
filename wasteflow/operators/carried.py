"""What one run of the service hands to the next: sessions, reply counts and outbox counts of each terminal."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.operators import dispensers as dsp
from wasteflow.operators.downlinks import wrapped

SESSIONS = ["card", "token", "worker"]
COUNTS = ["n_replies", "n_requests", "n_downlinks"]


def merge_service_state(stored: DataFrame, sessioned: DataFrame, replies: DataFrame, requests: DataFrame, downlinks: DataFrame,
                        run: str) -> DataFrame:
    """The state (schema SERVICE_STATE) after a run with these dispenser events and rows, each of which has a ``terminal``.

    The latest change of a session wins, so one row for each terminal is enough to go on from.
    """
    changes = sessioned.select("terminal", *(change.alias(name) for name, change in dsp.session_changes().items()))
    counted = [rows.select("terminal", F.lit(1).cast("long").alias(name)) for name, rows in zip(COUNTS, (replies, requests, downlinks))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [stored.drop("run"), changes, *counted])
    return rows.groupBy("terminal").agg(*(F.max(c).alias(c) for c in SESSIONS), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS)).withColumn(
        "run", F.lit(run))


def terminal_overview(terminals: DataFrame, state: DataFrame) -> DataFrame:
    """For each of ``terminals``, its sessions in force, outbox rows and next serial; nulls and zeros where the service had nothing to do."""
    sessions = [c.alias(name) for name, c in dsp.session_in_force().items()]
    counts = {c: F.coalesce(c, F.lit(0).cast("long")) for c in COUNTS}
    return terminals.select("terminal").distinct().join(state, "terminal", "left").select(
        "terminal", *sessions, counts["n_requests"].alias("n_requests"), counts["n_downlinks"].alias("n_downlinks"),
        wrapped(counts["n_replies"]).alias("next_serial"))
