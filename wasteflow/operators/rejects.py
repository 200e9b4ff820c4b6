"""The reject ledger: every row a stage discards, with stage and reason.

Stages tag rows with a ``reason`` column (null when accepted); the
accepted rows flow on and the tagged ones become ledger rows of a fixed
shape, so for every stage accepted plus rejected equals its input.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow import schemas

# A dispenser frame (F1 5B B5, two bytes of id, a length) whose next two bytes can't be read as another function than a
# card password (write 02) or a worker login (write 03): cut off, escaped, or one of those.
_MAY_HOLD_PASSWORD = "F15BB5(?!(?:(?!7D)[0-9A-F]{2}){3}(?!200[23])(?!7D)[0-9A-F]{2}(?!7D)[0-9A-F]{2})"

LEDGER_COLUMNS = [f.name for f in schemas.REJECTS.fields]


class Staged(NamedTuple):
    """Output of a stage that can discard rows."""
    out: DataFrame
    rejects: DataFrame


def without_passwords(hex_text: Column) -> Column:
    """Rejected bytes as hex; null where they may hold a password."""
    return F.when(~F.upper(hex_text).rlike(_MAY_HOLD_PASSWORD), hex_text)


def ledger_rows(tagged: DataFrame, stage: str, source: Column, item: Column,
                detail_hex: Column | None = None, reason: str = "reason") -> DataFrame:
    """Ledger rows for the rows of ``tagged`` whose reason is set."""
    detail = F.lit(None).cast("string") if detail_hex is None else detail_hex
    return (tagged.filter(F.col(reason).isNotNull())
            .select(F.lit(stage).alias("stage"),
                    source.cast("string").alias("source"),
                    item.cast("bigint").alias("item"),
                    F.col(reason).alias("reason"),
                    without_passwords(detail.cast("string")).alias("detail_hex")))


def split(tagged: DataFrame, stage: str, source: Column, item: Column,
          detail_hex: Column | None = None, reason: str = "reason") -> Staged:
    """Split a tagged frame into accepted rows (reason dropped) and ledger rows."""
    out = tagged.filter(F.col(reason).isNull()).drop(reason)
    return Staged(out, ledger_rows(tagged, stage, source, item, detail_hex, reason))


def union_ledgers(parts: Iterable[DataFrame]) -> DataFrame:
    """One ledger from many stages."""
    parts = [p.select(*LEDGER_COLUMNS) for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_summary(ledger: DataFrame, stage_inputs: DataFrame) -> DataFrame:
    """Rejected rows per (stage, reason) with their share of the stage's input.

    ``stage_inputs`` has one row per stage: ``stage, n_input``.
    """
    counts = ledger.groupBy("stage", "reason").agg(F.count(F.lit(1)).alias("n"))
    # one row per stage: a few dozen rows at any scale
    return (counts.join(F.broadcast(stage_inputs), "stage", "left")
            .select("stage", "reason", "n",
                    (F.col("n") / F.col("n_input")).cast("double").alias("share")))
