"""Decoder specifications shared by the typed event tables and decode_events.

A decoder for one payload function is a set of column expressions over
the frame's ``content_hex``: a validity test (enough bytes), the typed
fields, and the parameter map (name -> JSON text) those fields give.
The typed tables select one function's fields; ``decode_events``
evaluates every decoder in one ``CASE`` pass over the frames, so the
frames are read once however many functions there are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Decoder:
    """How to decode one payload function of one device kind."""
    name: str
    fn: int
    rw: int | None
    valid: Callable[["Content"], Column]
    fields: Callable[["Content"], dict[str, Column]]
    params: Callable[[dict[str, Column]], Column]
    redacted: tuple[str, ...] = ()


class Content(NamedTuple):
    """A frame's content as a byte array (``b``) and as hex text (``h``)."""
    b: Column
    h: Column


def content_col() -> Content:
    return Content(F.col("content_bytes"), F.col("content_hex"))


def with_content_bytes(frames: DataFrame) -> DataFrame:
    """Frames with their content converted once to an ``array<int>`` of bytes."""
    from wasteflow.functions.binary import byte_array
    return frames.withColumn("content_bytes", byte_array("content_hex"))


def matches(d: Decoder) -> Column:
    cond = F.col("fn") == d.fn
    if d.rw is not None:
        cond = cond & (F.col("rw") == d.rw)
    return cond


def typed_table(frames: DataFrame, d: Decoder, keep: list[str], stage: str):
    """Rows of ``frames`` for decoder ``d`` with its typed fields; short
    content becomes a ledger row ``short_content``."""
    from wasteflow.functions.once import with_computed
    from wasteflow.operators.rejects import split

    c = content_col()
    rows = with_content_bytes(frames.filter(matches(d)))
    fields = d.fields(c)
    computed = dict(fields)
    computed["reason"] = F.when(~F.coalesce(d.valid(c), F.lit(False)), F.lit("short_content"))
    tagged = with_computed(rows, [*keep, "content_hex"], computed)
    detail = F.lit(None).cast("string") if d.redacted else F.col("content_hex")
    staged = split(tagged, stage, F.col("msg_id"), F.col("item_no"), detail)
    return staged._replace(out=staged.out.drop("content_hex"))


def signed_seq(n: Column, f: Callable[[Column], Column]) -> Column:
    """``[f(0), ..., f(n-1)]``, empty when ``n`` is zero or negative."""
    return F.when(n > 0, F.transform(F.sequence(F.lit(0), n - 1), f)).otherwise(
        F.array_repeat(f(F.lit(0)), 0))
