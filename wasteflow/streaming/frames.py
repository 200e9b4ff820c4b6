"""Framing both transports as a stream.

Chunks of a connection arrive in ``seq`` order, possibly spread over many
micro-batches.  ``applyInPandasWithState`` keyed by ``conn_id`` keeps,
per connection, only what the next chunk needs: the bytes after the last
complete frame, the next frame number, and (GB/T 32960) whether a bad
frame closed the connection.  A JT/T 808 run longer than the frame limit
keeps its length but not its bytes, since it can only be rejected, so the
state stays bounded whatever a device sends.

The stateful step emits raw frames; validation and header reading are the
same column expressions as in batch, applied after it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wasteflow.functions.once import with_computed
from wasteflow.functions.workers import ensure_importable
from wasteflow.operators import transport as tr

RAW_FRAMES = T.StructType([
    T.StructField("conn_id", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("frame_no", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("frame_hex", T.StringType()),
    T.StructField("n_bytes", T.IntegerType()),
    T.StructField("gw_time", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])

FRAME_STATE = T.StructType([
    T.StructField("protocol", T.StringType()),
    T.StructField("buf", T.BinaryType()),
    T.StructField("start", T.LongType()),
    T.StructField("frame_no", T.IntegerType()),
    T.StructField("closed", T.BooleanType()),
    T.StructField("started", T.BooleanType()),
    T.StructField("run_bytes", T.LongType()),
])


class Jt808Splitter:
    """Runs between 7E bytes, fed chunk by chunk.

    ``run_bytes`` counts the bytes of the current run; its content is kept
    only up to ``max_bytes``, beyond which the run is oversize anyway.
    """

    def __init__(self, buf: bytes = b"", frame_no: int = 0, started: bool = False, run_bytes: int = 0,
                 max_bytes: int = tr.JT808_MAX_FRAME):
        self.buf = bytearray(buf)
        self.frame_no = frame_no
        self.started = started
        self.run_bytes = run_bytes
        self.max_bytes = max_bytes

    def feed(self, data: bytes) -> list[tuple[int, str | None, int]]:
        out = []
        parts = data.split(b"\x7e")
        for i, part in enumerate(parts):
            if self.started:
                self.run_bytes += len(part)
                if len(self.buf) <= self.max_bytes:
                    self.buf.extend(part[: self.max_bytes + 1 - len(self.buf)])
            if i < len(parts) - 1:  # a delimiter follows this part
                if self.started and self.run_bytes > 0:
                    raw = bytes(self.buf).hex().upper() if self.run_bytes <= self.max_bytes else None
                    out.append((self.frame_no, raw, self.run_bytes))
                    self.frame_no += 1
                self.started = True
                self.buf = bytearray()
                self.run_bytes = 0
        return out


def _frame_connection(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (conn_id,) = key
    chunks = pd.concat(list(pdfs)).sort_values("seq")
    if state.exists:
        protocol, buf, start, frame_no, closed, started, run_bytes = state.get
        buf = bytes(buf) if buf is not None else b""
    else:
        protocol = chunks["protocol"].iloc[0]
        buf, start, frame_no, closed, started, run_bytes = b"", 0, 0, False, False, 0
    rows = []
    if protocol == "jt808":
        sp = Jt808Splitter(buf, frame_no, started, run_bytes)
        for t, data in zip(chunks["gw_time"], chunks["data"]):
            for no, raw, n in sp.feed(bytes(data)):
                rows.append((conn_id, protocol, no, None, raw, n, t, None))
        state.update((protocol, bytes(sp.buf), 0, sp.frame_no, False, sp.started, sp.run_bytes))
    else:
        walker = tr.Gb32960Walker(buf, start, frame_no, closed)
        for t, data in zip(chunks["gw_time"], chunks["data"]):
            for no, offset, frame_hex, reason in walker.feed(bytes(data)):
                n = len(frame_hex) // 2 if frame_hex else None
                rows.append((conn_id, protocol, no, offset, frame_hex, n, t, reason))
        state.update((protocol, bytes(walker.buf), walker.start, walker.frame_no, walker.closed, True, 0))
    yield pd.DataFrame(rows, columns=RAW_FRAMES.fieldNames())


def raw_frames(chunks: DataFrame) -> DataFrame:
    """Frames of every connection as their last byte arrives (a stream or a table)."""
    ensure_importable(chunks.sparkSession)
    return (chunks.select("conn_id", "protocol", "seq", "gw_time", "data")
            .groupBy("conn_id")
            .applyInPandasWithState(_frame_connection, RAW_FRAMES, FRAME_STATE, "append",
                                    GroupStateTimeout.NoTimeout))


def stream_frames(chunks: DataFrame) -> DataFrame:
    """Validated messages of both transports, with a protocol column.

    Equals ``jt808_ingest`` and ``gb32960_ingest`` over the same chunks.
    Both transports are parsed in one projection over the single stateful
    step (a streaming plan may hold only one).
    """
    raw = raw_frames(chunks).filter(F.col("frame_no") >= 0).drop("reason")
    is_jt = F.col("protocol") == "jt808"
    h = F.when(is_jt, tr.jt808_unescaped(F.coalesce(F.col("frame_hex"), F.lit("")))).otherwise(F.col("frame_hex"))
    f = with_computed(raw, raw.columns, {"h": h})
    reason = F.when(is_jt, tr.jt808_reason(F.col("h"), F.col("n_bytes") > tr.JT808_MAX_FRAME))
    f = with_computed(f, f.columns, {"reason": reason}).filter(F.col("reason").isNull())
    jt, gb = tr.jt808_header(F.col("h")), tr.gb32960_header(F.col("h"))
    return f.select(
        "conn_id", "frame_no", "protocol",
        F.when(is_jt, jt["terminal"]).otherwise(gb["terminal"]).alias("terminal"),
        F.when(is_jt, jt["cmd"]).otherwise(gb["cmd"]).alias("cmd"),
        F.when(is_jt, jt["serial"]).alias("serial"),
        F.when(~is_jt, gb["resp_flag"]).alias("resp_flag"),
        F.when(is_jt, jt["body_hex"]).otherwise(gb["body_hex"]).alias("body_hex"),
        "gw_time")
