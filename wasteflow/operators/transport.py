"""From raw connection bytes to uplink messages, and the gateway's acks.

Gateways log what their sockets read as chunks: ``conn_id, seq, gw_time,
data``.  A connection's chunks in ``seq`` order form one byte stream of
one terminal, and frames span chunks.

JT/T 808 frames lie between ``7E`` delimiters.  Framing them needs no
sequential walk: each chunk is split on ``7E`` as ISO-8859-1 text (one
character per byte, so ``07 E0`` never matches), a running count of
delimiters per connection numbers the runs, and the pieces of a run are
concatenated by an ordinary aggregation keyed by ``(conn_id, run)``.  The
running count uses the blocked scan of ``wasteflow.functions.scan``, so a
connection with millions of chunks is still split across many tasks.

GB/T 32960 frames are length-prefixed: where a frame starts depends on the
previous frame's length, and a bad frame closes the connection.  That walk
is sequential within a connection, so connections are hash-partitioned,
sorted by ``seq`` and walked by ``mapInPandas``, which streams each
partition's sorted rows in Arrow batches and keeps only the unfinished
tail of one connection (at most one frame, under 64 KiB) in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wasteflow.functions import binary as B
from wasteflow.functions.once import with_computed
from wasteflow.functions.scan import id_block, running_count
from wasteflow.functions.workers import ensure_importable
from wasteflow.operators.registry import distinct_messages
from wasteflow.operators.rejects import Staged, ledger_rows

JT808_MAX_FRAME = 1024
DELIMITER = "~"  # 0x7E as ISO-8859-1 text

# JT/T 808 commands that the platform acknowledges, and with what.
JT808_REGISTER = 0x0100
JT808_REGISTER_ACK = 0x8100
JT808_GENERAL_ACK = 0x8001
JT808_ACKED_COMMANDS = [0x0002, 0x0003, 0x0102, 0x0200, 0x0704]
DEFAULT_AUTH_CODE = "0000"

# GB/T 32960: a message asks for an answer with this response flag, except
# for these commands.
GB32960_ASKS = 0xFE
GB32960_NO_ACK_COMMANDS = [0x02, 0xC0]
GB32960_HEADER = 24
GB32960_MAGIC = b"\x23\x23"


# --- JT/T 808 framing --------------------------------------------------------

def jt808_frames(chunks: DataFrame, max_bytes: int = JT808_MAX_FRAME, block_size: int = 4096) -> DataFrame:
    """Split each JT/T 808 connection into the runs between ``7E`` bytes.

    Output: ``conn_id, frame_no, raw_hex, n_bytes, oversize, gw_time``, one
    row per non-empty run closed by a ``7E`` (bytes before the first and
    after the last delimiter give nothing).  ``gw_time`` is that of the
    chunk holding the closing delimiter; ``raw_hex`` is still escaped.
    """
    c = (chunks.filter(F.col("protocol") == "jt808")
         .select("conn_id", "seq", "gw_time", F.split(B.iso_text("data"), DELIMITER, -1).alias("pieces"))
         .withColumn("n_delims", (F.size("pieces") - 1).cast("bigint"))
         .withColumn("_blk", id_block("seq", block_size)))
    c = running_count(c, ["conn_id"], ["seq"], "_blk", "d_before", weight="n_delims", total_out="d_total")
    pieces = c.select("conn_id", "seq", "gw_time", "d_before", "d_total", F.size("pieces").alias("n_pieces"),
                      F.posexplode("pieces").alias("pos", "piece"))
    # Run r lies between delimiters r-1 and r: runs 1 .. d_total-1 are closed.
    # The bytes before the first and after the last delimiter are dropped here,
    # before any bytes are gathered, however long they are.
    pieces = (pieces.withColumn("run", F.col("d_before") + F.col("pos"))
              .filter((F.col("run") >= 1) & (F.col("run") < F.col("d_total"))))
    order = F.struct("seq", "pos")
    runs = (pieces.groupBy("conn_id", "run")
            .agg(F.sum(F.length("piece")).cast("int").alias("n_bytes"),
                 F.max_by(F.col("gw_time"), F.when(F.col("pos") < F.col("n_pieces") - 1, order)).alias("end_t"),
                 F.collect_list(F.struct("seq", "pos", "piece")).alias("parts"))
            .filter(F.col("n_bytes") > 0))
    text = F.array_join(F.transform(F.array_sort("parts"), lambda p: p["piece"]), "")
    runs = runs.select("conn_id", "run", B.iso_hex(text).alias("raw_hex"), "n_bytes",
                       (F.col("n_bytes") > max_bytes).alias("oversize"), F.col("end_t").alias("gw_time"))
    runs = runs.withColumn("_blk", id_block("run", block_size))
    runs = running_count(runs, ["conn_id"], ["run"], "_blk", "_no")
    return runs.select("conn_id", F.col("_no").cast("int").alias("frame_no"), "raw_hex", "n_bytes",
                       "oversize", "gw_time")


def jt808_unescaped(raw_hex) -> Column:
    """Hex of a raw JT/T 808 frame with its escapes undone."""
    return B.iso_hex(B.jt808_unescape_text(B.iso_text(F.unhex(raw_hex))))


def jt808_reason(h: Column, oversize: Column) -> Column:
    """Why an unescaped JT/T 808 frame is invalid, or null when it is valid."""
    n = B.nbytes(h)
    ln = B.u16(h, 2).bitwiseAND(F.lit(0x3FF))
    return (F.when(oversize, F.lit("oversize"))
            .when((n < 12) | (n < ln + 13), F.lit("short"))
            .when(B.xor_hex(h, 0, ln + 12) != B.u8(h, ln + 12), F.lit("checksum")))


def jt808_header(h: Column) -> dict[str, Column]:
    """Command, terminal (BCD, leading zeros stripped), serial and body of a valid frame."""
    ln = B.u16(h, 2).bitwiseAND(F.lit(0x3FF))
    return {"cmd": B.u16(h, 0), "terminal": B.strip_leading_zeros(B.hex_slice(h, 4, 6)),
            "serial": B.u16(h, 10), "body_hex": B.hex_slice(h, 12, ln)}


def gb32960_header(h: Column) -> dict[str, Column]:
    """Command, response flag, terminal (VIN without leading '0') and body of a frame."""
    return {"cmd": B.u8(h, 2), "resp_flag": B.u8(h, 3),
            "terminal": B.strip_leading_zeros(B.hex_to_utf8(B.hex_slice(h, 4, 17))),
            "body_hex": B.hex_slice(h, 24, B.u16(h, 22))}


def jt808_messages(frames: DataFrame) -> Staged:
    """Unescape and validate JT/T 808 frames and read their header.

    ``out`` has one row per frame: ``conn_id, frame_no, valid, reason, cmd,
    terminal, serial, body_hex, gw_time, n_bytes`` (header fields null for invalid
    frames).  Reasons: ``oversize``, ``short`` (under 12 bytes or under
    ``13 + len``), ``checksum`` (XOR of the bytes before the checksum byte
    differs from it).  ``rejects`` holds the invalid frames.
    """
    f = with_computed(frames, frames.columns, {"h": jt808_unescaped("raw_hex")})
    tagged = with_computed(f, f.columns, {"reason": jt808_reason(F.col("h"), F.col("oversize"))})
    ok = F.col("reason").isNull()
    header = jt808_header(F.col("h"))
    out = tagged.select("conn_id", "frame_no", ok.alias("valid"), "reason",
                        *[F.when(ok, c).alias(n) for n, c in header.items()], "gw_time", "n_bytes")
    rejects = ledger_rows(tagged, "jt808_messages", F.col("conn_id"), F.col("frame_no"), F.col("raw_hex"))
    return Staged(out, rejects)


def jt808_ingest(chunks: DataFrame, max_bytes: int = JT808_MAX_FRAME) -> Staged:
    """Valid JT/T 808 messages from raw chunks, with the invalid frames as rejects."""
    msgs = jt808_messages(jt808_frames(chunks, max_bytes))
    out = msgs.out.filter("valid").select("conn_id", "frame_no", "terminal", "cmd", "serial", "body_hex",
                                          "gw_time")
    return Staged(out, msgs.rejects)


# --- GB/T 32960 framing -------------------------------------------------------

GB32960_WALK_SCHEMA = T.StructType([
    T.StructField("conn_id", T.StringType()),
    T.StructField("frame_no", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("frame_hex", T.StringType()),
    T.StructField("gw_time", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


class Gb32960Walker:
    """The framing state of one connection: unread bytes, where they start in
    the stream, the next frame number and whether a bad frame closed it.

    ``feed`` appends one chunk and returns the frames it completes; a
    closing row has ``frame_no`` -1, the offset of the bad frame and its
    reason.  The state is a few scalars plus at most one partial frame, so
    it can be carried between micro-batches as well as between rows.
    """

    __slots__ = ("buf", "start", "frame_no", "closed")

    def __init__(self, buf: bytes = b"", start: int = 0, frame_no: int = 0, closed: bool = False):
        self.buf = bytearray(buf)
        self.start = start
        self.frame_no = frame_no
        self.closed = closed

    def feed(self, data: bytes) -> list[tuple[int, int, str | None, str | None]]:
        out: list[tuple[int, int, str | None, str | None]] = []
        if self.closed:
            return out
        self.buf.extend(data)
        pos = 0
        buf = self.buf
        while True:
            remaining = len(buf) - pos
            if remaining < GB32960_HEADER:
                break
            ln = (buf[pos + 22] << 8) | buf[pos + 23]
            total = GB32960_HEADER + ln + 1
            if remaining < total:
                break
            frame = bytes(buf[pos:pos + total])
            bad = None
            if frame[:2] != GB32960_MAGIC:
                bad = "bad_magic"
            elif int(np.bitwise_xor.reduce(np.frombuffer(frame[:-1], dtype=np.uint8))) != frame[-1]:
                bad = "checksum"
            if bad is not None:
                out.append((-1, self.start + pos, None, bad))
                self.closed = True
                pos = len(buf)
                break
            out.append((self.frame_no, self.start + pos, frame.hex().upper(), None))
            self.frame_no += 1
            pos += total
        del buf[:pos]
        self.start += pos
        return out


def _walk_gb32960(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conn = None
    walker = None
    rows: list[tuple] = []
    for pdf in batches:
        for conn_id, gw_time, data in zip(pdf["conn_id"], pdf["gw_time"], pdf["data"]):
            if conn_id != conn:
                conn, walker = conn_id, Gb32960Walker()
            for frame_no, offset, frame_hex, reason in walker.feed(bytes(data)):
                rows.append((conn_id, frame_no, offset, frame_hex, gw_time, reason))
        if len(rows) >= 4096:
            yield pd.DataFrame(rows, columns=GB32960_WALK_SCHEMA.fieldNames())
            rows = []
    if rows:
        yield pd.DataFrame(rows, columns=GB32960_WALK_SCHEMA.fieldNames())


def gb32960_walk(chunks: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Frames and closing rows of every GB/T 32960 connection (see ``Gb32960Walker``).

    Output: ``conn_id, frame_no, offset, frame_hex, gw_time, reason``; a
    frame's ``gw_time`` is that of the chunk holding its last byte.
    """
    ensure_importable(chunks.sparkSession)
    c = chunks.filter(F.col("protocol") == "gb32960").select("conn_id", "seq", "gw_time", "data")
    parts = c.repartition(num_partitions, "conn_id") if num_partitions else c.repartition("conn_id")
    return parts.sortWithinPartitions("conn_id", "seq").mapInPandas(_walk_gb32960, GB32960_WALK_SCHEMA)


def gb32960_frames(chunks: DataFrame, num_partitions: int | None = None) -> Staged:
    """``conn_id, frame_no, offset, frame_hex`` per frame plus one row with
    ``frame_no`` -1 per closed connection; the closing rows are also rejects
    (reasons ``bad_magic`` and ``checksum``)."""
    walked = gb32960_walk(chunks, num_partitions)
    rejects = ledger_rows(walked, "gb32960_frames", F.col("conn_id"), F.col("frame_no"))
    return Staged(walked, rejects)


def gb32960_messages(frames: DataFrame) -> DataFrame:
    """Command, response flag, terminal and body of each valid GB/T 32960 frame.

    The terminal is the 17-byte VIN as ASCII without leading '0'
    characters; the encryption byte is ignored.
    """
    header = gb32960_header(F.col("frame_hex"))
    return (frames.filter(F.col("frame_no") >= 0)
            .select("conn_id", "frame_no", *[c.alias(n) for n, c in header.items()], "gw_time"))


def gb32960_ingest(chunks: DataFrame, num_partitions: int | None = None) -> Staged:
    """Valid GB/T 32960 messages from raw chunks, with closed connections as rejects."""
    frames = gb32960_frames(chunks, num_partitions)
    out = gb32960_messages(frames.out).select("conn_id", "frame_no", "terminal", "cmd", "resp_flag",
                                              "body_hex", "gw_time")
    return Staged(out, frames.rejects)


# --- acknowledgements ------------------------------------------------------------

def jt808_acks(messages: DataFrame, auth_code: str = DEFAULT_AUTH_CODE) -> DataFrame:
    """The platform's answer to each JT/T 808 message that needs one.

    Registration (0100) gets 8100 with ``serial, 00, auth code``; the
    commands in ``JT808_ACKED_COMMANDS`` get 8001 with ``serial, cmd, 00``.
    Output: ``msg_id, terminal, ack_cmd, ack_body_hex`` plus ``gw_time``.
    """
    # Filtered before replays are dropped, so that only messages that get an answer are shuffled, and without their bodies.
    wanted = (F.col("protocol") == "jt808") & F.col("cmd").isin(JT808_REGISTER, *JT808_ACKED_COMMANDS)
    m = distinct_messages(messages.filter(wanted).select("msg_id", "terminal", "cmd", "serial", "gw_time"))
    serial = B.int_hex(F.col("serial"), 2)
    ack_cmd = (F.when(F.col("cmd") == JT808_REGISTER, F.lit(JT808_REGISTER_ACK))
               .when(F.col("cmd").isin(JT808_ACKED_COMMANDS), F.lit(JT808_GENERAL_ACK)))
    body = (F.when(F.col("cmd") == JT808_REGISTER, F.concat(serial, F.lit("00"), B.ascii_hex(F.lit(auth_code))))
            .otherwise(F.concat(serial, B.int_hex(F.col("cmd"), 2), F.lit("00"))))
    return m.select("msg_id", "terminal", ack_cmd.alias("ack_cmd"), body.alias("ack_body_hex"), "gw_time")


def gb32960_acks(messages: DataFrame, short_echo: bool = False) -> DataFrame:
    """The answer frame to each GB/T 32960 message that asks for one.

    The answer echoes command and body with response flag 01 and
    encryption byte 01; the VIN is padded back to 17 characters.  With
    ``short_echo`` the body is cut to its first 6 bytes and shorter bodies
    get no answer.  Output: ``msg_id, terminal, ack_hex`` plus ``cmd, gw_time``.
    """
    m = distinct_messages(messages.filter(
        (F.col("protocol") == "gb32960") & (F.col("resp_flag") == GB32960_ASKS)
        & ~F.col("cmd").isin(GB32960_NO_ACK_COMMANDS)))
    body = F.upper(F.hex("body"))
    if short_echo:
        m = m.filter(F.length("body") >= 6)
        body = B.hex_slice(body, 0, 6)
    return m.select("msg_id", "terminal", B.gb32960_frame(F.col("cmd"), F.lit(1), F.col("terminal"), body)
                    .alias("ack_hex"), "cmd", "gw_time")


def gateway_acks(messages: DataFrame, auth_code: str = DEFAULT_AUTH_CODE, short_echo: bool = False,
                 block_micros: int = 3_600_000_000) -> DataFrame:
    """Whole acknowledgement frames for both transports.

    JT/T 808 acks carry the platform's own serial: a wrapping 16-bit
    counter per terminal over its acks in ``(gw_time, msg_id)`` order.
    Output: ``msg_id, terminal, protocol, ack_cmd, ack_hex``.
    """
    from wasteflow.functions.scan import key_rates, with_time_blocks

    rates = key_rates(messages, ["terminal"], "gw_time")
    j = with_time_blocks(jt808_acks(messages, auth_code), ["terminal"], "gw_time", "_blk", block_micros, rates=rates)
    j = running_count(j, ["terminal"], ["gw_time", "msg_id"], "_blk", "_n")
    jt = j.select("msg_id", "terminal", F.lit("jt808").alias("protocol"), "ack_cmd",
                  B.jt808_frame(F.col("ack_cmd"), F.col("terminal"), F.col("_n") % 65536,
                                F.col("ack_body_hex")).alias("ack_hex"))
    gb = gb32960_acks(messages, short_echo).select("msg_id", "terminal", F.lit("gb32960").alias("protocol"),
                                                   F.col("cmd").alias("ack_cmd"), "ack_hex")
    return jt.unionByName(gb)


def frames_with_protocol(jt: DataFrame, gb: DataFrame) -> DataFrame:
    """JT/T 808 and GB/T 32960 ingest rows in one table with a protocol column."""
    a = jt.select("conn_id", "frame_no", F.lit("jt808").alias("protocol"), "terminal", "cmd", "serial",
                  F.lit(None).cast("int").alias("resp_flag"), "body_hex", "gw_time")
    b = gb.select("conn_id", "frame_no", F.lit("gb32960").alias("protocol"), "terminal", "cmd",
                  F.lit(None).cast("int").alias("serial"), "resp_flag", "body_hex", "gw_time")
    return a.unionByName(b)
