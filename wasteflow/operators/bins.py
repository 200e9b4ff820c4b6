"""Smart-bin payloads: frame layout and the six reported functions.

Frame: ``F1 FE FE addr[3] fn:i8 len:i8 content[len] sum:1 16``.  Magic,
checksum and end byte are not verified by devices' peers either, so a
frame is accepted on length alone.  Integers are big-endian.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow.functions import binary as B
from wasteflow.functions.jsontext import json_number, json_value
from wasteflow.functions.once import with_computed
from wasteflow.operators.decoding import Content, Decoder, signed_seq, typed_table
from wasteflow.operators.rejects import Staged, split

FRAME_CARRY = ["msg_id", "item_no", "terminal", "device_id", "owner", "trash_type",
               "protocol_type", "resp_cmd", "gw_time", "payload_hex", "cmd"]


def bin_frames(routed: DataFrame) -> Staged:
    """Split bin payloads into address, function and content.

    Ledger reasons: ``short`` (under 10 bytes or under 10 + len bytes) and
    ``negative_length`` (length byte 0x80 or more).  Bytes after the end
    byte are ignored.
    """
    p = F.col("payload_hex")
    n = B.nbytes(p)
    ln = B.u8(p, 7)
    rows = routed.filter(F.col("trash_type") == "trash-bin")
    reason = (F.when(n < 10, F.lit("short"))
              .when(ln >= 0x80, F.lit("negative_length"))
              .when(n < ln + 10, F.lit("short")))
    tagged = with_computed(rows, [c for c in FRAME_CARRY if c in rows.columns],
                           {"addr_hex": B.hex_slice(p, 3, 3), "fn": B.u8(p, 6),
                            "content_hex": B.hex_slice(p, 8, ln), "reason": reason})
    return split(tagged, "bin_frames", F.col("msg_id"), F.col("item_no"), F.col("payload_hex"))


def _tenths(x: Column) -> Column:
    return (x.cast("decimal(10,0)") / F.lit(10)).cast("decimal(6,1)")


def _hundredths(x: Column) -> Column:
    return (x.cast("decimal(10,0)") / F.lit(100)).cast("decimal(7,2)")


def _auth_fields(c: Content) -> dict[str, Column]:
    n = B.at_u8(c.b, 1)
    return {"auth_type": B.at_i8(c.b, 0), "auth_content": B.hex_to_utf8(B.hex_slice(c.h, 2, n))}


def _auth_valid(c: Content) -> Column:
    return (F.size(c.b) >= 2) & (F.size(c.b) >= B.at_u8(c.b, 1) + 2)


def _auth_params(f: dict[str, Column]) -> Column:
    return F.create_map(F.lit("authContent"), json_value(f["auth_content"]),
                        F.lit("authType"), json_number(f["auth_type"]))


# --- function 03: status -------------------------------------------------

def _status_fields(c: Content) -> dict[str, Column]:
    sign, t, n = B.at_i8(c.b, 0), B.at_i16(c.b, 1), B.at_i8(c.b, 3)
    temp = _tenths(F.when(sign == 1, -t).otherwise(t))
    return {"temperature": temp,
            "categories": signed_seq(n, lambda i: B.at_i8(c.b, i * 2 + 4)),
            "distances": signed_seq(n, lambda i: B.at_u8(c.b, i * 2 + 5))}


def _status_valid(c: Content) -> Column:
    return (F.size(c.b) >= 4) & (F.size(c.b) >= F.greatest(B.at_i8(c.b, 3), F.lit(0)) * 2 + 4)


def _status_params(f):
    return F.create_map(F.lit("binsRange"), F.to_json(f["distances"]),
                        F.lit("temperature"), json_number(f["temperature"].cast("double")))


# --- function 05: deposit ------------------------------------------------

def _deposit_fields(c: Content) -> dict[str, Column]:
    n = B.at_u8(c.b, 1)
    m = B.at_i8(c.b, n + 2)
    base = n + 3

    def rec(i):
        o = base + i * 7
        return F.struct(B.at_i8(c.b, o).alias("category"),
                        _hundredths(B.at_i16(c.b, o + 1)).alias("weight"),
                        _hundredths(B.at_i16(c.b, o + 3)).alias("before"),
                        _hundredths(B.at_i16(c.b, o + 5)).alias("after"))
    fields = _auth_fields(c)
    fields["records"] = signed_seq(m, rec)
    return fields


def _deposit_valid(c: Content) -> Column:
    n = B.at_u8(c.b, 1)
    return (_auth_valid(c) & (F.size(c.b) >= n + 3)
            & (F.size(c.b) >= n + 3 + F.greatest(B.at_i8(c.b, n + 2), F.lit(0)) * 7))


def _deposit_params(f):
    weights = F.transform(f["records"], lambda r: F.struct(
        r["after"].cast("double").alias("after"), r["before"].cast("double").alias("before"),
        r["category"].alias("category"), r["weight"].cast("double").alias("weight")))
    return F.create_map(F.lit("authContent"), json_value(f["auth_content"]),
                        F.lit("authType"), json_number(f["auth_type"]),
                        F.lit("binsWeight"), F.to_json(weights))


# --- function 06: faults -------------------------------------------------

def _fault_fields(c: Content) -> dict[str, Column]:
    n = B.at_i8(c.b, 0)
    return {"categories": signed_seq(n, lambda i: B.at_i8(c.b, i * 2 + 1)),
            "faults": signed_seq(n, lambda i: B.at_i8(c.b, i * 2 + 2))}


def _fault_valid(c: Content) -> Column:
    return (F.size(c.b) >= 1) & (F.size(c.b) >= F.greatest(B.at_i8(c.b, 0), F.lit(0)) * 2 + 1)


def _fault_params(f):
    return F.create_map(F.lit("binsFault"), F.to_json(f["faults"]))


# --- function 3C: tilt ---------------------------------------------------

def _tilt_fields(c: Content) -> dict[str, Column]:
    return {"h_deg": _tenths(B.at_u16(c.b, 0) - 10000),
            "v_deg": _tenths(B.at_u16(c.b, 2) - 10000),
            "overflow": B.at_i8(c.b, 4)}


def _tilt_params(f):
    return F.create_map(F.lit("hDeg"), json_number(f["h_deg"].cast("double")),
                        F.lit("overflow"), json_number(f["overflow"]),
                        F.lit("vDeg"), json_number(f["v_deg"].cast("double")))


STATUS = Decoder("bin_status", 0x03, None, _status_valid, _status_fields, _status_params)
USER_QUERY = Decoder("bin_user_queries", 0x04, None, _auth_valid, _auth_fields, _auth_params)
DEPOSIT = Decoder("bin_deposits", 0x05, None, _deposit_valid, _deposit_fields, _deposit_params)
FAULTS = Decoder("bin_faults", 0x06, None, _fault_valid, _fault_fields, _fault_params)
CLEANING = Decoder("bin_cleanings", 0x07, None, _auth_valid, _auth_fields, _auth_params)
TILT = Decoder("bin_tilt", 0x3C, None, lambda c: F.size(c.b) >= 5, _tilt_fields, _tilt_params)

BIN_DECODERS = [STATUS, USER_QUERY, DEPOSIT, FAULTS, CLEANING, TILT]

_EVENT_KEYS = ["msg_id", "item_no", "device_id", "terminal", "gw_time"]


def _decode(frames: DataFrame, d: Decoder) -> Staged:
    keep = [c for c in _EVENT_KEYS if c in frames.columns]
    return typed_table(frames, d, keep, "decode_events")


def bin_status(frames: DataFrame) -> Staged:
    """Function 03: temperature (tenths, negated when the sign byte is 1) and
    category and fill distance per compartment."""
    return _decode(frames, STATUS)


def bin_user_queries(frames: DataFrame) -> Staged:
    """Function 04: credential type and text of a user lookup."""
    return _decode(frames, USER_QUERY)


def bin_deposits(frames: DataFrame) -> Staged:
    """Function 05: credential plus per-compartment category and weights
    (hundredths of a unit; the weight is as sent, never derived)."""
    return _decode(frames, DEPOSIT)


def bin_deposit_lines(deposits: DataFrame) -> DataFrame:
    """One row per compartment record of each deposit."""
    lines = deposits.select("msg_id", "item_no", "device_id", "gw_time", "auth_content",
                            F.posexplode("records").alias("line_no", "r"))
    return lines.select("msg_id", "item_no", F.col("line_no").cast("int").alias("line_no"),
                        "device_id", "gw_time", "auth_content",
                        F.col("r.category").alias("category"), F.col("r.weight").alias("weight"),
                        F.col("r.before").alias("before_w"), F.col("r.after").alias("after_w"))


def bin_faults(frames: DataFrame) -> Staged:
    """Function 06: category and signed fault code per compartment."""
    return _decode(frames, FAULTS)


def bin_cleanings(frames: DataFrame) -> Staged:
    """Function 07: a cleaner's check-in credential."""
    return _decode(frames, CLEANING)


def bin_tilt(frames: DataFrame) -> Staged:
    """Function 3C: horizontal and vertical tilt in tenths of a degree
    (offset 10000) and the overflow flag."""
    return _decode(frames, TILT)
