"""Bag-dispenser payloads: frame layout and the written functions.

Frame: ``F1 5B B5 id[2] len:u8 rw:u8 fn:i8 content[len-2]``.  There is no
checksum and the magic is not verified.  ``rw`` is 0x20 for writes (the
device reports something) and 0x40 for reads (the device asks for data);
read frames carry no parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow.functions import binary as B
from wasteflow.functions.jsontext import json_value
from wasteflow.functions.once import with_computed
from wasteflow.operators.bins import FRAME_CARRY
from wasteflow.operators.decoding import Content, Decoder, typed_table
from wasteflow.operators.rejects import Staged, split

WRITE, READ = 0x20, 0x40

# Parameter names whose values are secrets; they are shown as this mask
# everywhere except dispatch records and partner requests.
SECRET_PARAMS = ("password", "workerPw")
MASK = "***"


def bag_frames(routed: DataFrame) -> Staged:
    """Split dispenser payloads into frame id, read/write flag, function and content.

    Ledger reason ``short``: under 8 bytes, under 6 + len bytes, or len < 2.
    """
    p = F.col("payload_hex")
    n = B.nbytes(p)
    ln = B.u8(p, 5)
    rows = routed.filter(F.col("trash_type") == "trash-bag")
    reason = F.when((n < 8) | (n < ln + 6) | (ln < 2), F.lit("short"))
    tagged = with_computed(rows, [c for c in FRAME_CARRY if c in rows.columns],
                           {"frame_id_hex": B.hex_slice(p, 3, 2), "rw": B.u8(p, 6), "fn": B.u8(p, 7),
                            "content_hex": B.hex_slice(p, 8, ln - 2), "reason": reason})
    return split(tagged, "bag_frames", F.col("msg_id"), F.col("item_no"), F.col("payload_hex"))


# --- write 01: card swipe ------------------------------------------------

def _swipe_fields(c: Content) -> dict[str, Column]:
    first = F.array_position(F.transform(c.b, lambda x: x.between(1, 127)), True)
    text = F.when(first > 0, B.hex_tail(c.h, first - 1)).otherwise(c.h)
    return {"user_id": B.hex_to_utf8(text)}


def _swipe_params(f):
    return F.create_map(F.lit("userId"), json_value(f["user_id"]))


# --- write 02 and 03: card password, worker login -------------------------

def _password_fields(c: Content) -> dict[str, Column]:
    return {"kind": F.lit("card"), "worker_id": F.lit(None).cast("string"), "password": B.hex_to_utf8(c.h)}


def _password_params(f):
    return F.create_map(F.lit("password"), json_value(f["password"]))


def _login_fields(c: Content) -> dict[str, Column]:
    return {"kind": F.lit("worker"), "worker_id": B.hex_to_utf8(B.hex_slice(c.h, 0, 6)),
            "password": B.hex_to_utf8(B.hex_slice(c.h, 6, 6))}


def _login_params(f):
    return F.create_map(F.lit("workerId"), json_value(f["worker_id"]),
                        F.lit("workerPw"), json_value(f["password"]))


# --- write 04: dispense ---------------------------------------------------

def _dispense_fields(c: Content) -> dict[str, Column]:
    slots = F.array(*[F.struct(F.lit(str(i + 1)).alias("pid"), B.at_i8(c.b, i).alias("code"),
                               B.at_i8(c.b, 5 + 2 * i).alias("x"), B.at_i8(c.b, 6 + 2 * i).alias("y"))
                      for i in range(5)])
    return {"slots": slots, "bag_push": F.to_json(slots)}


def _dispense_params(f):
    return F.create_map(F.lit("bagPush"), json_value(f["bag_push"]))


# --- write 05: refill -----------------------------------------------------

def _refill_fields(c: Content) -> dict[str, Column]:
    positions = F.transform(c.b, lambda x, i: F.when(x.bitwiseXOR(F.lit(0x80)) - F.lit(0x80) > 0, i + 1))
    return {"lanes": F.filter(positions, lambda p: p.isNotNull())}


def _refill_params(f):
    return F.create_map(F.lit("bagPut"), json_value(F.to_json(f["lanes"])))


SWIPE = Decoder("bag_card_swipes", 0x01, WRITE, lambda c: F.lit(True), _swipe_fields, _swipe_params)
PASSWORD = Decoder("bag_card_password", 0x02, WRITE, lambda c: F.lit(True), _password_fields,
                   _password_params, redacted=("password",))
LOGIN = Decoder("bag_worker_login", 0x03, WRITE, lambda c: F.size(c.b) >= 12, _login_fields,
                _login_params, redacted=("workerPw",))
DISPENSE = Decoder("bag_dispenses", 0x04, WRITE, lambda c: F.size(c.b) >= 15, _dispense_fields,
                   _dispense_params)
REFILL = Decoder("bag_refills", 0x05, WRITE, lambda c: F.lit(True), _refill_fields, _refill_params)

BAG_DECODERS = [SWIPE, PASSWORD, LOGIN, DISPENSE, REFILL]

_EVENT_KEYS = ["msg_id", "item_no", "device_id", "terminal", "gw_time"]


def _decode(frames: DataFrame, d: Decoder) -> Staged:
    keep = [c for c in _EVENT_KEYS if c in frames.columns]
    return typed_table(frames, d, keep, "decode_events")


def bag_card_swipes(frames: DataFrame) -> Staged:
    """Write 01: the card id from its first byte in 01..7F (the padding before
    it dropped), or the whole content when no byte is in that range."""
    return _decode(frames, SWIPE)


def bag_auth_attempts(frames: DataFrame) -> Staged:
    """Write 02 (card password) and write 03 (worker id and password).

    This is the only table that holds passwords in clear."""
    a = _decode(frames, PASSWORD)
    b = _decode(frames, LOGIN)
    return Staged(a.out.unionByName(b.out), a.rejects.unionByName(b.rejects))


def bag_dispenses(frames: DataFrame) -> Staged:
    """Write 04: code and lane coordinates per product slot, one row per slot,
    with the whole order as JSON text on every row."""
    s = _decode(frames, DISPENSE)
    out = s.out.select("msg_id", "item_no", *[c for c in ("device_id", "terminal", "gw_time") if c in s.out.columns],
                       F.inline("slots"), "bag_push")
    return Staged(out, s.rejects)


def bag_refills(frames: DataFrame) -> Staged:
    """Write 05: ascending 1-based positions of lanes whose byte is above 0."""
    return _decode(frames, REFILL)
