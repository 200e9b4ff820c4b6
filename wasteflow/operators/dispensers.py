"""The service side for bag dispensers: sessions, partner requests and replies.

A dispenser talks in steps: a card swipe opens a customer session, a
password unlocks it (the partner returns a token and the product list), a
dispense order spends it; workers log in and report refills.  A session is
per-terminal state; here it is an as-of lookup over each terminal's events
in ``(gw_time, msg_id, item_no)`` order, computed with the blocked scan so a
busy terminal stays parallel.

Partner answers are looked up through one row per message (the "answer
book"), built by a conditional aggregation, so events join them on
``msg_id`` alone.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow.functions import binary as B
from wasteflow.functions.jsontext import json_object, json_value
from wasteflow.functions.once import with_computed
from wasteflow.functions.scan import previous_values, with_time_blocks
from wasteflow.functions.workers import ensure_importable
from wasteflow.operators.bags import DISPENSE, LOGIN, PASSWORD, REFILL, SWIPE, WRITE
from wasteflow.operators.decoding import content_col, with_content_bytes
from wasteflow.operators.partners import answer_field, answer_int, parse_answers
from wasteflow.operators.rejects import Staged, ledger_rows

# Write functions and the partner call each one makes.
BAG_ACTIONS = {0x01: "cardinfo", 0x02: "authcard", 0x03: "login", 0x04: "submit", 0x05: "replen"}
PRODUCT_ACTION = "product"
SLOTS = 5
# Reply status bytes.
OK, FAILED, NO_CARD = "01", "02", "02"
CARD_FAILED = "00"

SESSION_COLUMNS = ["card_id", "card_token", "worker_id", "worker_token"]


def _order() -> list[str]:
    return ["gw_time", "msg_id", "item_no"]


def bag_events(frames: DataFrame) -> DataFrame:
    """Dispenser frames with the fields every step needs.

    Adds ``action`` (the partner call of a write frame), ``decoded`` (the
    content is long enough for its function) and ``user_id, password,
    worker_id, worker_pw, bag_push, lanes``, null where they do not apply.
    """
    c = content_col()
    f = with_content_bytes(frames)
    write = F.col("rw") == WRITE

    def field(d, name):
        return F.when(write & (F.col("fn") == d.fn), d.fields(c)[name])

    valid = None
    for d in (SWIPE, PASSWORD, LOGIN, DISPENSE, REFILL):
        cond = write & (F.col("fn") == d.fn)
        valid = F.when(cond, d.valid(c)) if valid is None else valid.when(cond, d.valid(c))
    action = F.create_map(*[x for k, v in BAG_ACTIONS.items() for x in (F.lit(k), F.lit(v))])[F.col("fn")]
    return f.select(
        "msg_id", "item_no", "terminal", "device_id", "gw_time", "frame_id_hex", "rw", "fn",
        *[x for x in ("protocol_type", "resp_cmd", "owner", "trash_type", "payload_hex", "cmd") if x in f.columns],
        F.when(write, action).alias("action"),
        F.coalesce(valid.otherwise(F.lit(True)), F.lit(False)).alias("decoded"),
        field(SWIPE, "user_id").alias("user_id"),
        field(PASSWORD, "password").alias("password"),
        F.when(write & (F.col("fn") == LOGIN.fn) & LOGIN.valid(c), LOGIN.fields(c)["worker_id"]).alias("worker_id"),
        F.when(write & (F.col("fn") == LOGIN.fn) & LOGIN.valid(c), LOGIN.fields(c)["password"]).alias("worker_pw"),
        F.when(write & (F.col("fn") == DISPENSE.fn) & DISPENSE.valid(c),
               DISPENSE.fields(c)["bag_push"]).alias("bag_push"),
        field(REFILL, "lanes").alias("lanes"))


# --- answers ---------------------------------------------------------------------

def _gb2312_name6(names: pd.Series) -> pd.Series:
    def enc(s):
        if s is None:
            return None
        return s[1:].encode("gb2312", errors="replace")[:6].ljust(6, b"\0").hex().upper()
    return names.map(enc)


def truncated(text: Column) -> Column:
    """A decimal number as text, truncated toward zero; null when it is no number or exceeds 64 bits."""
    whole = F.regexp_extract(text, r"^\s*([+-]?\d+)(?:\.\d*)?\s*$", 1).try_cast("bigint")
    return F.coalesce(whole, text.try_cast("decimal(38,18)").try_cast("bigint"))


def masked_customers(answers: DataFrame) -> DataFrame:
    """The 16-byte customer record a dispenser shows after a successful swipe.

    ``01, phone7, balance:i24, name6``: the phone cut to its first 3 and
    last 4 characters (left-padded with '0' to 7 when shorter), the balance
    truncated toward zero in 24-bit two's complement, and the name without
    its first character in GB2312 (unmappable characters as '?'), cut or
    zero-padded to 6 bytes.  No record without a phone, a balance or a
    non-empty name.
    """
    ensure_importable(answers.sparkSession)
    name6 = F.pandas_udf(_gb2312_name6, "string")
    a = parse_answers(answers).filter((F.col("action") == BAG_ACTIONS[0x01]) & (F.col("status") == "success"))
    v = F.col("v")
    phone = answer_field(v, "$.phone", "string")
    balance = truncated(answer_field(v, "$.balance", "string"))
    name = answer_field(v, "$.name", "string")
    a = a.select("msg_id", phone.alias("phone"), balance.alias("balance"), name.alias("name")).filter(
        F.col("phone").isNotNull() & F.col("balance").isNotNull() & F.col("name").isNotNull()
        & (F.col("name") != ""))
    phone7 = F.when(F.length("phone") >= 7,
                    F.concat(F.substring("phone", 1, 3), F.substring("phone", -4, 4))).otherwise(
        F.lpad("phone", 7, "0"))
    i24 = F.col("_b").bitwiseAND(F.lit(0xFFFFFF)).bitwiseXOR(F.lit(0x800000)) - F.lit(0x800000)
    return (a.withColumn("_b", F.col("balance"))
            .select("msg_id", phone7.alias("phone7"), i24.cast("int").alias("balance_i24"),
                    F.concat(F.lit("01"), B.ascii_hex(phone7), B.int_hex(F.col("_b"), 3),
                             name6(F.col("name"))).alias("record_hex")))


def product_slots(answers: DataFrame) -> DataFrame:
    """Successful product lists folded into the five-slot product record.

    For each pid '1'..'5' the last list entry wins; a list lacking one of
    them gives no row.  ``record_hex`` is ``01``, five u16 prices
    (truncated toward zero), the enabled-slot mask, then ``x y`` per slot.
    """
    a = parse_answers(answers).filter((F.col("action") == PRODUCT_ACTION) & (F.col("status") == "success"))
    items = F.from_json("body", "struct<data:array<struct<pid:string,price:string,enable:string,"
                                "x:string,y:string>>>")["data"]
    a = with_computed(a, ["msg_id"], {"items": items})

    def last_entry(pid: str) -> Column:
        listed = F.filter(F.coalesce(F.col("items"), F.array()), lambda e: e["pid"] == pid)
        return F.try_element_at(listed, F.lit(-1))

    slots = [last_entry(str(k)) for k in range(1, SLOTS + 1)]
    a = with_computed(a, ["msg_id"], {f"s{k}": s for k, s in enumerate(slots, 1)})
    complete = None
    for k in range(1, SLOTS + 1):
        c = F.col(f"s{k}").isNotNull()
        complete = c if complete is None else (complete & c)

    def num(k, f):
        return truncated(F.col(f"s{k}")[f]).try_cast("int")

    prices = F.array(*[num(k, "price") for k in range(1, SLOTS + 1)])
    mask = None
    for k in range(1, SLOTS + 1):
        bit = F.when(num(k, "enable") == 1, F.lit(1 << (k - 1))).otherwise(F.lit(0))
        mask = bit if mask is None else (mask + bit)
    xs = F.array(*[num(k, "x") for k in range(1, SLOTS + 1)])
    ys = F.array(*[num(k, "y") for k in range(1, SLOTS + 1)])
    record = F.concat(F.lit("01"), *[B.int_hex(num(k, "price"), 2) for k in range(1, SLOTS + 1)],
                      B.int_hex(mask, 1),
                      *[F.concat(B.int_hex(num(k, "x"), 1), B.int_hex(num(k, "y"), 1)) for k in range(1, SLOTS + 1)])
    return a.filter(complete).select("msg_id", prices.alias("prices"), mask.cast("int").alias("mask"),
                                     xs.alias("xs"), ys.alias("ys"), record.alias("record_hex"))


def answer_book(answers: DataFrame) -> DataFrame:
    """One row per message with the outcome of each dispenser call.

    ``<action>_status`` for every call, ``authcard_token``, ``login_token``,
    ``customer_record`` and ``product_record``.
    """
    a = parse_answers(answers)
    token = answer_field(F.col("v"), "$.token", "string")
    a = a.select("msg_id", "action", "status", token.alias("token"))
    actions = [*BAG_ACTIONS.values(), PRODUCT_ACTION]
    aggs = [F.max(F.when(F.col("action") == x, F.col("status"))).alias(f"{x}_status") for x in actions]
    aggs += [F.max(F.when(F.col("action") == "authcard", F.col("token"))).alias("authcard_token"),
             F.max(F.when(F.col("action") == "login", F.col("token"))).alias("login_token")]
    book = a.filter(F.col("action").isin(actions)).groupBy("msg_id").agg(*aggs)
    cust = masked_customers(answers).select("msg_id", F.col("record_hex").alias("customer_record"))
    prod = product_slots(answers).select("msg_id", F.col("record_hex").alias("product_record"))
    return book.join(cust, "msg_id", "left").join(prod, "msg_id", "left")


# --- sessions ----------------------------------------------------------------

def session_changes() -> dict[str, Column]:
    """What an event changes in the sessions of its terminal, each with the event's order; null where it changes nothing.

    A swipe whose card lookup succeeded opens a new card session; a password whose check succeeded sets the token of the
    session then open; a successful worker login starts a worker session.
    """
    write = F.col("rw") == WRITE
    o = F.struct(F.col("gw_time").alias("time"), F.col("msg_id").cast("long").alias("msg_id"), F.col("item_no").cast("int").alias("item_no")).alias("o")
    return {
        "card": F.when(write & (F.col("fn") == 0x01) & (F.col("cardinfo_status") == "success"),
                       F.struct(o, F.col("user_id").alias("id"))),
        "token": F.when(write & (F.col("fn") == 0x02) & (F.col("authcard_status") == "success"),
                        F.struct(o, F.col("authcard_token").alias("token"))),
        "worker": F.when(write & (F.col("fn") == 0x03) & (F.col("login_status") == "success") & F.col("decoded"),
                         F.struct(o, F.col("worker_id").alias("id"), F.col("login_token").alias("token"))),
    }


def session_in_force(prefix: str = "") -> dict[str, Column]:
    """The sessions that the latest changes (columns named as in ``session_changes``, after ``prefix``) leave open.  A token
    older than the card belongs to an earlier session."""
    card, token, worker = (F.col(prefix + c) for c in ("card", "token", "worker"))
    return {"card_id": card["id"], "card_token": F.when(token["o"] > card["o"], token["token"]),
            "worker_id": worker["id"], "worker_token": worker["token"]}


def with_sessions(events: DataFrame, book: DataFrame, block_micros: int = 3_600_000_000,
                  rates: DataFrame | None = None, carried: DataFrame | None = None) -> DataFrame:
    """Dispenser events with the card and worker sessions in force just before each.

    Sessions follow from ``session_changes``.  Failures and missing answers change nothing and nothing expires.  ``rates``
    (rows per terminal, see ``key_rates``) sizes the scan blocks of busy terminals.  ``carried`` holds the latest changes
    before these events, one row per terminal.
    """
    e = events.join(book, "msg_id", "left")
    e = with_time_blocks(e, ["terminal"], "gw_time", "_blk", block_micros, rates=rates)
    changes = session_changes()
    e = previous_values(e, ["terminal"], _order(), "_blk", {f"_{name}": change for name, change in changes.items()})
    if carried is not None:
        e = e.join(carried.select("terminal", *(F.col(name).alias(f"_before_{name}") for name in changes)), "terminal", "left")
        e = e.withColumns({f"_{name}": F.coalesce(f"_{name}", f"_before_{name}") for name in changes})
    now = session_in_force("_")
    return e.select(*[c for c in e.columns if not c.startswith("_")], now["card_id"].alias("card_id"), now["card_token"].alias("card_token"),
                    now["worker_id"].alias("worker_id_before"), now["worker_token"].alias("worker_token"))


# --- requests ----------------------------------------------------------------

def _request(req_no: int, action: str, cond: Column, params: dict[str, Column]) -> Column:
    m = F.create_map(*[x for k, v in sorted(params.items()) for x in (F.lit(k), v)])
    return F.when(cond, F.struct(F.lit(req_no).alias("req_no"), F.lit(action).alias("action"),
                                 json_object(m).alias("params_json")))


def bag_partner_requests(sessioned: DataFrame) -> DataFrame:
    """Partner requests of dispenser write events (``req_no`` 1 is the product
    request that follows an accepted password).  Every request carries
    ``devno``; null values are kept as JSON null."""
    e = sessioned.filter((F.col("rw") == WRITE) & F.col("action").isNotNull() & F.col("decoded"))
    fn = F.col("fn")
    devno = json_value(F.col("terminal"))
    has_card = F.col("card_id").isNotNull()
    reqs = F.array(
        _request(0, "cardinfo", fn == 0x01, {"devno": devno, "idcard": json_value(F.col("user_id"))}),
        _request(0, "authcard", (fn == 0x02) & has_card,
                 {"devno": devno, "idcard": json_value(F.col("card_id")), "pwd": json_value(F.col("password"))}),
        _request(1, PRODUCT_ACTION, (fn == 0x02) & has_card & (F.col("authcard_status") == "success"),
                 {"devno": devno, "idcard": json_value(F.col("card_id")),
                  "token": json_value(F.col("authcard_token"))}),
        _request(0, "login", fn == 0x03, {"account": json_value(F.col("worker_id")), "devno": devno,
                                          "pwd": json_value(F.col("worker_pw"))}),
        _request(0, "submit", (fn == 0x04) & has_card,
                 {"data": json_value(F.col("bag_push")), "devno": devno, "idcard": json_value(F.col("card_id")),
                  "token": json_value(F.col("card_token"))}),
        _request(0, "replen", fn == 0x05, {"devno": devno, "token": json_value(F.col("worker_token")),
                                           "x": json_value(F.to_json(F.col("lanes")))}),
    )
    r = e.select("*", F.explode(F.filter(reqs, lambda x: x.isNotNull())).alias("r"))
    return r.select("msg_id", "item_no", "r.req_no", "r.action", "r.params_json",
                    "terminal", "gw_time", "fn", "trash_type")


# --- replies -------------------------------------------------------------------

def bag_reply_frame(frame_id_hex: Column, rw: Column, fn: Column, content_hex: Column) -> Column:
    """``F1 5B B5 id len rw+11 fn content``, ``len`` counting content plus 2."""
    return F.concat(F.lit("F15BB5"), frame_id_hex, B.int_hex(B.nbytes(content_hex) + 2, 1),
                    B.int_hex(rw + 11, 1), B.int_hex(fn, 1), content_hex)


def _outcome(status: Column, success: Column, failure: Column) -> Column:
    return (F.when(status == "success", success).when(status == "failure", failure))


def with_partner(sessioned: DataFrame, routed: DataFrame) -> DataFrame:
    """Events whose dispatch record was routed to a partner (``route_to_partner``).  Sessions come first: they
    follow from all events of a terminal."""
    return sessioned.join(routed.select("msg_id", F.col("item_no").cast("int")).distinct(), ["msg_id", "item_no"], "left_semi")


def bag_replies(sessioned: DataFrame) -> Staged:
    """The reply frame of each answered dispenser write event.

    Swipe: the customer record, or ``00`` on failure.  Password: ``02``
    without a card or on failure, else the product record once the
    product list was fetched.  Login, dispense (needing a card, else
    ``02``) and refill: ``01`` or ``02``.  No reply without a usable
    answer or with a void record.  Rejects: ``missing_answer``,
    ``unusable_answer``, ``void_record``.
    """
    e = sessioned.filter((F.col("rw") == WRITE) & F.col("action").isNotNull() & F.col("decoded"))
    fn = F.col("fn")
    has_card = F.col("card_id").isNotNull()

    def st(x):
        return F.col(f"{x}_status")

    # The answer a reply waits for, per function: null when none is needed.
    awaited = (F.when(fn == 0x01, st("cardinfo"))
               .when(fn == 0x02, F.when(has_card, F.when(st("authcard") == "success", st("product"))
                                        .otherwise(st("authcard"))))
               .when(fn == 0x03, st("login"))
               .when(fn == 0x04, F.when(has_card, st("submit")))
               .when(fn == 0x05, st("replen")))
    needs_answer = ~((fn.isin(0x02, 0x04)) & ~has_card)
    content = (F.when(fn == 0x01, _outcome(st("cardinfo"), F.col("customer_record"), F.lit(CARD_FAILED)))
               .when(fn == 0x02, F.when(~has_card, F.lit(NO_CARD))
                     .when(st("authcard") == "failure", F.lit(FAILED))
                     .when(st("authcard") == "success", _outcome(st("product"), F.col("product_record"),
                                                                 F.lit(FAILED))))
               .when(fn == 0x04, F.when(~has_card, F.lit(NO_CARD)).otherwise(
                   _outcome(st("submit"), F.lit(OK), F.lit(FAILED))))
               .when(fn == 0x03, _outcome(st("login"), F.lit(OK), F.lit(FAILED)))
               .when(fn == 0x05, _outcome(st("replen"), F.lit(OK), F.lit(FAILED))))
    reason = (F.when(needs_answer & awaited.isNull(), F.lit("missing_answer"))
              .when(needs_answer & (awaited == "unusable"), F.lit("unusable_answer"))
              .when(F.col("content_hex").isNull(), F.lit("void_record")))
    tagged = e.withColumn("content_hex", content).withColumn("reason", reason)
    rejects = ledger_rows(tagged, "bag_replies", F.col("msg_id"), F.col("item_no"))
    out = tagged.filter(F.col("reason").isNull()).select(
        "msg_id", "item_no",
        bag_reply_frame(F.col("frame_id_hex"), F.col("rw"), fn, F.col("content_hex")).alias("reply_hex"),
        "terminal", "fn", "gw_time", "protocol_type", "resp_cmd")
    return Staged(out, rejects)
