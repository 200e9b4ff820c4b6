"""The service side for bins: dispatch records, partner routing, requests and replies.

Decoded events become dispatch records; each record is routed to the
first catalog entry of its owner for its device kind; bin events become
partner requests; recorded partner answers turn into the reply frame the
bin is owed.  Partner calls themselves are outside Spark: requests go to
an outbox and answers come back as a table keyed by ``(msg_id, action)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow.functions import binary as B
from wasteflow.functions.jsontext import json_number, json_object, json_value
from wasteflow.functions.once import with_computed
from wasteflow.operators.rejects import Staged, ledger_rows

KINDS = {"trash-bin": "bin", "trash-bag": "bag"}

# Bin payload functions and the partner call each one makes.
BIN_ACTIONS = {0x03: ("POST", "status"), 0x04: ("GET", "userinfo"), 0x05: ("POST", "throwin"),
               0x06: ("POST", "fault"), 0x07: ("GET", "clean")}

INTEGER_VARIANTS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
USERINFO_NAME_BYTES = 28


# --- partner answers -----------------------------------------------------------

def parse_answers(answers: DataFrame) -> DataFrame:
    """One answer per ``(msg_id, action)`` with its outcome.

    Identical repeats count once.  ``status`` is ``success`` (integer
    ``errcode`` 0), ``failure`` (another integer) or ``unusable`` (not a
    JSON object, or no integer ``errcode``).  ``v`` is the parsed body.
    """
    one = answers.groupBy("msg_id", "action").agg(F.min("body").alias("body"))
    return answer_outcomes(one)


def answer_outcomes(answers: DataFrame) -> DataFrame:
    """Each answer row with its parsed body ``v`` and ``status`` (row by row,
    so it also runs on a stream)."""
    answers = with_computed(answers, answers.columns, {"v": F.try_parse_json("body")})
    v = F.col("v")
    code_type = F.schema_of_variant(F.try_variant_get(v, "$.errcode", "variant"))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    usable = is_obj & F.coalesce(code_type.isin(INTEGER_VARIANTS), F.lit(False))
    code = F.try_variant_get(v, "$.errcode", "bigint")
    status = (F.when(~usable, F.lit("unusable"))
              .when(code == 0, F.lit("success"))
              .otherwise(F.lit("failure")))
    return with_computed(answers, answers.columns, {"status": status})


def answer_field(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def answer_int(v: Column, path: str) -> Column:
    """An integer field of an answer; null when missing or not an integer."""
    t = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(t.isin(INTEGER_VARIANTS), F.try_variant_get(v, path, "bigint"))


# --- partner catalog and routing ---------------------------------------------------

def read_partner_document(spark, path: str) -> DataFrame:
    """Flatten a partner document (``{"bin": [...], "bag": [...]}``, each entry
    ``{key, name, url, device_suffix}``) into catalog rows keeping list position."""
    doc = spark.read.option("multiLine", True).json(path)
    parts = []
    for kind in ("bin", "bag"):
        if kind in doc.columns:
            e = doc.select(F.posexplode(kind).alias("position", "e"))
            cols = e.schema["e"].dataType.fieldNames()
            parts.append(e.select(
                F.lit(kind).alias("kind"), F.col("position").cast("int").alias("position"),
                *[(F.col("e." + c) if c in cols else F.lit(None)).cast("string").alias(c)
                  for c in ("key", "name", "url")],
                F.coalesce(F.col("e.device_suffix") if "device_suffix" in cols else F.lit(None),
                           F.lit("")).cast("string").alias("device_suffix")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalog_entries(catalog: DataFrame) -> DataFrame:
    """Catalog rows once each (rows equal in ``kind, position`` are copies)."""
    return catalog.dropDuplicates(["kind", "position"]).select(
        "kind", "position", "key", "name", "url", "device_suffix")


def first_entries(catalog: DataFrame) -> DataFrame:
    """The first entry (lowest position) per ``(kind, key)``."""
    e = catalog_entries(catalog)
    best = e.groupBy("kind", "key").agg(
        F.min_by(F.struct("position", "name", "url", "device_suffix"), "position").alias("p"))
    return best.select("kind", "key", "p.position", F.col("p.name").alias("partner_name"), "p.url",
                       "p.device_suffix")


def route_to_partner(records: DataFrame, catalog: DataFrame) -> Staged:
    """Attach the partner entry for each record's device kind and owner.

    Records with a null or empty owner or no entry are rejects
    (``no_partner``).  Output: the record columns plus ``kind, position,
    partner_name, url, device_suffix``.
    """
    entries = first_entries(catalog).withColumn("_hit", F.lit(True))
    kind = F.create_map(*[x for k, v in KINDS.items() for x in (F.lit(k), F.lit(v))])[F.col("trash_type")]
    r = records.withColumn("kind", kind)
    j = r.join(entries, (r["kind"] == entries["kind"]) & (r["owner"] == entries["key"]), "left").drop(
        entries["kind"]).drop("key")
    tagged = j.withColumn("reason", F.when(F.col("_hit").isNull() | (F.coalesce(F.col("owner"), F.lit("")) == ""),
                                           F.lit("no_partner")))
    rejects = ledger_rows(tagged, "route_to_partner", F.col("msg_id"), F.col("item_no"))
    out = tagged.filter(F.col("reason").isNull()).drop("reason", "_hit")
    return Staged(out, rejects)


# --- dispatch records ---------------------------------------------------------

def dispatch_records(events: DataFrame, now: dt.datetime) -> DataFrame:
    """Dispatch records of events with parameters, as published to the service.

    ``data_json`` holds the parameters in clear plus ``id, trashType,
    protocolType``, keys sorted; ``time`` is ``now`` in epoch milliseconds.
    """
    ev = events.filter(F.size("params") > 0)
    extra = F.create_map(F.lit("id"), json_number(F.col("device_id")),
                         F.lit("trashType"), json_value(F.col("trash_type")),
                         F.lit("protocolType"), json_value(F.col("protocol_type")))
    now_ms = F.unix_millis(F.lit(now).cast("timestamp"))
    return ev.select("msg_id", "item_no", "terminal", "cmd", "resp_cmd", F.col("payload_hex").alias("content"),
                     "owner", now_ms.alias("time"), json_object(F.map_concat("params", extra)).alias("data_json"),
                     "trash_type", "fn", "rw", "gw_time", "device_id", "protocol_type", "params")


# --- bin requests and replies -------------------------------------------------------

def _p(name: str) -> Column:
    return F.col("params")[name]


def bin_partner_requests(routed_events: DataFrame) -> DataFrame:
    """One partner request per routed bin event with a partner call.

    ``device`` is the terminal followed by the partner's ``device_suffix``.
    Output: ``msg_id, item_no, method, action, params_json`` plus the
    routing and event columns the replies need.
    """
    ev = routed_events.filter((F.col("trash_type") == "trash-bin") & F.col("fn").isin(list(BIN_ACTIONS)))
    device = json_value(F.concat(F.col("terminal"), F.coalesce(F.col("device_suffix"), F.lit(""))))
    capacities = json_value(F.array_join(F.from_json(_p("binsRange"), "array<int>"), ","))
    per_fn = {
        0x03: F.create_map(F.lit("capacities"), capacities, F.lit("device"), device,
                           F.lit("temperature"), _p("temperature")),
        0x04: F.create_map(F.lit("auth"), _p("authContent"), F.lit("device"), device,
                           F.lit("type"), _p("authType")),
        0x05: F.create_map(F.lit("auth"), _p("authContent"), F.lit("data"), _p("binsWeight"),
                           F.lit("device"), device, F.lit("type"), _p("authType")),
        0x06: F.create_map(F.lit("data"), _p("binsFault"), F.lit("device"), device),
        0x07: F.create_map(F.lit("auth"), _p("authContent"), F.lit("device"), device,
                           F.lit("type"), _p("authType")),
    }
    params = None
    method = None
    action = None
    for fn, m in per_fn.items():
        cond = F.col("fn") == fn
        params = F.when(cond, m) if params is None else params.when(cond, m)
        method = F.when(cond, F.lit(BIN_ACTIONS[fn][0])) if method is None else method.when(
            cond, F.lit(BIN_ACTIONS[fn][0]))
        action = F.when(cond, F.lit(BIN_ACTIONS[fn][1])) if action is None else action.when(
            cond, F.lit(BIN_ACTIONS[fn][1]))
    return ev.select("msg_id", "item_no", method.alias("method"), action.alias("action"),
                     json_object(params).alias("params_json"),
                     "terminal", "fn", "gw_time", F.col("content").alias("payload_hex"), "protocol_type",
                     "resp_cmd", "kind", "position")


def bin_reply_frame(addr_hex: Column, fn: Column, content_hex: Column) -> Column:
    """``F1 FE FE addr fn len content sum 16``; the sum runs from addr through content."""
    summed = F.concat(addr_hex, B.int_hex(fn, 1), B.int_hex(B.nbytes(content_hex), 1), content_hex)
    return F.concat(F.lit("F1FEFE"), summed, B.int_hex(B.sum_hex(summed), 1), F.lit("16"))


def bin_replies(requests: DataFrame, answers: DataFrame) -> Staged:
    """The reply frame each answered bin request gives.

    Status, fault and clean answers give ``01`` either way.  A successful
    user lookup gives ``01, name length, name (UTF-8, zero-padded to 28
    bytes), money:i32, 00, account length, account``; a failed one, a name
    over 28 bytes or a missing field give no reply.  A deposit gives ``01
    money:i32`` (missing money is 0) or ``00 00000000``.  Requests without
    an answer or with an unusable one give no reply.  Rejects:
    ``missing_answer``, ``unusable_answer``, ``no_reply``.
    """
    a = parse_answers(answers).select("msg_id", "action", "v", "status", F.lit(True).alias("_answered"))
    tagged = _with_replies(requests.join(a, ["msg_id", "action"], "left"))
    return Staged(_replied(tagged), ledger_rows(tagged, "bin_replies", F.col("msg_id"), F.col("item_no")))


def bin_replies_as_answered(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """The rows of ``bin_replies`` over streams: each as soon as both its request and the first answer to it have come.

    Requests must be unique.  Nothing is ever too late, so the join keeps its requests and answers.
    """
    a = answer_outcomes(answers.dropDuplicates(["msg_id", "action"])).select("msg_id", "action", "v", "status", F.lit(True).alias("_answered"))
    return _replied(_with_replies(requests.join(a, ["msg_id", "action"])))


def _with_replies(j: DataFrame) -> DataFrame:
    """Requests with their answers, with the content of the reply or the reason why there is none."""
    ok = F.col("status") == "success"
    v = F.col("v")
    name = answer_field(v, "$.name", "string")
    account = answer_field(v, "$.account", "string")
    money = answer_int(v, "$.money")
    name_hex = B.ascii_hex(name)
    name_len = B.nbytes(name_hex)
    userinfo = F.when(
        ok & name.isNotNull() & account.isNotNull() & money.isNotNull() & (name_len <= USERINFO_NAME_BYTES),
        F.concat(F.lit("01"), B.int_hex(name_len, 1), F.rpad(name_hex, 2 * USERINFO_NAME_BYTES, "0"),
                 B.int_hex(money, 4), F.lit("00"), B.int_hex(B.nbytes(B.ascii_hex(account)), 1),
                 B.ascii_hex(account)))
    throwin = F.when(ok, F.concat(F.lit("01"), B.int_hex(F.coalesce(money, F.lit(0)), 4))).otherwise(
        F.lit("0000000000"))
    content = (F.when(F.col("action") == "userinfo", userinfo)
               .when(F.col("action") == "throwin", throwin)
               .otherwise(F.lit("01")))
    return j.withColumn("content_hex", content).withColumn(
        "reason",
        F.when(F.col("_answered").isNull(), F.lit("missing_answer"))
        .when(F.col("status") == "unusable", F.lit("unusable_answer"))
        .when(F.col("content_hex").isNull(), F.lit("no_reply")))


def _replied(tagged: DataFrame) -> DataFrame:
    return tagged.filter(F.col("reason").isNull()).select(
        "msg_id", "item_no", (F.col("status") == "success").alias("success"),
        bin_reply_frame(B.hex_slice("payload_hex", 3, 3), F.col("fn"), F.col("content_hex")).alias("reply_hex"),
        "terminal", "fn", "gw_time", "protocol_type", "resp_cmd")


def answer_rates(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Share of partner requests per ``(kind, position, action)`` that were
    answered with success, with failure, with something unusable, or not at all.

    ``requests`` has ``msg_id, action, kind, position``; identical repeated
    answers count once.
    """
    a = parse_answers(answers).select("msg_id", "action", "status")
    j = requests.select("msg_id", "action", "kind", "position").join(a, ["msg_id", "action"], "left")
    s = F.col("status")
    return (j.groupBy("kind", "position", "action")
            .agg(F.count(F.lit(1)).alias("n_requests"),
                 F.count_if(s == "success").alias("n_success"),
                 F.count_if(s == "failure").alias("n_failure"),
                 F.count_if(s == "unusable").alias("n_unusable"),
                 F.count_if(s.isNull()).alias("n_missing")))
