"""From uplink messages and report batches to routed device payloads.

A device payload rides inside a transport message (JT/T 808 command
0x0900, GB/T 32960 commands 0x02 and 0x03) or inside a vehicle-style
report as the value of key ``AA``.  Routing attaches the registry's
device, kind and transport, and decides the reply command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions import binary as B
from wasteflow.functions.once import with_computed
from wasteflow.functions.jsontext import is_json_object, object_field
from wasteflow.operators.registry import distinct_messages
from wasteflow.operators.rejects import Staged, ledger_rows, split

# Commands whose body carries a device payload, per transport.
DEFAULT_COMMANDS = {"jt808": [0x0900], "gb32960": [0x02, 0x03]}

# Hardware types with a decoder, and the kind name each one has.
BIN, BAG = 2, 3
TRASH_TYPES = {BIN: "trash-bin", BAG: "trash-bag"}

# Registry protocol values and the transport name and reply command they get.
JT808_PROTOCOL, GB32960_PROTOCOL = "trash_jt808", "trash_gb32960"
JT808_REPLY_CMD = 0x8900

PAYLOAD_COLUMNS = ["msg_id", "item_no", "terminal", "cmd", "gw_time", "payload_hex"]


def gb32960_report_payload(body_hex) -> "F.Column":
    """Payload inside a GB/T 32960 report body: after a 6-byte date, tag AA
    and a u16 length, that many bytes.  Null if the tag differs or bytes run out."""
    h = F.col(body_hex) if isinstance(body_hex, str) else body_hex
    ln = B.u16(h, 7)
    ok = (B.nbytes(h) >= 9) & (B.hex_slice(h, 6, 1) == "AA") & (B.nbytes(h) >= ln + 9)
    return F.when(ok, B.hex_slice(h, 9, ln))


def supported_commands(messages: DataFrame, commands: dict[str, list[int]] | None = None,
                       distinct: bool = True) -> Staged:
    """Keep distinct messages whose command carries a device payload.

    Output: ``msg_id, protocol, terminal, cmd, gw_time, payload_hex``.  For
    JT/T 808 the payload is the whole body; for GB/T 32960 command 0x02 the
    tagged block of a report; for other GB/T 32960 commands the body.
    ``distinct=False`` keeps replays (for streams that drop them later).
    """
    commands = DEFAULT_COMMANDS if commands is None else commands
    known = F.col("protocol").isin(list(commands))
    wanted = None
    for proto, cmds in commands.items():
        cond = (F.col("protocol") == proto) & F.col("cmd").isin(list(cmds))
        wanted = cond if wanted is None else (wanted | cond)
    # Filter before dropping replays: the command test reaches the scan, and
    # only kept messages travel with their bodies; a replay is an exact copy,
    # so the order does not change the result.
    kept = messages.filter(wanted)
    kept = distinct_messages(kept) if distinct else kept
    kept = kept.withColumn("body_hex", F.upper(F.hex("body")))
    known = F.coalesce(known, F.lit(False))
    dropped = messages.filter(~F.coalesce(wanted, F.lit(False))).select(
        "msg_id", F.when(~known, F.lit("unknown_protocol")).otherwise(F.lit("unsupported_command")).alias("reason"))
    dropped = dropped.dropDuplicates(["msg_id"]) if distinct else dropped
    payload = (F.when((F.col("protocol") == "gb32960") & (F.col("cmd") == 0x02),
                      gb32960_report_payload("body_hex"))
               .otherwise(F.col("body_hex")))
    out = with_computed(kept, ["msg_id", "protocol", "terminal", "cmd", "gw_time"], {"payload_hex": payload})
    rejects = ledger_rows(dropped, "supported_commands", F.col("msg_id"), F.lit(0))
    staged = Staged(out, rejects)
    return Staged(out, staged.rejects)


def _report_items(reports: DataFrame) -> DataFrame:
    r = reports.dropDuplicates(["msg_id"])
    items = r.select("msg_id", "terminal", "cmd", "gw_time",
                     F.posexplode("items").alias("item_no", "item"))
    return items.select("msg_id", "item_no", "terminal", "cmd", "gw_time",
                        F.explode("item").alias("key", "value"))


def report_positions(reports: DataFrame) -> Staged:
    """One position row per report item key equal to ``position`` in any case.

    The value is JSON ``{lng, lat, enLng, enLat}``; missing fields are null;
    a value that is not a JSON object is a ledger row ``bad_position``.
    """
    kv = _report_items(reports).filter(F.lower("key") == "position")
    tagged = kv.withColumn("reason", F.when(~is_json_object("value"), F.lit("bad_position")))
    staged = split(tagged, "report_positions", F.col("msg_id"), F.col("item_no"))
    out = staged.out.select(
        "msg_id", F.col("item_no").cast("int").alias("item_no"), "terminal", "cmd",
        F.col("gw_time").alias("gps_time"),
        object_field("value", "$.lng", "double").alias("lng"),
        object_field("value", "$.lat", "double").alias("lat"),
        object_field("value", "$.enLng", "double").alias("en_lng"),
        object_field("value", "$.enLat", "double").alias("en_lat"))
    return Staged(out, staged.rejects)


def report_payloads(reports: DataFrame) -> Staged:
    """One payload row per report item value under the exact key ``AA``.

    The value is upper-cased with white space removed; anything that is not
    even-length hex is a ledger row ``bad_hex``.
    """
    kv = _report_items(reports).filter(F.col("key") == "AA")
    cleaned = kv.withColumn("payload_hex", F.upper(F.regexp_replace("value", r"\s+", "")))
    tagged = cleaned.withColumn("reason", F.when(~F.coalesce(B.is_hex("payload_hex"), F.lit(False)),
                                                 F.lit("bad_hex")))
    staged = split(tagged, "report_payloads", F.col("msg_id"), F.col("item_no"))
    out = staged.out.select("msg_id", F.col("item_no").cast("int").alias("item_no"),
                            "terminal", "cmd", "gw_time", "payload_hex")
    return Staged(out, staged.rejects)


def payload_rows(supported: DataFrame, report_payload_rows: DataFrame) -> DataFrame:
    """Uplink payloads (item 0) and report payloads in one table."""
    up = supported.select("msg_id", F.lit(0).alias("item_no"), "terminal", "cmd", "gw_time", "payload_hex")
    return up.unionByName(report_payload_rows.select(*PAYLOAD_COLUMNS))


def route_payloads(payloads: DataFrame, registry: DataFrame, kinds: dict[int, str] | None = None) -> Staged:
    """Attach device, kind, transport and reply command to each payload.

    ``kinds`` names the kind of each hardware type that has a decoder; add a type here to decode a new device.

    Rows of unregistered terminals, empty payloads and hardware without a
    decoder become ledger rows (``unregistered``, ``empty_payload``,
    ``unknown_hardware``).
    """
    kinds = TRASH_TYPES if kinds is None else kinds
    reg = registry.select("terminal", "device_id", "hardware_type", "protocol", "owner", F.lit(True).alias("_known"))
    j = payloads.join(reg, "terminal", "left")
    reason = (F.when(F.col("_known").isNull() | (F.col("terminal") == ""), F.lit("unregistered"))
              .when(F.col("payload_hex").isNull() | (F.col("payload_hex") == ""), F.lit("empty_payload"))
              .when(~F.col("hardware_type").isin(list(kinds)), F.lit("unknown_hardware")))
    tagged = j.withColumn("reason", reason)
    trash_type = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])[F.col("hardware_type")]
    protocol_type = (F.when(F.col("protocol") == JT808_PROTOCOL, F.lit("trash-jt808"))
                     .when(F.col("protocol") == GB32960_PROTOCOL, F.lit("trash-gb32960"))
                     .otherwise(F.lit("")))
    resp_cmd = (F.when(F.col("protocol") == JT808_PROTOCOL, F.lit(JT808_REPLY_CMD))
                .when(F.col("protocol") == GB32960_PROTOCOL, F.col("cmd"))
                .otherwise(F.lit(0)))
    rejects = ledger_rows(tagged, "route_payloads", F.col("msg_id"), F.col("item_no"), F.col("payload_hex"))
    out = (tagged.filter(F.col("reason").isNull())
           .select("msg_id", "item_no", "terminal", "device_id", "owner",
                   trash_type.alias("trash_type"), protocol_type.alias("protocol_type"),
                   resp_cmd.cast("int").alias("resp_cmd"), "gw_time", "payload_hex", "cmd"))
    return Staged(out, rejects)
