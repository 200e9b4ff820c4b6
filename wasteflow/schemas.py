"""Fixed schemas of the input tables and of shared intermediate tables."""

from __future__ import annotations

from pyspark.sql import types as T

UPLINK_CHUNKS = T.StructType([
    T.StructField("conn_id", T.StringType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("gw_time", T.TimestampType()),
    T.StructField("data", T.BinaryType()),
])

UPLINKS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("protocol", T.StringType()),
    T.StructField("terminal", T.StringType()),
    T.StructField("cmd", T.IntegerType()),
    T.StructField("serial", T.IntegerType()),
    T.StructField("resp_flag", T.IntegerType()),
    T.StructField("gw_time", T.TimestampType()),
    T.StructField("body", T.BinaryType()),
])

REPORT_BATCHES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("terminal", T.StringType()),
    T.StructField("cmd", T.IntegerType()),
    T.StructField("gw_time", T.TimestampType()),
    T.StructField("items", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
])

REG_TERMINAL = T.StructType([
    T.StructField("terminal_no", T.StringType()),
    T.StructField("protocol_type", T.StringType()),
    T.StructField("is_deleted", T.IntegerType()),
])

REG_DEVICE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("terminal_no", T.StringType()),
    T.StructField("hardware_type", T.IntegerType()),
    T.StructField("unit_id", T.LongType()),
    T.StructField("is_deleted", T.IntegerType()),
])

REG_UNIT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("unit_name", T.StringType()),
])

REG_INTERFACE_LINK = T.StructType([
    T.StructField("interface_id", T.StringType()),
    T.StructField("unit_id", T.LongType()),
])

REG_INTERFACE = T.StructType([
    T.StructField("interface_id", T.StringType()),
    T.StructField("is_deleted", T.IntegerType()),
])

PARTNER_CATALOG = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("device_suffix", T.StringType()),
])

PARTNER_ANSWERS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("body", T.StringType()),
])

DEVICE_WORK = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("data_json", T.StringType()),
    T.StructField("modified_date", T.TimestampType()),
])

BAG_OUTLETS = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("lane", T.IntegerType()),
    T.StructField("capacity", T.IntegerType()),
])

GEO_AREAS = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("polygon", T.ArrayType(T.StructType([
        T.StructField("lng", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
    ]))),
])

INPUTS = {
    "uplink_chunks": UPLINK_CHUNKS,
    "uplinks": UPLINKS,
    "report_batches": REPORT_BATCHES,
    "reg_terminal": REG_TERMINAL,
    "reg_device": REG_DEVICE,
    "reg_unit": REG_UNIT,
    "reg_interface_link": REG_INTERFACE_LINK,
    "reg_interface": REG_INTERFACE,
    "partner_catalog": PARTNER_CATALOG,
    "partner_answers": PARTNER_ANSWERS,
    "device_work": DEVICE_WORK,
    "bag_outlets": BAG_OUTLETS,
    "geo_areas": GEO_AREAS,
}

REJECTS = T.StructType([
    T.StructField("stage", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("item", T.LongType()),
    T.StructField("reason", T.StringType()),
    T.StructField("detail_hex", T.StringType()),
])

# Device payloads as uplinks and reports carry them, before their terminal is looked up.
PAYLOADS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("item_no", T.IntegerType()),
    T.StructField("terminal", T.StringType()),
    T.StructField("cmd", T.IntegerType()),
    T.StructField("gw_time", T.TimestampType()),
    T.StructField("payload_hex", T.StringType()),
])

# One row for each device: where it last reported from, and when the row was changed.
POSITION_STATE = T.StructType([
    T.StructField("device_id", T.LongType()),
    *[T.StructField(c, T.DoubleType()) for c in ("longitude", "latitude", "encrypt_long", "encrypt_lat")],
    *[T.StructField(c, T.StringType()) for c in ("province", "city", "area")],
    T.StructField("gps_time", T.TimestampType()),
    T.StructField("modified_date", T.TimestampType()),
])

# Which event a value came from; later ones replace it.
VERSION = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("item_no", T.IntegerType()),
])

# State that runs hand on, with the version of each parameter's latest value, or of the position.
CHANGES = T.MapType(T.StringType(), T.StructType([T.StructField("value", T.StringType()), T.StructField("version", VERSION)]))
WORK_STATE = T.StructType([*DEVICE_WORK.fields, T.StructField("latest", CHANGES)])
VERSIONED_POSITION_STATE = T.StructType([*POSITION_STATE.fields, T.StructField("version", VERSION)])
WORK_CHANGES = T.StructType([T.StructField("device_id", T.LongType()), T.StructField("changes", CHANGES)])
POSITION_CHANGES = T.StructType([T.StructField("device_id", T.LongType()), T.StructField("place", T.StructType(POSITION_STATE.fields[1:-1])),
                                 T.StructField("version", VERSION)])

# One row for each event with parameters, by UTC date.
WORK_HISTORY = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("msg_id", T.LongType()),
    T.StructField("item_no", T.IntegerType()),
    T.StructField("time", T.LongType()),
    T.StructField("type", T.IntegerType()),
    T.StructField("data_json", T.StringType()),
    T.StructField("date", T.DateType()),
])

OUTBOX = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("item_no", T.IntegerType()),
    T.StructField("kind", T.StringType()),
    T.StructField("req_no", T.IntegerType()),
    T.StructField("action", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# What a service run hands to the next, one row for each terminal: the latest changes of its sessions, how many replies,
# requests and downlinks it had, and the run that wrote the row.
SERVICE_STATE = T.StructType([
    T.StructField("terminal", T.StringType()),
    *[T.StructField(name, T.StructType([T.StructField("o", VERSION), *(T.StructField(f, T.StringType()) for f in fields)]))
      for name, fields in (("card", ["id"]), ("token", ["token"]), ("worker", ["id", "token"]))],
    *[T.StructField(c, T.LongType()) for c in ("n_replies", "n_requests", "n_downlinks")],
    T.StructField("run", T.StringType()),
])
