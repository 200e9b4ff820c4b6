"""Per-device state: merged work state, latest position, history records.

Every fold orders a device's rows by ``(time, msg_id, item_no)`` rather
than by arrival, so late and replayed rows can never move state back.
The folds are ``max_by`` aggregations, which Spark combines map-side
before the shuffle: a device that sends a third of all rows still ships
one partial row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.jsontext import json_object, parse_object
from wasteflow.operators.events import redact

# Keys that describe the record, not the device, and are never stored.
NOT_STORED = ("id", "trashType", "protocolType")


def _order():
    return F.struct("gw_time", "msg_id", "item_no")


def work_state(events: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Merge each device's stored work state with its new events' parameters.

    Each parameter replaces its key's value whole (lists included); stored
    keys without a newer value survive; unreadable stored JSON counts as
    ``{}``.  Output: ``device_id, state_json, as_of, n_events`` for devices
    with at least one event with parameters.
    """
    ev = events.filter(F.col("n_params") > 0)
    # One pass over the events: every event adds one row per parameter and
    # one marker row, so the per-key fold and the per-device event count
    # come from the same aggregation.
    marker = "\u0000event"
    with_marker = F.map_concat(redact("params"), F.create_map(F.lit(marker), F.lit("null")))
    kv = ev.select("device_id", "gw_time", "msg_id", "item_no", F.explode(with_marker).alias("key", "value"))
    kv = kv.filter(~F.col("key").isin(list(NOT_STORED)))
    per_key = (kv.groupBy("device_id", "key")
               .agg(F.max_by("value", _order()).alias("value"),
                    F.max("gw_time").alias("as_of"),
                    F.count(F.lit(1)).alias("n")))
    is_marker = F.col("key") == marker
    per_device = per_key.groupBy("device_id").agg(
        F.max("as_of").alias("as_of"),
        F.sum(F.when(is_marker, F.col("n"))).alias("n_events"),
        F.map_from_entries(F.collect_list(F.when(~is_marker, F.struct("key", "value")))).alias("new_params"))
    return merge_stored(per_device, stored)


def merge_stored(per_device: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Merge each device's new parameters (``new_params``: key -> JSON text)
    over its stored JSON object; new values win, other stored keys survive,
    unreadable stored JSON counts as ``{}``.  Output keeps the other columns
    of ``per_device`` and adds ``state_json``."""
    empty = F.create_map().cast("map<string,string>")
    merged = per_device
    if stored is not None:
        old = stored.select("device_id", parse_object("data_json").alias("old_params"))
        merged = merged.join(old, "device_id", "left")
        combined = F.map_zip_with(F.coalesce(F.col("old_params"), empty), F.coalesce(F.col("new_params"), empty),
                                  lambda k, o, n: F.coalesce(n, o))
    else:
        combined = F.coalesce(F.col("new_params"), empty)
    rest = [c for c in per_device.columns if c != "new_params"]
    return merged.select(*rest[:1], json_object(combined).alias("state_json"), *rest[1:])


def update_work_state(stored: DataFrame, states: DataFrame, now: dt.datetime,
                      upsert: bool = False) -> DataFrame:
    """The whole new work-state table after applying merged states.

    Stored devices with a new state get it and ``modified_date = now``;
    other stored rows are unchanged (malformed JSON included).  Devices
    with a state but no stored row are added only with ``upsert``.  The
    result is deterministic, so re-running on the same events gives the
    same table.
    """
    now_lit = F.lit(now).cast("timestamp")
    s = states.select("device_id", F.col("state_json").alias("new_json"), F.lit(True).alias("has_new"))
    how = "full_outer" if upsert else "left"
    cur = stored.select("device_id", "data_json", "modified_date", F.lit(True).alias("has_old"))
    j = cur.join(s, "device_id", how)
    return j.select(
        "device_id",
        F.when(F.col("has_new"), F.col("new_json")).otherwise(F.col("data_json")).alias("data_json"),
        F.when(F.col("has_new"), now_lit).otherwise(F.col("modified_date")).alias("modified_date"))


def latest_position(located: DataFrame, registry: DataFrame) -> DataFrame:
    """Each registered device's last reported position with its district.

    The row with the greatest ``(gps_time, msg_id, item_no)`` wins.
    """
    from wasteflow.operators.registry import enrich_with_device

    rows = enrich_with_device(located, registry)
    order = F.struct("gps_time", "msg_id", "item_no")
    pos = F.struct("lng", "lat", "en_lng", "en_lat", "province", "city", "area", "gps_time")
    best = rows.groupBy("device_id").agg(F.max_by(pos, order).alias("p"))
    return best.select("device_id", "p.*")


def last_coordinates(positions: DataFrame, registry: DataFrame) -> DataFrame:
    """``device_id, lng, lat`` of each registered device's last reported position, which may lack coordinates."""
    from wasteflow.operators.registry import enrich_with_device

    latest = F.max_by(F.struct("lng", "lat"), F.struct("gps_time", "msg_id", "item_no"))
    return enrich_with_device(positions, registry).groupBy("device_id").agg(latest.alias("p")).select("device_id", "p.*")


def update_position_state(current: DataFrame, latest: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply latest positions to a per-device position table (update only).

    Devices with a new position take it and ``modified_date = now``; the
    others keep their row; devices absent from ``current`` get none.
    """
    now_lit = F.lit(now).cast("timestamp")
    new = latest.select("device_id",
                        F.col("lng").alias("n_longitude"), F.col("lat").alias("n_latitude"),
                        F.col("en_lng").alias("n_encrypt_long"), F.col("en_lat").alias("n_encrypt_lat"),
                        F.col("province").alias("n_province"), F.col("city").alias("n_city"),
                        F.col("area").alias("n_area"), F.col("gps_time").alias("n_gps_time"),
                        F.lit(True).alias("has_new"))
    j = current.join(new, "device_id", "left")
    cols = ["longitude", "latitude", "encrypt_long", "encrypt_lat", "province", "city", "area", "gps_time"]
    return j.select("device_id",
                    *[F.when(F.col("has_new"), F.col("n_" + c)).otherwise(F.col(c)).alias(c) for c in cols],
                    F.when(F.col("has_new"), now_lit).otherwise(F.col("modified_date")).alias("modified_date"))


def work_history(events: DataFrame) -> DataFrame:
    """One history record per event with parameters, keyed by device id.

    ``date`` is the UTC day of the gateway time (the partition column),
    ``time`` its epoch milliseconds and ``type`` the payload function.
    """
    ev = events.filter(F.col("n_params") > 0)
    return ev.select("device_id", "msg_id", "item_no", utc_day("gw_time").alias("date"),
                     F.unix_millis("gw_time").alias("time"), F.col("fn").alias("type"),
                     F.col("params_json").alias("data_json"))


def utc_day(ts) -> "F.Column":
    """UTC calendar day of a timestamp, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
