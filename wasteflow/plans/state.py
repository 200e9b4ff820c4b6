"""Device state jobs: positions, work state and history, as functions of (spark, root)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import geo
from wasteflow.operators import payloads as pl
from wasteflow.operators import state as st
from wasteflow.operators.bins import bin_frames as bin_frames_op
from wasteflow.operators.bins import bin_status as bin_status_op
from wasteflow.operators.registry import enrich_with_device
from wasteflow.plans.common import latest_gw_time, registry_from, reports_from, uplinks_from
from wasteflow.plans.processor import events_staged, routed_staged
from wasteflow.sources.tables import table


# Reference SQL (DuckDB, tables as views under their names): positions of
# report batches and the district whose ring contains each, by the even-odd
# rule written out edge by edge.
LOCATE_POSITIONS_SQL = """
WITH batches AS (SELECT DISTINCT ON (msg_id) * FROM report_batches),
items AS (
    SELECT msg_id, terminal, cmd, gw_time, i - 1 AS item_no, unnest(map_entries(items[i])) AS kv
    FROM batches, range(1, len(items) + 1) t(i)
), pos AS (
    SELECT msg_id, CAST(item_no AS INTEGER) AS item_no, terminal, gw_time AS gps_time, kv.value AS v
    FROM items WHERE lower(kv.key) = 'position' AND json_valid(kv.value) AND json_type(kv.value) = 'OBJECT'
), pts AS (
    SELECT msg_id, item_no, terminal, gps_time,
           TRY_CAST(json_extract(v, '$.lng') AS DOUBLE) AS lng, TRY_CAST(json_extract(v, '$.lat') AS DOUBLE) AS lat,
           TRY_CAST(json_extract(v, '$.enLng') AS DOUBLE) AS en_lng, TRY_CAST(json_extract(v, '$.enLat') AS DOUBLE) AS en_lat
    FROM pos
), hits AS (
    SELECT p.msg_id, p.item_no, g.province, g.city, g.area
    FROM pts p JOIN geo_areas g ON p.lng IS NOT NULL AND p.lat IS NOT NULL
    WHERE len(g.polygon) >= 3 AND list_sum(list_transform(range(len(g.polygon)), lambda i:
        CASE WHEN (g.polygon[i + 1].lat > p.lat) <> (g.polygon[(i + 1) % len(g.polygon) + 1].lat > p.lat)
              AND p.lng < (g.polygon[(i + 1) % len(g.polygon) + 1].lng - g.polygon[i + 1].lng) * (p.lat - g.polygon[i + 1].lat)
                          / (g.polygon[(i + 1) % len(g.polygon) + 1].lat - g.polygon[i + 1].lat) + g.polygon[i + 1].lng
             THEN 1 ELSE 0 END)) % 2 = 1
    QUALIFY row_number() OVER (PARTITION BY p.msg_id, p.item_no ORDER BY g.province, g.city, g.area) = 1
)
SELECT p.msg_id, p.item_no, p.terminal, p.gps_time, p.lng, p.lat, p.en_lng, p.en_lat, h.province, h.city, h.area
FROM pts p LEFT JOIN hits h ON h.msg_id = p.msg_id AND h.item_no = p.item_no
"""


def locate_positions(spark: SparkSession, root: str) -> DataFrame:
    """Reported positions with the district that contains each."""
    pos = pl.report_positions(reports_from(spark, root)).out
    return geo.locate_positions(pos, table(spark, root, "geo_areas")).select(
        "msg_id", "item_no", "terminal", "gps_time", "lng", "lat", "en_lng", "en_lat",
        "province", "city", "area")


def latest_position(spark: SparkSession, root: str) -> DataFrame:
    """Each registered device's last reported position with its district."""
    return st.latest_position(locate_positions(spark, root), registry_from(spark, root))


def area_device_counts(spark: SparkSession, root: str) -> DataFrame:
    """Devices per district (null district: outside all) by hardware type."""
    latest = latest_position(spark, root)
    reg = registry_from(spark, root).select("device_id", "hardware_type")
    return (latest.join(reg, "device_id", "inner")
            .groupBy("province", "city", "area", "hardware_type")
            .agg(F.count(F.lit(1)).alias("n_devices")))


def default_now(spark: SparkSession, root: str) -> dt.datetime:
    """The processing time used when none is given: the latest gateway time
    of the uplink log, so results repeat for the same tables."""
    return latest_gw_time(uplinks_from(spark, root))


def update_position_state_with(current: DataFrame, spark: SparkSession, root: str,
                               now: dt.datetime | None = None) -> DataFrame:
    """Apply the latest positions to a given position state table."""
    now = default_now(spark, root) if now is None else now
    return st.update_position_state(current, latest_position(spark, root), now)


def work_state(spark: SparkSession, root: str) -> DataFrame:
    """Stored work state merged with each device's new event parameters."""
    ev = events_staged(spark, root).out
    return st.work_state(ev, table(spark, root, "device_work"))


def update_work_state(spark: SparkSession, root: str, now: dt.datetime | None = None,
                      upsert: bool = False) -> DataFrame:
    """The new work-state table after applying the merged states."""
    now = default_now(spark, root) if now is None else now
    stored = table(spark, root, "device_work")
    return st.update_work_state(stored, work_state(spark, root), now, upsert)


def work_history(spark: SparkSession, root: str) -> DataFrame:
    """One history record per event with parameters."""
    return st.work_history(events_staged(spark, root).out)


def latest_bin_status(spark: SparkSession, root: str) -> DataFrame:
    """The latest status report of every registered bin, with its owner and unit."""
    routed = routed_staged(spark, root).out
    status = bin_status_op(bin_frames_op(routed).out).out
    reg = registry_from(spark, root).filter(F.col("hardware_type") == pl.BIN)
    order = F.struct("gw_time", "msg_id", "item_no")
    latest = (status.groupBy("device_id")
              .agg(F.max_by(F.struct("temperature", "categories", "distances", F.col("gw_time").alias("reported_at")), order).alias("s")))
    return (latest.join(reg.select("device_id", "terminal", "owner", "unit_name"), "device_id", "inner")
            .select("device_id", "terminal", "owner", "unit_name", "s.*"))


def bin_fill_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current temperature and fill distances of every registered bin."""
    return latest_bin_status(spark, root).drop("categories")


__all__ = ["locate_positions", "latest_position", "area_device_counts", "work_state", "update_work_state",
           "work_history", "bin_fill_latest", "latest_bin_status", "update_position_state_with", "enrich_with_device"]
