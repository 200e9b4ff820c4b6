"""Fleet reports over the processed tables, each as a function of (spark, root)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wasteflow.operators import activity as act
from wasteflow.operators import bags as bag_ops
from wasteflow.operators import bins as bin_ops
from wasteflow.plans.common import latest_gw_time, registry_from, uplinks_from
from wasteflow.plans.processor import BIN_FAULTS_SQL, BIN_FRAMES_CTE, DEVICE_REGISTRY_SQL, routed_staged

# Reference SQL (DuckDB, tables as views under their names, session time
# zone UTC) stating what some reports return, used to test them.

DEVICE_DAILY_ACTIVITY_SQL = """
SELECT terminal, CAST(gw_time AS DATE) AS day, count(*) AS n_messages,
       count(*) FILTER (WHERE (protocol = 'jt808' AND cmd = 2304)
                           OR (protocol = 'gb32960' AND cmd IN (2, 3))) AS n_payload,
       count(*) FILTER (WHERE (protocol = 'jt808' AND cmd = 2)
                           OR (protocol = 'gb32960' AND cmd = 7)) AS n_heartbeat,
       min(gw_time) AS first_seen, max(gw_time) AS last_seen
FROM (SELECT DISTINCT * FROM uplinks)
GROUP BY terminal, CAST(gw_time AS DATE)
"""

REPLAYED_UPLINKS_SQL = """
SELECT msg_id, any_value(terminal) AS terminal, count(*) AS n_copies
FROM uplinks GROUP BY msg_id HAVING count(*) > 1
"""

LATE_UPLINKS_SQL = """
SELECT msg_id, terminal, gw_time,
       CAST(floor((epoch_us(prev_max) - epoch_us(gw_time)) / 1000) AS BIGINT) AS lag_ms
FROM (SELECT msg_id, terminal, gw_time,
             max(gw_time) OVER (PARTITION BY terminal ORDER BY msg_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM (SELECT DISTINCT * FROM uplinks))
WHERE prev_max > gw_time
"""

DAILY_FAULT_COUNTS_SQL = """
SELECT device_id, CAST(gw_time AS DATE) AS day, fault, count(*) AS n,
       count(DISTINCT (msg_id, item_no)) AS n_events
FROM (SELECT device_id, gw_time, msg_id, item_no, unnest(faults) AS fault FROM (""" + BIN_FAULTS_SQL + """))
GROUP BY device_id, CAST(gw_time AS DATE), fault
"""

DAILY_DEPOSIT_WEIGHT_SQL = BIN_FRAMES_CTE + """, deposits AS (
    SELECT msg_id, item_no, device_id, gw_time, substr(p, 17, 2 * ln) AS c FROM frames
    WHERE fn = 5 AND ln < 128 AND n >= ln + 10
), sized AS (
    SELECT *, length(c) / 2 AS cn, TRY_CAST('0x' || substr(c, 3, 2) AS INTEGER) AS an FROM deposits
), counted AS (
    SELECT *, CASE WHEN TRY_CAST('0x' || substr(c, 2 * an + 5, 2) AS INTEGER) >= 128
                   THEN TRY_CAST('0x' || substr(c, 2 * an + 5, 2) AS INTEGER) - 256
                   ELSE TRY_CAST('0x' || substr(c, 2 * an + 5, 2) AS INTEGER) END AS m
    FROM sized WHERE cn >= 2 AND cn >= an + 3
), lines AS (
    SELECT msg_id, item_no, device_id, gw_time, c, an, unnest(range(greatest(m, 0))) AS i
    FROM counted WHERE cn >= an + 3 + 7 * greatest(m, 0)
), typed AS (
    SELECT msg_id, item_no, device_id, gw_time,
           TRY_CAST('0x' || substr(c, 2 * (an + 3 + 7 * i) + 1, 2) AS INTEGER) AS cat_u,
           TRY_CAST('0x' || substr(c, 2 * (an + 4 + 7 * i) + 1, 4) AS INTEGER) AS w_u
    FROM lines
)
SELECT r.owner, CAST(t.gw_time AS DATE) AS day,
       CASE WHEN cat_u >= 128 THEN cat_u - 256 ELSE cat_u END AS category,
       CAST(sum(CAST(CAST(CASE WHEN w_u >= 32768 THEN w_u - 65536 ELSE w_u END AS DECIMAL(10, 0)) / 100
                     AS DECIMAL(7, 2))) AS DECIMAL(17, 2)) AS total_weight,
       count(*) AS n_lines, count(DISTINCT (t.msg_id, t.item_no)) AS n_events,
       count(DISTINCT t.device_id) AS n_devices
FROM typed t JOIN (""" + DEVICE_REGISTRY_SQL + """) r ON r.device_id = t.device_id
GROUP BY r.owner, CAST(t.gw_time AS DATE), CASE WHEN cat_u >= 128 THEN cat_u - 256 ELSE cat_u END
"""

SILENT_DEVICES_SQL = """
WITH as_of AS (SELECT max(gw_time) AS t FROM uplinks),
seen AS (SELECT terminal, max(gw_time) AS last_seen FROM uplinks, as_of WHERE gw_time <= as_of.t GROUP BY terminal)
SELECT r.terminal, r.device_id, r.owner, s.last_seen,
       CAST(floor((epoch_us(as_of.t) - epoch_us(s.last_seen)) / 3600000000) AS BIGINT) AS silent_hours
FROM (""" + DEVICE_REGISTRY_SQL + """) r
CROSS JOIN as_of
LEFT JOIN seen s ON s.terminal = r.terminal
WHERE s.last_seen IS NULL OR s.last_seen <= as_of.t - INTERVAL 24 HOUR
"""

SERIAL_GAPS_SQL = """
SELECT terminal, msg_id, prev_serial, serial, CAST((serial - prev_serial - 1 + 65536) % 65536 AS INTEGER) AS missing
FROM (SELECT terminal, msg_id, serial,
             lag(serial) OVER (PARTITION BY terminal ORDER BY msg_id) AS prev_serial
      FROM (SELECT DISTINCT * FROM uplinks WHERE protocol = 'jt808'))
WHERE prev_serial IS NOT NULL AND serial <> (prev_serial + 1) % 65536
"""


def _bin_frames(spark, root):
    return bin_ops.bin_frames(routed_staged(spark, root).out).out


def daily_deposit_weight(spark: SparkSession, root: str) -> DataFrame:
    """Deposited weight and deposit count per owner, UTC day and category."""
    deposits = bin_ops.bin_deposits(_bin_frames(spark, root)).out
    return act.daily_deposit_weight(bin_ops.bin_deposit_lines(deposits), registry_from(spark, root))


def daily_fault_counts(spark: SparkSession, root: str) -> DataFrame:
    """Fault codes reported per device and UTC day."""
    return act.daily_fault_counts(bin_ops.bin_faults(_bin_frames(spark, root)).out)


def device_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Messages per terminal and UTC day with payload and heartbeat counts."""
    return act.device_daily_activity(uplinks_from(spark, root))


def silent_devices(spark: SparkSession, root: str, as_of: dt.datetime | None = None,
                   hours: int = 24) -> DataFrame:
    """Registered devices that sent nothing in the ``hours`` before ``as_of``
    (default: the latest gateway time of the log)."""
    up = uplinks_from(spark, root)
    as_of = latest_gw_time(up) if as_of is None else as_of
    return act.silent_devices(up, registry_from(spark, root), as_of, hours)


def cleaning_visits(spark: SparkSession, root: str) -> DataFrame:
    """Cleaner check-ins per bin and UTC day with the distinct cleaners."""
    return act.cleaning_visits(bin_ops.bin_cleanings(_bin_frames(spark, root)).out)


def bags_dispensed_daily(spark: SparkSession, root: str) -> DataFrame:
    """Dispense slot requests per dispenser, UTC day, product id and code."""
    frames = bag_ops.bag_frames(routed_staged(spark, root).out).out
    return act.bags_dispensed_daily(bag_ops.bag_dispenses(frames).out, registry_from(spark, root))


def replayed_uplinks(spark: SparkSession, root: str) -> DataFrame:
    """Uplink messages logged more than once."""
    return act.replayed_uplinks(uplinks_from(spark, root))


def late_uplinks(spark: SparkSession, root: str) -> DataFrame:
    """Messages logged after a later-stamped message of the same terminal."""
    return act.late_uplinks(uplinks_from(spark, root))


def serial_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Breaks in each JT/T 808 terminal's serial sequence."""
    return act.serial_gaps(uplinks_from(spark, root))
