"""Fleet activity reports over uplinks and decoded events.

Every report is a grouped aggregation whose partial aggregation runs
map-side, so a terminal that sends a large share of all rows ships one
partial row per task into the shuffle.  The three log checks that need an
order per terminal (late arrivals, serial gaps) use the blocked scans of
``wasteflow.functions.scan`` instead of one window per terminal.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.scan import id_block, previous_value, running_max
from wasteflow.operators.registry import distinct_messages
from wasteflow.operators.state import utc_day

# Commands that carry a device payload, and heartbeat commands, per transport.
PAYLOAD_COMMANDS = {"jt808": [0x0900], "gb32960": [0x02, 0x03]}
HEARTBEAT_COMMANDS = {"jt808": [0x0002], "gb32960": [0x07]}


def _any_command(table: dict[str, list[int]]):
    cond = None
    for proto, cmds in table.items():
        c = (F.col("protocol") == proto) & F.col("cmd").isin(cmds)
        cond = c if cond is None else (cond | c)
    return F.coalesce(cond, F.lit(False))


def daily_deposit_weight(deposit_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Deposited weight per owner, UTC day and category (exact decimal sums)."""
    reg = registry.select("device_id", "owner")
    j = deposit_lines.join(reg, "device_id", "inner")
    return (j.groupBy("owner", utc_day("gw_time").alias("day"), "category")
            .agg(F.sum("weight").cast("decimal(17,2)").alias("total_weight"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("msg_id", "item_no").alias("n_events"),
                 F.count_distinct("device_id").alias("n_devices")))


def daily_fault_counts(faults: DataFrame) -> DataFrame:
    """Fault codes per device and UTC day: list elements and distinct events."""
    codes = faults.select("device_id", "msg_id", "item_no", utc_day("gw_time").alias("day"),
                          F.explode("faults").alias("fault"))
    return (codes.groupBy("device_id", "day", "fault")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("msg_id", "item_no").alias("n_events")))


def device_daily_activity(uplinks: DataFrame) -> DataFrame:
    """Messages per terminal and UTC day, split into payload and heartbeat counts."""
    m = distinct_messages(uplinks)
    return (m.groupBy("terminal", utc_day("gw_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count_if(_any_command(PAYLOAD_COMMANDS)).alias("n_payload"),
                 F.count_if(_any_command(HEARTBEAT_COMMANDS)).alias("n_heartbeat"),
                 F.min("gw_time").alias("first_seen"), F.max("gw_time").alias("last_seen")))


def silent_devices(uplinks: DataFrame, registry: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Registered terminals with no message in ``(as_of - hours, as_of]``.

    ``last_seen`` is the latest message at or before ``as_of``;
    ``silent_hours`` the whole hours from it to ``as_of``.
    """
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0), F.lit(hours))
    seen = (uplinks.filter(F.col("gw_time") <= end)
            .groupBy("terminal")
            .agg(F.max("gw_time").alias("last_seen")))
    j = registry.select("terminal", "device_id", "owner").join(seen, "terminal", "left")
    silent = j.filter(F.col("last_seen").isNull() | (F.col("last_seen") <= start))
    micros = F.unix_micros(end) - F.unix_micros(F.col("last_seen"))
    return silent.select("terminal", "device_id", "owner", "last_seen",
                         F.floor(micros / F.lit(3_600_000_000)).cast("bigint").alias("silent_hours"))


def cleaning_visits(cleanings: DataFrame) -> DataFrame:
    """Cleaner check-ins per bin and UTC day with the distinct cleaners seen."""
    return (cleanings.groupBy("device_id", utc_day("gw_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_checkins"),
                 F.sort_array(F.collect_set("auth_content")).alias("cleaners"),
                 F.min("gw_time").alias("first_at"), F.max("gw_time").alias("last_at")))


def bags_dispensed_daily(dispense_slots: DataFrame, registry: DataFrame) -> DataFrame:
    """Dispense slot rows per dispenser, UTC day, product id and code."""
    j = dispense_slots.join(registry.select("device_id"), "device_id", "left_semi")
    return (j.groupBy("device_id", utc_day("gw_time").alias("day"), "pid", "code")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("msg_id", "item_no").alias("n_events")))


def replayed_uplinks(uplinks: DataFrame) -> DataFrame:
    """Messages logged more than once, with their number of copies."""
    return (uplinks.groupBy("msg_id")
            .agg(F.first("terminal").alias("terminal"), F.count(F.lit(1)).alias("n_copies"))
            .filter(F.col("n_copies") > 1))


def late_uplinks(uplinks: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Messages whose gateway time is earlier than that of an earlier-logged
    message (smaller ``msg_id``) of the same terminal, with the lag."""
    m = distinct_messages(uplinks).select("msg_id", "terminal", "gw_time")
    m = m.withColumn("_blk", id_block("msg_id", block_size))
    m = running_max(m, ["terminal"], ["msg_id"], "_blk", F.unix_micros("gw_time"), "_prev_max")
    late = m.filter(F.col("_prev_max") > F.unix_micros("gw_time"))
    return late.select("msg_id", "terminal", "gw_time",
                       F.floor((F.col("_prev_max") - F.unix_micros("gw_time")) / 1000).cast("bigint").alias("lag_ms"))


def serial_gaps(uplinks: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Breaks in each JT/T 808 terminal's 16-bit serial sequence (log order)."""
    m = (distinct_messages(uplinks.filter(F.col("protocol") == "jt808"))
         .select("msg_id", "terminal", "serial"))
    m = m.withColumn("_blk", id_block("msg_id", block_size))
    m = previous_value(m, ["terminal"], ["msg_id"], "_blk", F.col("serial"), "prev_serial")
    expected = (F.col("prev_serial") + 1) % 65536
    gaps = m.filter(F.col("prev_serial").isNotNull() & (F.col("serial") != expected))
    missing = F.pmod(F.col("serial") - F.col("prev_serial") - 1, F.lit(65536))
    return gaps.select("terminal", "msg_id", F.col("prev_serial").cast("int").alias("prev_serial"),
                       "serial", missing.cast("int").alias("missing"))
