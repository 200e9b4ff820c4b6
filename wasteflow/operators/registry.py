"""The device registry and the gate that keeps messages of known terminals.

The registry joins five tables into one row per live terminal: its
device, hardware type, transport protocol, operating unit and owning
partner interface.  ``owner`` is the interface id, not the unit id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.operators.rejects import Staged, ledger_rows

REGISTRY_COLUMNS = ["terminal", "device_id", "hardware_type", "protocol", "unit_id", "unit_name", "owner"]


def device_registry(terminals: DataFrame, devices: DataFrame, units: DataFrame,
                    unit_interfaces: DataFrame, interfaces: DataFrame,
                    include_deleted: bool = False) -> DataFrame:
    """One row per live terminal.

    Live terminals inner-join live devices on ``terminal_no``; units are
    left-joined on the device's ``unit_id``; interface links are
    left-joined on the unit when their interface exists and is live.  A
    terminal with several candidate rows keeps the highest
    ``(device_id, owner)``, a null owner counting lowest.  A null hardware
    type becomes 0.  ``include_deleted`` ignores every deletion flag (used
    to build an unfiltered snapshot for comparison).
    """
    def live(df):
        return df if include_deleted else df.filter(F.col("is_deleted") == 0)

    t = live(terminals).select(F.col("terminal_no").alias("terminal"), F.col("protocol_type").alias("protocol"))
    d = live(devices).select(F.col("id").alias("device_id"), F.col("terminal_no").alias("terminal"),
                             "hardware_type", F.col("unit_id").alias("dev_unit_id"))
    u = units.select(F.col("id").alias("unit_id"), "unit_name")
    live_if = live(interfaces).select("interface_id").distinct()
    links = (unit_interfaces.join(live_if, "interface_id", "left_semi")
             .select(F.col("unit_id").alias("link_unit_id"), F.col("interface_id").alias("owner"))
             .distinct())

    cand = (t.join(d, "terminal", "inner")
            .join(u, F.col("dev_unit_id") == F.col("unit_id"), "left")
            .join(links, F.col("link_unit_id") == F.col("unit_id"), "left")
            .select("terminal", "device_id",
                    F.coalesce(F.col("hardware_type"), F.lit(0)).alias("hardware_type"),
                    "protocol", "unit_id", "unit_name", "owner"))
    rank = F.struct(F.col("device_id"), F.col("owner").isNotNull(), F.col("owner"))
    row = F.struct(*[F.col(c) for c in REGISTRY_COLUMNS[1:]])
    return (cand.groupBy("terminal")
            .agg(F.max_by(row, rank).alias("r"))
            .select("terminal", *[F.col("r." + c).alias(c) for c in REGISTRY_COLUMNS[1:]]))


def distinct_messages(uplinks: DataFrame) -> DataFrame:
    """Uplinks with replays removed: rows sharing a msg_id are copies, keep one."""
    return uplinks.dropDuplicates(["msg_id"])


def registered_messages(messages: DataFrame, registry: DataFrame) -> Staged:
    """Flag each distinct message as from a registered terminal or not.

    Output: ``msg_id, terminal, registered``; the unregistered ones are
    also ledger rows with reason ``unregistered``.  The empty terminal is
    never registered.
    """
    known = registry.select("terminal").distinct().withColumn("known", F.lit(True))
    flagged = (distinct_messages(messages).select("msg_id", "terminal")
               .join(known, "terminal", "left")
               .select("msg_id", "terminal",
                       (F.coalesce(F.col("known"), F.lit(False)) & (F.col("terminal") != F.lit("")))
                       .alias("registered")))
    tagged = flagged.withColumn("reason", F.when(~F.col("registered"), F.lit("unregistered")))
    rejects = ledger_rows(tagged, "registered_messages", F.col("msg_id"), F.lit(0))
    return Staged(flagged, rejects)


def enrich_with_device(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner-join rows on ``terminal`` to the registry, adding device id,
    hardware type, protocol and owner."""
    reg = registry.select("terminal", "device_id", "hardware_type", "protocol", "owner")
    return rows.join(reg, "terminal", "inner")


def refresh_registry(old: DataFrame, new: DataFrame) -> DataFrame:
    """Label each terminal of two registry snapshots.

    ``added`` (only in new), ``evicted`` (only in old), ``changed`` (any of
    device, hardware type, protocol, unit or owner differs, null equal to
    null) or ``kept``.  Values are the new snapshot's, the old ones for
    evicted rows.  An empty new snapshot keeps the old one whole, because
    an empty read means the source failed, not that every device left.
    """
    value_cols = ["device_id", "hardware_type", "protocol", "unit_id", "unit_name", "owner"]
    if new.isEmpty():
        return old.select("terminal", F.lit("kept").alias("status"),
                          "device_id", "hardware_type", "protocol", "owner")
    o = old.select("terminal", *[F.col(c).alias("o_" + c) for c in value_cols], F.lit(True).alias("in_old"))
    n = new.select("terminal", *[F.col(c).alias("n_" + c) for c in value_cols], F.lit(True).alias("in_new"))
    j = o.join(n, "terminal", "full_outer")
    same = None
    for c in value_cols:
        eq = F.col("o_" + c).eqNullSafe(F.col("n_" + c))
        same = eq if same is None else (same & eq)
    status = (F.when(F.col("in_old").isNull(), F.lit("added"))
              .when(F.col("in_new").isNull(), F.lit("evicted"))
              .when(same, F.lit("kept"))
              .otherwise(F.lit("changed")))
    pick = lambda c: F.when(F.col("in_new").isNull(), F.col("o_" + c)).otherwise(F.col("n_" + c)).alias(c)
    return j.select("terminal", status.alias("status"),
                    pick("device_id"), pick("hardware_type"), pick("protocol"), pick("owner"))
