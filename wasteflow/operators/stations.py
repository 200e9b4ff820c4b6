"""Combined stations: one device that is a bin and a dispenser.

The registry lists them as hardware type 9.  A station sends both kinds of
payload, told apart by their first bytes, so its decoder hands each to the
decoder of that kind.  This is also how to add any other device: name its kind
when routing and give ``decode_events`` a decoder for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wasteflow.operators import payloads as pl
from wasteflow.operators.events import decode_bags, decode_bins, decode_events
from wasteflow.operators.rejects import Staged, ledger_rows, union_ledgers

STATION, STATION_KIND = 9, "trash-station"
STARTS = {"F1FEFE": pl.TRASH_TYPES[pl.BIN], "F15BB5": pl.TRASH_TYPES[pl.BAG]}


def decode_stations(routed: DataFrame) -> Staged:
    """Events of stations; payloads that start as neither kind are rejects (``unknown_start``)."""
    kinds = F.create_map(*(F.lit(x) for pair in STARTS.items() for x in pair))
    told = routed.withColumn("trash_type", F.try_element_at(kinds, F.substring("payload_hex", 1, 6)))
    unknown = told.filter("trash_type is null").withColumn("reason", F.lit("unknown_start"))
    bins, bags = decode_bins(told), decode_bags(told)
    events = bins.out.unionByName(bags.out).withColumn("trash_type", F.lit(STATION_KIND))
    return Staged(events, union_ledgers([ledger_rows(unknown, "decode_stations", F.col("msg_id"), F.col("item_no"), F.col("payload_hex")),
                                         bins.rejects, bags.rejects]))


def station_events(payloads: DataFrame, registry: DataFrame) -> Staged:
    """Every event of the stations among device payloads, with ``kind`` bin or bag."""
    routed = pl.route_payloads(payloads, registry.filter(F.col("hardware_type") == STATION), {**pl.TRASH_TYPES, STATION: STATION_KIND})
    staged = decode_events(routed.out, {STATION_KIND: decode_stations})
    kind = F.when(F.startswith("payload_hex", F.lit("F1FEFE")), "bin").otherwise("bag")
    return Staged(staged.out.select("msg_id", "item_no", "device_id", kind.alias("kind"), "fn", "rw", "n_params", "params_json"), staged.rejects)
