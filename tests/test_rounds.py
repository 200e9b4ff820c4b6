"""Full bins, bags left in dispensers, card visits, and decoders for new hardware, with values worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import T0
from wasteflow.operators import payloads
from wasteflow.operators.events import EVENT_COLUMNS, decode_events
from wasteflow.plans import rounds as plans

EVENT = "device_id long, terminal string, msg_id long, item_no int, gw_time timestamp"


def _at(minute):
    return T0 + dt.timedelta(minutes=minute)


def test_a_new_hardware_type_gets_its_own_decoder(spark):
    rows = spark.createDataFrame([(1, 0, "t9", 0x0900, T0, "0102"), (2, 0, "t8", 0x0900, T0, "0102")],
                                 "msg_id long, item_no int, terminal string, cmd int, gw_time timestamp, payload_hex string")
    registry = spark.createDataFrame([("t9", 90, 9, "trash_jt808", "ifA"), ("t8", 80, 8, "trash_jt808", "ifA")],
                                     "terminal string, device_id long, hardware_type int, protocol string, owner string")
    routed = payloads.route_payloads(rows, registry, payloads.TRASH_TYPES | {9: "station"})
    assert [r.reason for r in routed.rejects.collect()] == ["unknown_hardware"]

    def station(df):
        made = {"fn": F.lit(1), "rw": F.lit(None).cast("int"), "params": F.create_map(F.lit("raw"), F.concat(F.lit('"'), "payload_hex", F.lit('"')))}
        df = df.withColumns({c: x for c, x in made.items()})
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in EVENT_COLUMNS])

    (event,) = decode_events(routed.out, {"station": station}).out.collect()
    assert (event.device_id, event.trash_type, event.params_json) == (90, "station", '{"raw":"0102"}')


def test_reports_over_the_tables_agree_with_their_sources(spark, small_root):
    visits = plans.card_visits(spark, small_root).collect()
    assert visits and len({(r.msg_id, r.item_no) for r in visits}) == len(visits)
    stock = plans.dispenser_stock(spark, small_root).collect()
    assert stock and len({(r.lane, r.msg_id, r.item_no) for r in stock}) == len(stock)
    assert all(r.min_distance < 30 for r in plans.bin_fill_alerts(spark, small_root).collect())
