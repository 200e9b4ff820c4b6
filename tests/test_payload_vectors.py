"""Byte vectors for every bin and dispenser layout, written out literally."""

from decimal import Decimal

from helpers import by_msg, routed_rows

from wasteflow.operators import bags, bins
from wasteflow.operators.events import decode_events

STATUS = "F1FEFE00000103080100EB02000A01C8CD16"
STATUS_EMPTY = "F1FEFE0000010304000064006C16"
USER_QUERY = "F1FEFE0000010406010443303031E416"
DEPOSIT = "F1FEFE00000105150504433030310200007D0183020001FFFF032F032E5F16"
DEPOSIT_SHORT = "F1FEFE000001050D05044330303101000000000000F116"
FAULTS = "F1FEFE000001060502001401FF2216"
CLEANING = "F1FEFE0000010706020457303031FC16"
TILT = "F1FEFE0000013C05278D26DE01FB16"
UNKNOWN = "F1FEFE00000109000A16"
NEG_LEN = "F1FEFE00000103800000000000"
TOO_SHORT = "F1FEFE000001"

SWIPE = "F15BB500010A20010000000037303031"
PASSWORD = "F15BB50001082002303030303030"
LOGIN = "F15BB500010E2003573030303031303030303030"
DISPENSE = "F15BB50001112004010002000001010102020102020301"
REFILL = "F15BB50001072005010002FF01"
READ_ID = "F15BB50001024001"


def test_bin_frames_and_rejects(spark):
    routed = routed_rows(spark, [STATUS, NEG_LEN, TOO_SHORT, UNKNOWN], "trash-bin")
    staged = bins.bin_frames(routed)
    out = by_msg(staged.out)
    assert set(out) == {1, 4}
    assert out[1]["addr_hex"] == "000001" and out[1]["fn"] == 3
    assert out[1]["content_hex"] == "0100EB02000A01C8"
    reasons = {r["source"]: r["reason"] for r in staged.rejects.collect()}
    assert reasons == {"2": "negative_length", "3": "short"}


def test_bin_status(spark):
    frames = bins.bin_frames(routed_rows(spark, [STATUS, STATUS_EMPTY], "trash-bin")).out
    out = by_msg(bins.bin_status(frames).out)
    assert out[1]["temperature"] == Decimal("-23.5")
    assert out[1]["distances"] == [10, 200] and out[1]["categories"] == [0, 1]
    assert out[2]["temperature"] == Decimal("10.0") and out[2]["distances"] == []


def test_bin_auth_and_deposits(spark):
    frames = bins.bin_frames(routed_rows(spark, [USER_QUERY, DEPOSIT, DEPOSIT_SHORT, CLEANING],
                                         "trash-bin")).out
    q = by_msg(bins.bin_user_queries(frames).out)
    assert (q[1]["auth_type"], q[1]["auth_content"]) == (1, "C001")
    dep = bins.bin_deposits(frames)
    d = by_msg(dep.out)
    assert set(d) == {2}
    recs = [(r["category"], r["weight"], r["before"], r["after"]) for r in d[2]["records"]]
    assert recs == [(0, Decimal("1.25"), Decimal("3.87"), Decimal("5.12")),
                    (1, Decimal("-0.01"), Decimal("8.15"), Decimal("8.14"))]
    assert [r["source"] for r in dep.rejects.collect()] == ["3"]
    c = by_msg(bins.bin_cleanings(frames).out)
    assert (c[4]["auth_type"], c[4]["auth_content"]) == (2, "W001")


def test_bin_faults_and_tilt(spark):
    frames = bins.bin_frames(routed_rows(spark, [FAULTS, TILT], "trash-bin")).out
    f = by_msg(bins.bin_faults(frames).out)
    assert f[1]["faults"] == [20, -1] and f[1]["categories"] == [0, 1]
    t = by_msg(bins.bin_tilt(frames).out)
    assert (t[2]["h_deg"], t[2]["v_deg"], t[2]["overflow"]) == (Decimal("12.5"), Decimal("-5.0"), 1)


def test_bag_decoders(spark):
    frames = bags.bag_frames(routed_rows(spark, [SWIPE, PASSWORD, LOGIN, DISPENSE, REFILL, READ_ID],
                                         "trash-bag")).out
    fr = by_msg(frames)
    assert (fr[6]["rw"], fr[6]["fn"], fr[6]["content_hex"]) == (0x40, 1, "")
    assert by_msg(bags.bag_card_swipes(frames).out)[1]["user_id"] == "7001"
    auth = by_msg(bags.bag_auth_attempts(frames).out)
    assert (auth[2]["kind"], auth[2]["password"]) == ("card", "000000")
    assert (auth[3]["kind"], auth[3]["worker_id"], auth[3]["password"]) == ("worker", "W00001", "000000")
    slots = bags.bag_dispenses(frames).out.orderBy("pid").collect()
    assert [(r["code"], r["x"], r["y"]) for r in slots] == [(1, 1, 1), (0, 1, 2), (2, 2, 1), (0, 2, 2), (0, 3, 1)]
    assert slots[0]["bag_push"].startswith('[{"pid":"1","code":1,"x":1,"y":1}')
    assert by_msg(bags.bag_refills(frames).out)[5]["lanes"] == [1, 3, 5]


def test_decode_events_params(spark):
    routed = routed_rows(spark, [STATUS, DEPOSIT, UNKNOWN, TILT], "trash-bin").unionByName(
        routed_rows(spark, [PASSWORD, READ_ID, REFILL], "trash-bag").selectExpr(
            "msg_id + 100 as msg_id", "item_no", "terminal", "device_id", "owner", "trash_type",
            "protocol_type", "resp_cmd", "gw_time", "payload_hex", "cmd"))
    ev = by_msg(decode_events(routed).out)
    assert ev[1]["params_json"] == '{"binsRange":[10,200],"temperature":-23.5}'
    assert ev[2]["params_json"] == ('{"authContent":"C001","authType":5,"binsWeight":['
                                    '{"after":5.12,"before":3.87,"category":0,"weight":1.25},'
                                    '{"after":8.14,"before":8.15,"category":1,"weight":-0.01}]}')
    assert ev[3]["n_params"] == 0 and ev[3]["params_json"] == "{}"
    assert ev[4]["params_json"] == '{"hDeg":12.5,"overflow":1,"vDeg":-5.0}'
    assert ev[101]["params_json"] == '{"password":"***"}'
    assert ev[102]["n_params"] == 0 and ev[102]["rw"] == 0x40
    assert ev[103]["params_json"] == '{"bagPut":"[1,3,5]"}'
