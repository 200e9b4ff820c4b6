"""Partner answers, sessions, replies and downlinks on small hand-made rows.

Every partner answer, card id, phone number and name here is made up for
the test.
"""

import datetime as dt
from functools import reduce

from helpers import T0, routed_rows
from wasteflow.operators import bags, dispensers as dsp, partners as pt
from wasteflow.plans import service

SWIPE = "F15BB500010A20010000000037303031"        # card "7001"
PASSWORD = "F15BB50001082002303030303030"          # password "000000"
LOGIN = "F15BB500010E2003573030303031303030303030"  # worker "W00001", password "000000"
DISPENSE = "F15BB50001112004010002000001010102020102020301"
REFILL = "F15BB50001072005010002FF01"


def _answers(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, action string, body string")


def _sum(b: bytes) -> int:
    return sum(b) % 256


def test_answer_outcomes(spark):
    a = _answers(spark, [(1, "status", '{"errcode": 0}'), (2, "status", '{"errcode": 3, "errmsg": "x"}'),
                         (3, "status", '{"errcode": "0"}'), (4, "status", "<html>502</html>"),
                         (5, "status", ""), (6, "status", '{"errcode":0,"name":"'),
                         (7, "status", '{"errcode": 0}'), (7, "status", '{"errcode": 0}')])
    got = {r.msg_id: r.status for r in pt.parse_answers(a).collect()}
    assert got == {1: "success", 2: "failure", 3: "unusable", 4: "unusable", 5: "unusable", 6: "unusable",
                   7: "success"}


def test_masked_customers(spark):
    a = _answers(spark, [
        (1, "cardinfo", '{"errcode": 0, "name": "安河城", "phone": "16445110208", "balance": "16548.32"}'),
        (2, "cardinfo", '{"errcode": 0, "name": "Judakaya", "phone": "123456", "balance": "-2.9"}'),
        (3, "cardinfo", '{"errcode": 0, "name": "", "phone": "1234567", "balance": "1"}'),
        (4, "cardinfo", '{"errcode": 0, "name": "Ab", "balance": "1"}'),
        (5, "cardinfo", '{"errcode": 7, "name": "Ab", "phone": "1234567", "balance": "1"}'),
        (6, "cardinfo", '{"errcode": 0, "name": "Ab", "phone": "1234567", "balance": "16777217.5"}'),
    ])
    got = {r.msg_id: r for r in dsp.masked_customers(a).collect()}
    assert set(got) == {1, 2, 6}
    assert got[1].phone7 == "1640208" and got[1].balance_i24 == 16548
    name6 = "河城".encode("gb2312").ljust(6, b"\0")
    assert got[1].record_hex == ("01" + b"1640208".hex() + (16548).to_bytes(3, "big").hex() + name6.hex()).upper()
    assert got[2].phone7 == "0123456" and got[2].balance_i24 == -2
    assert got[2].record_hex[16:22] == "FFFFFE"
    assert got[2].record_hex[22:] == b"udakay".hex().upper()
    assert got[6].balance_i24 == 1  # 16777217 wraps to 1 in 24 bits


def test_product_slots(spark):
    full = ('{"errcode": 0, "data": [{"pid": "2", "price": "40", "enable": 1, "x": 1, "y": 2},'
            '{"pid": "4", "price": 53.5, "enable": "1", "x": 1, "y": 4}, {"pid": "3", "price": 5, "enable": 1, "x": 1,'
            ' "y": 3}, {"pid": "5", "price": "22", "enable": 0, "x": 2, "y": 5},'
            ' {"pid": "1", "price": "10.5", "enable": 0, "x": 1, "y": 1}, {"pid": "1", "price": "-3.7", "enable": 1,'
            ' "x": 3, "y": 9}, {"pid": "9", "price": 1, "enable": 1, "x": 1, "y": 1}]}')
    missing = '{"errcode": 0, "data": [{"pid": "1", "price": 1, "enable": 1, "x": 1, "y": 1}]}'
    a = _answers(spark, [(1, "product", full), (2, "product", missing), (3, "product", '{"errcode": 1}')])
    got = {r.msg_id: r for r in dsp.product_slots(a).collect()}
    assert set(got) == {1}
    r = got[1]
    assert r.prices == [-3, 40, 5, 53, 22] and r.mask == 0b01111
    assert r.xs == [3, 1, 1, 1, 2] and r.ys == [9, 2, 3, 4, 5]
    expect = b"\x01" + b"".join((p & 0xFFFF).to_bytes(2, "big") for p in r.prices) + bytes([r.mask]) + \
        bytes(v for xy in zip(r.xs, r.ys) for v in xy)
    assert r.record_hex == expect.hex().upper()


def _bin_request_rows(spark, fn, action, payload):
    rows = [(1, 0, "13000000001", fn, action, T0, payload, "trash-jt808", 0x8900)]
    return spark.createDataFrame(rows, "msg_id long, item_no int, terminal string, fn int, action string, "
                                       "gw_time timestamp, payload_hex string, protocol_type string, resp_cmd int")


def test_bin_replies(spark):
    addr = bytes.fromhex("000001")

    def frame(fn, content: bytes) -> str:
        body = addr + bytes([fn, len(content)]) + content
        return (b"\xf1\xfe\xfe" + body + bytes([_sum(body)]) + b"\x16").hex().upper()

    payload = "F1FEFE000001040601044330303100"
    cases = [
        (0x04, "userinfo", '{"errcode": 0, "name": "张三", "account": "A1", "money": 300}',
         frame(0x04, b"\x01" + bytes([6]) + "张三".encode().ljust(28, b"\0") + (300).to_bytes(4, "big") + b"\x00"
               + bytes([2]) + b"A1")),
        (0x04, "userinfo", '{"errcode": 0, "name": "' + "x" * 29 + '", "account": "A1", "money": 1}', None),
        (0x04, "userinfo", '{"errcode": 5}', None),
        (0x05, "throwin", '{"errcode": 0, "money": 440}', frame(0x05, b"\x01" + (440).to_bytes(4, "big"))),
        (0x05, "throwin", '{"errcode": 0}', frame(0x05, b"\x01" + bytes(4))),
        (0x05, "throwin", '{"errcode": 1, "errmsg": "low"}', frame(0x05, b"\x00" + bytes(4))),
        (0x03, "status", '{"errcode": 9}', frame(0x03, b"\x01")),
        (0x03, "status", "<html>", None),
    ]
    for fn, action, body, expect in cases:
        req = _bin_request_rows(spark, fn, action, payload)
        out = pt.bin_replies(req, _answers(spark, [(1, action, body)]))
        got = [r.reply_hex for r in out.out.collect()]
        assert got == ([expect] if expect else []), (action, body)
        assert out.out.count() + out.rejects.count() == 1
    missing = pt.bin_replies(_bin_request_rows(spark, 3, "status", payload), _answers(spark, [(9, "status", "{}")]))
    assert [r.reason for r in missing.rejects.collect()] == ["missing_answer"]


def _dispenser_events(spark, payloads):
    routed = routed_rows(spark, payloads, "trash-bag")
    return dsp.bag_events(bags.bag_frames(routed).out)


def test_sessions_follow_successful_answers_in_time_order(spark):
    # msg 1 swipe ok, 2 password ok (token t1), 3 dispense, 4 swipe fails, 5 dispense (same session),
    # 6 swipe ok (new card session, token reset), 7 dispense, 8 login ok, 9 refill
    payloads = [SWIPE, PASSWORD, DISPENSE, SWIPE, DISPENSE, SWIPE, DISPENSE, LOGIN, REFILL]
    answers = _answers(spark, [
        (1, "cardinfo", '{"errcode": 0, "name": "Ab", "phone": "1234567", "balance": "5"}'),
        (2, "authcard", '{"errcode": 0, "token": "t1"}'),
        (2, "product", '{"errcode": 1}'),
        (3, "submit", '{"errcode": 0}'),
        (4, "cardinfo", '{"errcode": 40001}'),
        (5, "submit", '{"errcode": 0}'),
        (6, "cardinfo", '{"errcode": 0, "name": "Cd", "phone": "7654321", "balance": "7"}'),
        (7, "submit", '{"errcode": 0}'),
        (8, "login", '{"errcode": 0, "token": "w1"}'),
        (9, "replen", '{"errcode": 0}'),
    ])
    ev = dsp.with_sessions(_dispenser_events(spark, payloads), dsp.answer_book(answers))
    got = {r.msg_id: (r.card_id, r.card_token, r.worker_token) for r in ev.collect()}
    assert got == {1: (None, None, None), 2: ("7001", None, None), 3: ("7001", "t1", None),
                   4: ("7001", "t1", None), 5: ("7001", "t1", None), 6: ("7001", "t1", None),
                   7: ("7001", None, None), 8: ("7001", None, None), 9: ("7001", None, "w1")}
    reqs = {(r.msg_id, r.req_no): (r.action, r.params_json) for r in dsp.bag_partner_requests(ev).collect()}
    assert reqs[(2, 0)] == ("authcard", '{"devno":"13000000001","idcard":"7001","pwd":"000000"}')
    assert reqs[(2, 1)] == ("product", '{"devno":"13000000001","idcard":"7001","token":"t1"}')
    assert reqs[(7, 0)][1].startswith('{"data":"[{') and reqs[(7, 0)][1].endswith('"token":null}')
    assert reqs[(9, 0)] == ("replen", '{"devno":"13000000001","token":"w1","x":"[1,3,5]"}')
    replies = {r.msg_id: r.reply_hex for r in dsp.bag_replies(ev).out.collect()}
    assert replies[4] == "F15BB50001032B0100"   # failed swipe
    assert replies[2] == "F15BB50001032B0202"   # product list failed
    assert replies[9] == "F15BB50001032B0501"
    assert replies[1].startswith("F15BB50001132B01") and len(replies[1]) == 2 * (8 + 17)


def test_partner_document_flattens_with_list_positions(spark, scratch):
    import json
    import os

    # a made-up partner document
    doc = {"bin": [{"key": "ifA", "name": "Bins A", "url": "https://a.example.invalid", "device_suffix": "-X"},
                   {"key": "ifB", "name": "Bins B", "url": "https://b.example.invalid"}],
           "bag": [{"key": "ifA", "name": "Bags A", "url": "https://c.example.invalid"}]}
    path = os.path.join(scratch, "partners.json")
    with open(path, "w") as f:
        json.dump(doc, f)
    rows = {(r.kind, r.position): (r.key, r.device_suffix) for r in pt.read_partner_document(spark, path).collect()}
    assert rows == {("bin", 0): ("ifA", "-X"), ("bin", 1): ("ifB", ""), ("bag", 0): ("ifA", "")}
    first = {(r.kind, r.key): r.position for r in pt.first_entries(pt.read_partner_document(spark, path)).collect()}
    assert first == {("bin", "ifA"): 0, ("bin", "ifB"): 1, ("bag", "ifA"): 0}


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")


def test_each_answer_is_parsed_once(spark):
    a = _answers(spark, [(1, "product", '{"errcode": 0, "data": []}')])
    assert _plan(pt.parse_answers(a)).count("parsejson") == 1
    assert _plan(dsp.product_slots(a)).count("fromjson") == 1


def test_outbox_follows_sessions_once(spark, small_root, monkeypatch):
    calls = []
    with_sessions = dsp.with_sessions
    monkeypatch.setattr(dsp, "with_sessions", lambda *a, **k: calls.append(1) or with_sessions(*a, **k))
    service.outbox_rows(spark, small_root)
    assert len(calls) == 1
