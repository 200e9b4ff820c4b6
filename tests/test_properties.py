"""Properties over many random inputs, checked in one Spark job each.

Random byte streams and payloads are made up for the test (fixed seed):
framing must equal a plain-Python walk whatever the bytes and however
they are chunked, and every decode stage must account for each input row
exactly once, as output or as reject.
"""

import datetime as dt
import random
from functools import reduce

from helpers import routed_rows
from test_gateway import _expected_gb32960, _expected_jt808

from wasteflow.operators import transport as tr
from wasteflow.operators.events import decode_events

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)


def _xor(b: bytes) -> int:
    return reduce(lambda a, x: a ^ x, b, 0)


def _jt808_frame(rng):
    body = bytes(rng.randrange(256) for _ in range(rng.randrange(0, 40)))
    inner = rng.choice([0x0200, 0x0900, 0x0002]).to_bytes(2, "big") + len(body).to_bytes(2, "big") + \
        bytes.fromhex("%012d" % rng.randrange(10 ** 11)) + rng.randrange(65536).to_bytes(2, "big") + body
    inner += bytes([_xor(inner) ^ (1 if rng.random() < 0.2 else 0)])
    return b"\x7e" + inner.replace(b"\x7d", b"\x7d\x01").replace(b"\x7e", b"\x7d\x02") + b"\x7e"


def _gb32960_frame(rng):
    body = bytes(rng.randrange(256) for _ in range(rng.randrange(0, 60)))
    head = b"##" + bytes([rng.randrange(1, 8), 0xFE]) + b"L%016d" % rng.randrange(10 ** 15) + b"\x01" + \
        len(body).to_bytes(2, "big") + body
    return head + bytes([_xor(head) ^ (1 if rng.random() < 0.05 else 0)])


def _random_streams(rng, n):
    rows, streams = [], {}
    for c in range(n):
        proto = "jt808" if c % 2 else "gb32960"
        parts = []
        for _ in range(rng.randrange(1, 8)):
            r = rng.random()
            if r < 0.15:
                parts.append(bytes(rng.randrange(256) for _ in range(rng.randrange(1, 30))))  # noise
            else:
                parts.append(_jt808_frame(rng) if proto == "jt808" else _gb32960_frame(rng))
        stream = b"".join(parts)
        if rng.random() < 0.3:
            stream = stream[: rng.randrange(len(stream) + 1)]  # cut-off tail
        conn = f"c{c}"
        streams[conn] = (proto, stream)
        pos, seq = 0, 0
        while pos < len(stream):
            k = rng.randrange(1, 50)
            rows.append((conn, proto, seq, T0 + dt.timedelta(seconds=seq), stream[pos:pos + k]))
            pos, seq = pos + k, seq + 1
    return rows, streams


def test_random_streams_frame_like_a_byte_walk(spark):
    rng = random.Random(7)
    rows, streams = _random_streams(rng, 300)
    df = spark.createDataFrame(rows, "conn_id string, protocol string, seq bigint, gw_time timestamp, data binary")
    jt = {(r.conn_id, r.frame_no): r.raw_hex for r in tr.jt808_frames(df).collect()}
    gb = tr.gb32960_frames(df).out.collect()
    gb_frames = {(r.conn_id, r.frame_no): r.frame_hex for r in gb if r.frame_no >= 0}
    gb_closed = {r.conn_id: r.offset for r in gb if r.frame_no < 0}
    exp_jt, exp_gb, exp_closed = {}, {}, {}
    for conn, (proto, stream) in streams.items():
        chunks = [{"data": stream[i:i + 1], "gw_time": T0} for i in range(len(stream))]
        if proto == "jt808":
            for no, raw_hex, _ in _expected_jt808(chunks):
                exp_jt[(conn, no)] = raw_hex
        else:
            frames, closed = _expected_gb32960(chunks)
            exp_gb.update({(conn, no): h for no, _, h, _ in frames})
            if closed is not None:
                exp_closed[conn] = closed
    assert jt == exp_jt
    assert gb_frames == exp_gb
    assert gb_closed == exp_closed
    msgs = tr.jt808_messages(tr.jt808_frames(df))
    assert msgs.out.count() == len(exp_jt)
    assert msgs.out.filter("valid").count() + msgs.rejects.count() == len(exp_jt)


def test_random_payloads_are_accounted_for(spark):
    rng = random.Random(11)
    payloads = []
    for _ in range(400):
        head = rng.choice(["F1FEFE", "F15BB5", "0000"])
        payloads.append(head + bytes(rng.randrange(256) for _ in range(rng.randrange(0, 30))).hex().upper())
    bins = routed_rows(spark, payloads[:200], "trash-bin")
    bags = routed_rows(spark, payloads[200:], "trash-bag")
    bags = bags.withColumn("msg_id", bags.msg_id + 1000)
    routed = bins.unionByName(bags)
    staged = decode_events(routed)
    n_out = staged.out.count()
    rejects = staged.rejects.collect()
    frame_rejects = [r for r in rejects if r.stage in ("bin_frames", "bag_frames")]
    decode_rejects = [r for r in rejects if r.stage == "decode_events"]
    assert n_out + len(frame_rejects) + len(decode_rejects) == 400
    assert len({(r.source, r.item) for r in rejects}) == len(rejects)


def test_rejects_are_found_without_building_parameters(spark):
    routed = routed_rows(spark, ["F1FEFE0000010304010064"], "trash-bin")
    plan = decode_events(routed).rejects._jdf.queryExecution().optimizedPlan().toString()
    assert "binsRange" not in plan and "bagPush" not in plan
