"""Gateway framing checked against a plain-Python walk of the same bytes."""

import datetime as dt
import os
from functools import reduce

import pyarrow.parquet as pq
import pytest

from wasteflow.operators import transport as tr


def _streams(root, protocol):
    t = pq.read_table(os.path.join(root, "uplink_chunks.parquet")).to_pylist()
    for r in t:
        r["gw_time"] = r["gw_time"].replace(tzinfo=None)  # sessions run in UTC
    by_conn = {}
    for r in sorted((r for r in t if r["protocol"] == protocol), key=lambda r: (r["conn_id"], r["seq"])):
        by_conn.setdefault(r["conn_id"], []).append(r)
    return by_conn


def _expected_jt808(chunks):
    """Runs between 7E bytes, as (frame_no, raw_hex, gw_time of closing chunk)."""
    out, cur, started = [], bytearray(), False
    for ch in chunks:
        for b in ch["data"]:
            if b == 0x7E:
                if started and cur:
                    out.append((len(out), cur.hex().upper(), ch["gw_time"]))
                cur, started = bytearray(), True
            elif started:
                cur.append(b)
    return out


def _unescape(raw: bytes) -> bytes:
    return raw.replace(b"\x7d\x02", b"\x7e").replace(b"\x7d\x01", b"\x7d")


def _jt808_valid(raw_hex):
    raw = bytes.fromhex(raw_hex)
    if len(raw) > 1024:
        return None, "oversize"
    b = _unescape(raw)
    if len(b) < 12:
        return None, "short"
    ln = ((b[2] << 8) | b[3]) & 0x3FF
    if len(b) < 13 + ln:
        return None, "short"
    if reduce(lambda a, x: a ^ x, b[:12 + ln], 0) != b[12 + ln]:
        return None, "checksum"
    return b, None


def _expected_gb32960(chunks):
    buf, start, out, closed = bytearray(), 0, [], None
    for ch in chunks:
        if closed is not None:
            break
        buf.extend(ch["data"])
        while len(buf) >= 24:
            ln = (buf[22] << 8) | buf[23]
            if len(buf) < 25 + ln:
                break
            frame = bytes(buf[:25 + ln])
            if frame[:2] != b"##" or reduce(lambda a, x: a ^ x, frame[:-1], 0) != frame[-1]:
                closed = start
                break
            out.append((len(out), start, frame.hex().upper(), ch["gw_time"]))
            del buf[:25 + ln]
            start += 25 + ln
    return out, closed


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_jt808_frames_and_messages_match_a_byte_walk(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    chunks = spark.read.parquet(os.path.join(root, "uplink_chunks.parquet"))
    frames = {(r.conn_id, r.frame_no): r for r in tr.jt808_frames(chunks).collect()}
    msgs = tr.jt808_messages(tr.jt808_frames(chunks))
    got_msgs = {(r.conn_id, r.frame_no): r for r in msgs.out.collect()}
    expected = {}
    for conn, chs in _streams(root, "jt808").items():
        for no, raw_hex, t in _expected_jt808(chs):
            expected[(conn, no)] = (raw_hex, t)
    assert set(frames) == set(expected)
    for k, (raw_hex, t) in expected.items():
        assert frames[k].raw_hex == raw_hex
        assert frames[k].gw_time == t
        assert frames[k].oversize == (len(raw_hex) // 2 > 1024)
        b, reason = _jt808_valid(raw_hex)
        m = got_msgs[k]
        assert m.reason == reason
        assert m.valid == (reason is None)
        if b is not None:
            ln = ((b[2] << 8) | b[3]) & 0x3FF
            assert m.cmd == (b[0] << 8) | b[1]
            assert m.terminal == b[4:10].hex().lstrip("0")
            assert m.serial == (b[10] << 8) | b[11]
            assert m.body_hex == b[12:12 + ln].hex().upper()
    n_rejects = msgs.rejects.count()
    assert n_rejects == sum(1 for m in got_msgs.values() if not m.valid)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_gb32960_walk_matches_a_byte_walk(spark, data_dir, sf):
    root = os.path.join(data_dir, sf)
    chunks = spark.read.parquet(os.path.join(root, "uplink_chunks.parquet"))
    got = tr.gb32960_frames(chunks).out.collect()
    frames = {(r.conn_id, r.frame_no): r for r in got if r.frame_no >= 0}
    closed = {r.conn_id: r.offset for r in got if r.frame_no < 0}
    exp_frames, exp_closed = {}, {}
    for conn, chs in _streams(root, "gb32960").items():
        fr, c = _expected_gb32960(chs)
        for no, off, h, t in fr:
            exp_frames[(conn, no)] = (off, h, t)
        if c is not None:
            exp_closed[conn] = c
    assert closed == exp_closed
    assert set(frames) == set(exp_frames)
    for k, (off, h, t) in exp_frames.items():
        assert (frames[k].offset, frames[k].frame_hex, frames[k].gw_time) == (off, h, t)


def test_rechunking_never_changes_frames(spark):
    # Made-up byte streams for the test: two JT/T 808 frames with an escape,
    # noise before the first delimiter, and one GB/T 32960 frame then junk.
    body = bytes([0x00, 0x02, 0x00, 0x00, 0x01, 0x30, 0x00, 0x00, 0x00, 0x01, 0x00, 0x07])
    jt = body + bytes([reduce(lambda a, x: a ^ x, body, 0)])
    jt_stream = b"\x01\x02\x7e" + jt.replace(b"\x7d", b"\x7d\x01").replace(b"\x7e", b"\x7d\x02") + b"\x7e\x7e" + \
        b"\x07\xe0\x7e" + b"\xaa"
    vin = b"0000LTEST00000001"
    gb_body = b"\x01\x02\x03"
    gb = b"##\x07\xfe" + vin + b"\x01" + len(gb_body).to_bytes(2, "big") + gb_body
    gb = gb + bytes([reduce(lambda a, x: a ^ x, gb, 0)])
    gb_stream = gb + b"\x24\x24" + b"\x00" * 30
    t0 = dt.datetime(2026, 1, 5, 8, 0, 0)

    def run(cut):
        rows = []
        for proto, stream in (("jt808", jt_stream), ("gb32960", gb_stream)):
            pieces = [stream[i:i + cut] for i in range(0, len(stream), cut)]
            rows += [(f"c-{proto}", proto, i, t0, p) for i, p in enumerate(pieces)]
        df = spark.createDataFrame(rows, "conn_id string, protocol string, seq bigint, gw_time timestamp, data binary")
        jt_out = sorted((r.frame_no, r.cmd, r.terminal, r.body_hex) for r in tr.jt808_ingest(df).out.collect())
        gb_out = sorted((r.frame_no, r.offset, r.frame_hex) for r in tr.gb32960_frames(df).out.collect())
        return jt_out, gb_out

    whole = run(10_000)
    assert whole[0] == [(0, 0x0002, "13000000001", "")]
    assert whole[1][0][:2] == (-1, len(gb)) and whole[1][1][:2] == (0, 0)
    for cut in (1, 2, 3, 7, 13):
        assert run(cut) == whole


def test_time_blocks_split_a_hot_key_and_keep_order(spark):
    from pyspark.sql import functions as F

    from wasteflow.functions.scan import running_count, with_time_blocks

    # one made-up hot terminal with 5,000 rows and two quiet ones
    rows = [("hot", dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i), i) for i in range(5000)]
    rows += [("a", dt.datetime(2026, 1, 1, 5), 1), ("b", dt.datetime(2026, 1, 2), 2)]
    df = spark.createDataFrame(rows, "terminal string, gw_time timestamp, msg_id bigint")
    b = with_time_blocks(df, ["terminal"], "gw_time", "_blk", target_rows=100)
    per_block = b.groupBy("terminal", "_blk").count()
    assert per_block.filter("terminal = 'hot'").agg(F.max("count")).first()[0] <= 200
    n = running_count(b, ["terminal"], ["gw_time", "msg_id"], "_blk", "rank")
    got = {r.msg_id: r.rank for r in n.filter("terminal = 'hot'").collect()}
    assert got == {i: i for i in range(5000)}
