"""Connection statistics, recovery from captured bytes and an added device type."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from helpers import T0
from wasteflow.operators import stations
from wasteflow.operators.connections import connection_stats
from wasteflow.operators.payloads import PAYLOAD_COLUMNS
from wasteflow.plans import capture, jobs
from wasteflow.sources.tables import table


def _frames(protocol, chunks):
    """(terminal or None, valid, rejected bytes, time) of every frame of a connection, read byte by byte."""
    data = b"".join(bytes(c.data) for c in chunks)
    times = [c.gw_time for c in chunks for _ in bytes(c.data)]
    if protocol == "jt808":
        ends = [m.start() for m in re.finditer(b"\x7e", data)]
        for a, b in zip(ends, ends[1:]):
            if b - a > 1:
                f = re.sub(b"\x7d([\x01\x02])", lambda m: b"\x7d" if m[1] == b"\x01" else b"\x7e", data[a + 1:b])
                n = int.from_bytes(f[2:4]) & 0x3FF
                good = b - a - 1 <= 1024 and len(f) >= max(12, n + 13)
                x = 0
                for v in f[:n + 12]:
                    x ^= v
                good = good and x == f[n + 12]
                yield (f[4:10].hex().lstrip("0") if good else None), good, 0 if good else b - a - 1, times[b]
        return
    at = 0
    while at + 2 <= len(data):
        n = 25 + int.from_bytes(data[at + 22:at + 24])
        x = 0
        for v in data[at:at + n - 1]:
            x ^= v
        if data[at:at + 2] != b"##":
            yield None, False, len(data) - at, times[at]
            return
        if at + 25 > len(data) or at + n > len(data):
            return
        if x != data[at + n - 1]:
            yield None, False, len(data) - at, times[at]
            return
        yield data[at + 4:at + 21].decode().lstrip("0"), True, 0, times[at + n - 1]
        at += n


def test_connection_stats_equal_a_walk_over_the_bytes(spark, small_root):
    chunks = table(spark, small_root, "uplink_chunks")
    by_connection = defaultdict(list)
    for c in sorted(chunks.collect(), key=lambda c: c.seq):
        by_connection[c.protocol, c.conn_id].append(c)
    want = defaultdict(lambda: [0, 0, 0, 0])
    for (protocol, _), own in by_connection.items():
        frames = list(_frames(protocol, own))
        terminal = next((t for t, valid, *_ in frames if valid), None)
        for day in {c.gw_time.date() for c in own}:
            want[terminal, day][0] += 1
        for _, valid, n, time in frames:
            row = want[terminal, time.date()]
            row[1] += valid
            row[2] += not valid
            row[3] += n
    got = {(r.terminal, r.day): [r.n_connections, r.n_frames, r.n_rejected, r.rejected_bytes] for r in connection_stats(chunks).collect()}
    assert got == dict(want)


def test_recovery_finds_the_events_of_each_frame_once(spark, small_root, scratch):
    for _ in range(2):
        capture.run_recovery(spark, small_root, scratch)
    rows = spark.read.parquet(f"{scratch}/recovered")
    assert rows.count() == rows.select("conn_id", "frame_no").distinct().count() == jobs.history(spark, scratch).count() > 0
    assert rows.filter(F.col("params_json").rlike('"(password|workerPw)":"[^*]')).count() == 0


def test_stations_send_both_kinds_of_payload(spark):
    # made-up payloads: bin status, card swipe, neither, cut-off bin frame; then a bin status of an ordinary bin
    status, swipe = "F1FEFE000001030801000A0201640232" + "0016", "F15BB500010420013132"
    rows = [(i, 0, t, 0x0900, T0, p) for i, (t, p) in enumerate([("9", status), ("9", swipe), ("9", "AABBCC00"), ("9", "F1FEFE00"), ("2", status)])]
    registry = spark.createDataFrame([("9", 90, 9, "trash_jt808", "a"), ("2", 20, 2, "trash_jt808", "a")],
                                     "terminal string, device_id long, hardware_type int, protocol string, owner string")
    payloads = spark.createDataFrame(rows, "msg_id long, item_no int, terminal string, cmd int, gw_time timestamp, payload_hex string").select(*PAYLOAD_COLUMNS)
    staged = stations.station_events(payloads, registry)
    assert {r.msg_id: (r.device_id, r.kind, r.fn, r.rw, r.params_json) for r in staged.out.collect()} == {
        0: (90, "bin", 3, None, '{"binsRange":[100,50],"temperature":-1.0}'), 1: (90, "bag", 1, 32, '{"userId":"12"}')}
    assert {(r.stage, r.source, r.reason) for r in staged.rejects.collect()} >= {("decode_stations", "2", "unknown_start")}
    assert staged.rejects.filter("source = '3'").count() == 1
