"""The gateway job and its stages, each as a function of (spark, root).

``root`` is a folder holding the input tables as ``<name>.parquet``.  The
gateway cuts raw connection chunks into validated uplink messages for
both transports and derives the acknowledgement each message is owed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wasteflow.operators import connections
from wasteflow.operators import transport as tr
from wasteflow.operators.rejects import Staged, union_ledgers
from wasteflow.plans.common import uplinks_from
from wasteflow.sources.tables import table


# Reference SQL (DuckDB, tables as views under their names) stating which
# acknowledgement each JT/T 808 message gets, used to test jt808_acks.
JT808_ACKS_SQL = """
SELECT msg_id, terminal,
       CASE WHEN cmd = 256 THEN 33024 ELSE 32769 END AS ack_cmd,
       CASE WHEN cmd = 256 THEN printf('%04X', serial) || '00' || '30303030'
            ELSE printf('%04X%04X00', serial, cmd) END AS ack_body_hex
FROM (SELECT DISTINCT * FROM uplinks)
WHERE protocol = 'jt808' AND cmd IN (256, 2, 3, 258, 512, 1796)
"""


# The GB/T 32960 answer frame in SQL: header, echoed body and the XOR of
# every byte from offset 2, folded over the bytes of the hex text.
GB32960_ACKS_SQL = """
WITH m AS (
    SELECT msg_id, terminal,
           printf('%02X', cmd) || '01' || hex(lpad(terminal, 17, '0')) || '01'
               || printf('%04X', octet_length(body)) || hex(body) AS tail
    FROM (SELECT DISTINCT * FROM uplinks)
    WHERE protocol = 'gb32960' AND resp_flag = 254 AND cmd NOT IN (2, 192)
)
SELECT msg_id, terminal,
       '2323' || tail || printf('%02X', list_reduce(
           list_transform(range(length(tail) // 2), lambda i: TRY_CAST('0x' || substr(tail, 2 * i + 1, 2) AS INTEGER)),
           lambda a, b: xor(a, b))) AS ack_hex
FROM m
"""


def _chunks(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "uplink_chunks")


def jt808_frames(spark: SparkSession, root: str) -> DataFrame:
    """Raw JT/T 808 frames between 7E delimiters, flagged when over 1,024 bytes."""
    return tr.jt808_frames(_chunks(spark, root))


def jt808_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every JT/T 808 frame validated, with its header or a reject reason."""
    return tr.jt808_messages(tr.jt808_frames(_chunks(spark, root))).out.drop("gw_time", "n_bytes")


def jt808_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid JT/T 808 messages cut from the raw connection chunks."""
    return tr.jt808_ingest(_chunks(spark, root)).out


def gb32960_frames(spark: SparkSession, root: str) -> DataFrame:
    """GB/T 32960 frames per connection, plus one row per connection a bad frame closed."""
    return tr.gb32960_frames(_chunks(spark, root)).out.select("conn_id", "frame_no", "offset", "frame_hex")


def gb32960_messages(spark: SparkSession, root: str) -> DataFrame:
    """Command, response flag, terminal and body of each valid GB/T 32960 frame."""
    frames = tr.gb32960_frames(_chunks(spark, root)).out
    return tr.gb32960_messages(frames).drop("gw_time")


def gb32960_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Valid GB/T 32960 messages walked from the raw connection streams."""
    return tr.gb32960_ingest(_chunks(spark, root)).out


def ingest_staged(spark: SparkSession, root: str) -> Staged:
    """Messages of both transports with the gateway's reject ledger."""
    chunks = _chunks(spark, root)
    jt = tr.jt808_ingest(chunks)
    gb = tr.gb32960_ingest(chunks)
    return Staged(tr.frames_with_protocol(jt.out, gb.out), union_ledgers([jt.rejects, gb.rejects]))


def jt808_acks(spark: SparkSession, root: str, auth_code: str = tr.DEFAULT_AUTH_CODE) -> DataFrame:
    """The JT/T 808 platform acknowledgement owed to each message."""
    return tr.jt808_acks(uplinks_from(spark, root), auth_code).drop("gw_time")


def gb32960_acks(spark: SparkSession, root: str, short_echo: bool = False) -> DataFrame:
    """The GB/T 32960 answer frame owed to each message that asks for one."""
    return tr.gb32960_acks(uplinks_from(spark, root), short_echo).select("msg_id", "terminal", "ack_hex")


def gateway_acks(spark: SparkSession, root: str, auth_code: str = tr.DEFAULT_AUTH_CODE) -> DataFrame:
    """Whole acknowledgement frames for both transports."""
    return tr.gateway_acks(uplinks_from(spark, root), auth_code)


def connection_stats(spark: SparkSession, root: str) -> DataFrame:
    """Connections, frames and rejected frames and bytes of each terminal and day."""
    return connections.connection_stats(_chunks(spark, root))
