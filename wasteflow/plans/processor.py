"""The processor job and its stages, each as a function of (spark, root).

``root`` is a folder holding the input tables as ``<name>.parquet``.
The processor gates uplinks and report batches on the registry, lifts
device payloads, routes and decodes them, and emits events with
parameters for dispatch, history and state.  Each stage function
returns the stage's documented columns; the ``*_staged`` helpers return
the stage output together with its reject-ledger rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import bags as bag_ops
from wasteflow.operators import bins as bin_ops
from wasteflow.operators import payloads as pl
from wasteflow.operators import registry as reg_ops
from wasteflow.operators import stations
from wasteflow.operators.events import decode_events as decode_events_op
from wasteflow.operators.rejects import Staged, union_ledgers
from wasteflow.plans.common import registry_from, reports_from, uplinks_from

# Reference SQL (DuckDB, tables as views under their names) stating what
# some processor stages return, used to test them.

DEVICE_REGISTRY_SQL = """
WITH live_links AS (
    SELECT DISTINCT l.unit_id, l.interface_id
    FROM reg_interface_link l
    WHERE l.interface_id IN (SELECT interface_id FROM reg_interface WHERE is_deleted = 0)
), cand AS (
    SELECT t.terminal_no AS terminal, d.id AS device_id, coalesce(d.hardware_type, 0) AS hardware_type,
           t.protocol_type AS protocol, u.id AS unit_id, u.unit_name, k.interface_id AS owner
    FROM reg_terminal t
    JOIN reg_device d ON d.terminal_no = t.terminal_no AND d.is_deleted = 0
    LEFT JOIN reg_unit u ON u.id = d.unit_id
    LEFT JOIN live_links k ON k.unit_id = u.id
    WHERE t.is_deleted = 0
)
SELECT terminal, device_id, hardware_type, protocol, unit_id, unit_name, owner
FROM (SELECT *, row_number() OVER (PARTITION BY terminal
                                   ORDER BY device_id DESC, owner IS NOT NULL DESC, owner DESC) AS rn
      FROM cand)
WHERE rn = 1
"""

# The registry as if nothing were deleted, compared with the stored one.
ALL_DEVICES_REGISTRY_SQL = (DEVICE_REGISTRY_SQL.replace("WHERE is_deleted = 0", "WHERE TRUE")
                            .replace(" AND d.is_deleted = 0", "").replace("WHERE t.is_deleted = 0", "WHERE TRUE"))

REFRESH_REGISTRY_SQL = """
SELECT coalesce(n.terminal, o.terminal) AS terminal,
       CASE WHEN o.terminal IS NULL THEN 'added'
            WHEN n.terminal IS NULL THEN 'evicted'
            WHEN o.device_id IS NOT DISTINCT FROM n.device_id AND o.hardware_type IS NOT DISTINCT FROM n.hardware_type
                 AND o.protocol IS NOT DISTINCT FROM n.protocol AND o.unit_id IS NOT DISTINCT FROM n.unit_id
                 AND o.unit_name IS NOT DISTINCT FROM n.unit_name AND o.owner IS NOT DISTINCT FROM n.owner
            THEN 'kept' ELSE 'changed' END AS status,
       CASE WHEN n.terminal IS NULL THEN o.device_id ELSE n.device_id END AS device_id,
       CASE WHEN n.terminal IS NULL THEN o.hardware_type ELSE n.hardware_type END AS hardware_type,
       CASE WHEN n.terminal IS NULL THEN o.protocol ELSE n.protocol END AS protocol,
       CASE WHEN n.terminal IS NULL THEN o.owner ELSE n.owner END AS owner
FROM (""" + ALL_DEVICES_REGISTRY_SQL + """) o FULL OUTER JOIN (""" + DEVICE_REGISTRY_SQL + """) n
  ON o.terminal = n.terminal
"""

REGISTERED_MESSAGES_SQL = """
SELECT m.msg_id, m.terminal,
       (m.terminal <> '' AND m.terminal IN (SELECT terminal FROM (""" + DEVICE_REGISTRY_SQL + """))) AS registered
FROM (SELECT DISTINCT msg_id, terminal FROM uplinks) m
"""

READ_UPLINKS_SQL = """
SELECT DISTINCT msg_id, protocol, terminal, cmd, serial, resp_flag, gw_time, upper(hex(body)) AS body_hex
FROM uplinks
"""

SUPPORTED_COMMANDS_SQL = """
WITH m AS (
    SELECT DISTINCT msg_id, protocol, terminal, cmd, gw_time, hex(body) AS h
    FROM uplinks
    WHERE (protocol = 'jt808' AND cmd = 2304) OR (protocol = 'gb32960' AND cmd IN (2, 3))
)
SELECT msg_id, protocol, terminal, cmd, gw_time,
       CASE WHEN protocol = 'gb32960' AND cmd = 2 THEN
           CASE WHEN length(h) / 2 >= 9 AND substr(h, 13, 2) = 'AA'
                     AND length(h) / 2 >= 9 + ('0x' || substr(h, 15, 4))::INTEGER
                THEN substr(h, 19, 2 * ('0x' || substr(h, 15, 4))::INTEGER) END
       ELSE h END AS payload_hex
FROM m
"""

ENRICH_WITH_DEVICE_SQL = """
SELECT m.msg_id, m.terminal, m.cmd, m.gw_time, r.device_id, r.hardware_type, r.protocol, r.owner
FROM (SELECT DISTINCT msg_id, terminal, cmd, gw_time FROM uplinks) m
JOIN (""" + DEVICE_REGISTRY_SQL + """) r ON r.terminal = m.terminal
"""

# Bin frames built in SQL from the raw tables (payload lifting, the registry
# gate, the frame layout) as a WITH clause, and decoders on top of them,
# byte by byte.
BIN_FRAMES_CTE = """
WITH up AS (
    SELECT DISTINCT msg_id, protocol, terminal, cmd, gw_time, hex(body) AS h FROM uplinks
    WHERE (protocol = 'jt808' AND cmd = 2304) OR (protocol = 'gb32960' AND cmd IN (2, 3))
), up_payloads AS (
    SELECT msg_id, 0 AS item_no, terminal, gw_time, cmd,
           CASE WHEN protocol = 'gb32960' AND cmd = 2 THEN
               CASE WHEN length(h) / 2 >= 9 AND substr(h, 13, 2) = 'AA'
                         AND length(h) / 2 >= 9 + TRY_CAST('0x' || substr(h, 15, 4) AS INTEGER)
                    THEN substr(h, 19, 2 * TRY_CAST('0x' || substr(h, 15, 4) AS INTEGER)) END
           ELSE h END AS p
    FROM up
), batches AS (SELECT DISTINCT ON (msg_id) * FROM report_batches),
items AS (
    SELECT msg_id, terminal, gw_time, cmd, i - 1 AS item_no, items[i] AS m
    FROM batches, range(1, len(items) + 1) t(i)
), report_payloads AS (
    SELECT msg_id, item_no, terminal, gw_time, cmd, upper(regexp_replace(map_extract(m, 'AA')[1], '\\s+', '', 'g')) AS p
    FROM items WHERE len(map_extract(m, 'AA')) > 0
), payloads AS (
    SELECT * FROM up_payloads
    UNION ALL
    SELECT * FROM report_payloads WHERE regexp_full_match(p, '([0-9A-F]{2})*')
), bins AS (
    SELECT pl.*, r.device_id FROM payloads pl JOIN (REGISTRY) r ON r.terminal = pl.terminal
    WHERE r.hardware_type = 2 AND pl.terminal <> '' AND pl.p IS NOT NULL AND pl.p <> ''
), frames AS (
    SELECT msg_id, item_no, device_id, gw_time, TRY_CAST('0x' || substr(p, 13, 2) AS INTEGER) AS fn,
           TRY_CAST('0x' || substr(p, 15, 2) AS INTEGER) AS ln, length(p) / 2 AS n, p
    FROM bins WHERE length(p) / 2 >= 10
)
""".replace("REGISTRY", DEVICE_REGISTRY_SQL)

# Dispenser frames in SQL: the same payloads for hardware type 3, split by
# the dispenser layout.
BAG_FRAMES_CTE = BIN_FRAMES_CTE[:BIN_FRAMES_CTE.index("), frames AS (")].replace(
    "r.hardware_type = 2", "r.hardware_type = 3") + """), sized AS (
    SELECT msg_id, item_no, device_id, terminal, gw_time, p, length(p) / 2 AS n,
           TRY_CAST('0x' || substr(p, 11, 2) AS INTEGER) AS ln
    FROM bins
), frames AS (
    SELECT msg_id, item_no, device_id, terminal, gw_time, substr(p, 7, 4) AS frame_id_hex,
           TRY_CAST('0x' || substr(p, 13, 2) AS INTEGER) AS rw, TRY_CAST('0x' || substr(p, 15, 2) AS INTEGER) AS fn,
           substr(p, 17, 2 * (ln - 2)) AS content_hex
    FROM sized WHERE n >= 8 AND n >= ln + 6 AND ln >= 2
)"""

BAG_FRAMES_SQL = BAG_FRAMES_CTE + """
SELECT msg_id, item_no, device_id, terminal, gw_time, frame_id_hex, rw, fn, content_hex FROM frames
"""

BAG_DISPENSES_SQL = BAG_FRAMES_CTE + """, orders AS (
    SELECT msg_id, item_no, terminal, gw_time,
           list_transform(range(5), lambda i: {
               'pid': CAST(i + 1 AS VARCHAR),
               'code': xor(TRY_CAST('0x' || substr(content_hex, 2 * i + 1, 2) AS INTEGER), 128) - 128,
               'x': xor(TRY_CAST('0x' || substr(content_hex, 2 * (5 + 2 * i) + 1, 2) AS INTEGER), 128) - 128,
               'y': xor(TRY_CAST('0x' || substr(content_hex, 2 * (6 + 2 * i) + 1, 2) AS INTEGER), 128) - 128
           }) AS slots
    FROM frames WHERE rw = 32 AND fn = 4 AND length(content_hex) // 2 >= 15
)
SELECT msg_id, item_no, terminal, gw_time, s.pid, s.code, s.x, s.y, CAST(to_json(slots) AS VARCHAR) AS bag_push
FROM (SELECT *, unnest(slots) AS s FROM orders)
"""

BAG_REFILLS_SQL = BAG_FRAMES_CTE + """
SELECT msg_id, item_no, terminal, gw_time,
       list_filter(list_transform(range(length(content_hex) // 2),
                                  lambda i: CASE WHEN TRY_CAST('0x' || substr(content_hex, 2 * i + 1, 2) AS INTEGER)
                                                      BETWEEN 1 AND 127 THEN CAST(i + 1 AS INTEGER) END),
                   lambda x: x IS NOT NULL) AS lanes
FROM frames WHERE rw = 32 AND fn = 5
"""

ROUTE_PAYLOADS_SQL = BIN_FRAMES_CTE[:BIN_FRAMES_CTE.index("), bins AS (")] + """)
SELECT pl.msg_id, CAST(pl.item_no AS INTEGER) AS item_no, pl.terminal, r.device_id, r.owner,
       CASE WHEN r.hardware_type = 2 THEN 'trash-bin' ELSE 'trash-bag' END AS trash_type,
       CASE r.protocol WHEN 'trash_jt808' THEN 'trash-jt808' WHEN 'trash_gb32960' THEN 'trash-gb32960'
            ELSE '' END AS protocol_type,
       CASE r.protocol WHEN 'trash_jt808' THEN 35072 WHEN 'trash_gb32960' THEN pl.cmd ELSE 0 END AS resp_cmd,
       pl.gw_time, pl.p AS payload_hex
FROM payloads pl JOIN (""" + DEVICE_REGISTRY_SQL + """) r ON r.terminal = pl.terminal
WHERE r.hardware_type IN (2, 3) AND pl.terminal <> '' AND pl.p IS NOT NULL AND pl.p <> ''
"""

BIN_FRAMES_SQL = BIN_FRAMES_CTE + """
SELECT msg_id, CAST(item_no AS INTEGER) AS item_no, device_id, substr(p, 7, 6) AS addr_hex, fn,
       substr(p, 17, 2 * ln) AS content_hex
FROM frames WHERE ln < 128 AND n >= ln + 10
"""

BIN_STATUS_SQL = BIN_FRAMES_CTE + """, status AS (
    SELECT msg_id, item_no, device_id, gw_time, substr(p, 17, 2 * ln) AS c FROM frames
    WHERE fn = 3 AND ln < 128 AND n >= ln + 10
), fields AS (
    SELECT *, length(c) / 2 AS cn,
           CASE WHEN cn >= 1 THEN TRY_CAST('0x' || substr(c, 1, 2) AS INTEGER) END AS sign_u,
           CASE WHEN cn >= 3 THEN TRY_CAST('0x' || substr(c, 3, 4) AS INTEGER) END AS t_u,
           CASE WHEN cn >= 4 THEN TRY_CAST('0x' || substr(c, 7, 2) AS INTEGER) END AS n_u
    FROM status
), typed AS (
    SELECT *, CASE WHEN sign_u >= 128 THEN sign_u - 256 ELSE sign_u END AS sign,
           CASE WHEN t_u >= 32768 THEN t_u - 65536 ELSE t_u END AS t,
           CASE WHEN n_u >= 128 THEN n_u - 256 ELSE n_u END AS k
    FROM fields
)
SELECT msg_id, item_no, device_id, gw_time,
       CAST(CAST(CASE WHEN sign = 1 THEN -t ELSE t END AS DECIMAL(10, 0)) / 10 AS DECIMAL(6, 1)) AS temperature,
       list_transform(range(greatest(k, 0)), lambda i: CASE WHEN TRY_CAST('0x' || substr(c, 9 + 4 * i, 2) AS INTEGER) >= 128
                      THEN TRY_CAST('0x' || substr(c, 9 + 4 * i, 2) AS INTEGER) - 256
                      ELSE TRY_CAST('0x' || substr(c, 9 + 4 * i, 2) AS INTEGER) END) AS categories,
       list_transform(range(greatest(k, 0)), lambda i: TRY_CAST('0x' || substr(c, 11 + 4 * i, 2) AS INTEGER)) AS distances
FROM typed
WHERE cn >= 4 AND cn >= 4 + 2 * greatest(k, 0)
"""

BIN_TILT_SQL = BIN_FRAMES_CTE + """, tilt AS (
    SELECT msg_id, item_no, device_id, gw_time, substr(p, 17, 2 * ln) AS c FROM frames
    WHERE fn = 60 AND ln < 128 AND n >= ln + 10
)
SELECT msg_id, item_no, device_id, gw_time,
       CAST(CAST(TRY_CAST('0x' || substr(c, 1, 4) AS INTEGER) - 10000 AS DECIMAL(10, 0)) / 10 AS DECIMAL(6, 1)) AS h_deg,
       CAST(CAST(TRY_CAST('0x' || substr(c, 5, 4) AS INTEGER) - 10000 AS DECIMAL(10, 0)) / 10 AS DECIMAL(6, 1)) AS v_deg,
       CASE WHEN TRY_CAST('0x' || substr(c, 9, 2) AS INTEGER) >= 128
            THEN TRY_CAST('0x' || substr(c, 9, 2) AS INTEGER) - 256
            ELSE TRY_CAST('0x' || substr(c, 9, 2) AS INTEGER) END AS overflow
FROM tilt WHERE length(c) // 2 >= 5
"""

BIN_FAULTS_SQL = BIN_FRAMES_CTE + """, faults AS (
    SELECT msg_id, item_no, device_id, gw_time, substr(p, 17, 2 * ln) AS c FROM frames
    WHERE fn = 6 AND ln < 128 AND n >= ln + 10
), typed AS (
    SELECT *, length(c) / 2 AS cn,
           CASE WHEN TRY_CAST('0x' || substr(c, 1, 2) AS INTEGER) >= 128
                THEN TRY_CAST('0x' || substr(c, 1, 2) AS INTEGER) - 256
                ELSE TRY_CAST('0x' || substr(c, 1, 2) AS INTEGER) END AS k
    FROM faults
)
SELECT msg_id, item_no, device_id, gw_time,
       list_transform(range(greatest(k, 0)), lambda i: CASE WHEN TRY_CAST('0x' || substr(c, 3 + 4 * i, 2) AS INTEGER) >= 128
                      THEN TRY_CAST('0x' || substr(c, 3 + 4 * i, 2) AS INTEGER) - 256
                      ELSE TRY_CAST('0x' || substr(c, 3 + 4 * i, 2) AS INTEGER) END) AS categories,
       list_transform(range(greatest(k, 0)), lambda i: CASE WHEN TRY_CAST('0x' || substr(c, 5 + 4 * i, 2) AS INTEGER) >= 128
                      THEN TRY_CAST('0x' || substr(c, 5 + 4 * i, 2) AS INTEGER) - 256
                      ELSE TRY_CAST('0x' || substr(c, 5 + 4 * i, 2) AS INTEGER) END) AS faults
FROM typed
WHERE cn >= 1 AND cn >= 1 + 2 * greatest(k, 0)
"""

PROCESS_COLUMNS = ["msg_id", "item_no", "terminal", "device_id", "trash_type", "protocol_type", "resp_cmd",
                   "owner", "fn", "rw", "gw_time", "params_json"]


# --- registry --------------------------------------------------------------

def device_registry(spark: SparkSession, root: str) -> DataFrame:
    """One row per live terminal with device, hardware type, protocol, unit and owner."""
    return registry_from(spark, root)


def registered_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct uplink message flagged as from a registered terminal or not."""
    return reg_ops.registered_messages(uplinks_from(spark, root), registry_from(spark, root)).out


def enrich_with_device(spark: SparkSession, root: str) -> DataFrame:
    """Distinct uplink messages of registered terminals with their device columns."""
    msgs = reg_ops.distinct_messages(uplinks_from(spark, root)).select("msg_id", "terminal", "cmd", "gw_time")
    return reg_ops.enrich_with_device(msgs, registry_from(spark, root)).select(
        "msg_id", "terminal", "cmd", "gw_time", "device_id", "hardware_type", "protocol", "owner")


def refresh_registry(spark: SparkSession, root: str) -> DataFrame:
    """Compare the registry ignoring deletions (old) with the stored one (new)."""
    old = registry_from(spark, root, include_deleted=True)
    new = registry_from(spark, root)
    return reg_ops.refresh_registry(old, new)


# --- messages and payloads ---------------------------------------------------

def read_uplinks(spark: SparkSession, root: str) -> DataFrame:
    """The uplink log, each message once, body as upper-case hex."""
    u = reg_ops.distinct_messages(uplinks_from(spark, root))
    return u.select("msg_id", "protocol", "terminal", "cmd", "serial", "resp_flag", "gw_time",
                    F.upper(F.hex("body")).alias("body_hex"))


def supported_commands(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages whose command carries a device payload, with the payload."""
    return pl.supported_commands(uplinks_from(spark, root)).out


def report_positions(spark: SparkSession, root: str) -> DataFrame:
    """One position row per report item keyed 'position' in any case."""
    return pl.report_positions(reports_from(spark, root)).out


def report_payloads(spark: SparkSession, root: str) -> DataFrame:
    """One payload row per report item value under the exact key 'AA'."""
    return pl.report_payloads(reports_from(spark, root)).out


def routed_staged(spark: SparkSession, root: str) -> Staged:
    """Routed payloads plus the ledger of every stage up to routing."""
    sup = pl.supported_commands(uplinks_from(spark, root))
    rep = pl.report_payloads(reports_from(spark, root))
    rows = pl.payload_rows(sup.out, rep.out)
    routed = pl.route_payloads(rows, registry_from(spark, root))
    return Staged(routed.out, union_ledgers([sup.rejects, rep.rejects, routed.rejects]))


def route_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payloads with device, owner, kind, transport and reply command."""
    return routed_staged(spark, root).out.drop("cmd")


# --- frames and decoders --------------------------------------------------------

def _routed(spark, root):
    return routed_staged(spark, root).out


def bin_frames(spark: SparkSession, root: str) -> DataFrame:
    """Bin payloads split into address, function and content."""
    return bin_ops.bin_frames(_routed(spark, root)).out.select(
        "msg_id", "item_no", "device_id", "addr_hex", "fn", "content_hex")


def bag_frames(spark: SparkSession, root: str) -> DataFrame:
    """Dispenser payloads split into frame id, read/write flag, function and content."""
    return bag_ops.bag_frames(_routed(spark, root)).out.select(
        "msg_id", "item_no", "device_id", "terminal", "gw_time", "frame_id_hex", "rw", "fn", "content_hex")


def _bin_frames(spark, root):
    return bin_ops.bin_frames(_routed(spark, root)).out


def _bag_frames(spark, root):
    return bag_ops.bag_frames(_routed(spark, root)).out


def bin_status(spark: SparkSession, root: str) -> DataFrame:
    """Bin status reports: temperature and per-compartment fill distance."""
    return bin_ops.bin_status(_bin_frames(spark, root)).out.select(
        "msg_id", "item_no", "device_id", "gw_time", "temperature", "categories", "distances")


def bin_user_queries(spark: SparkSession, root: str) -> DataFrame:
    """Bin user lookups: credential type and text."""
    return bin_ops.bin_user_queries(_bin_frames(spark, root)).out.select(
        "msg_id", "item_no", "device_id", "gw_time", "auth_type", "auth_content")


def bin_deposits(spark: SparkSession, root: str) -> DataFrame:
    """Bin deposits: credential and per-compartment weights."""
    return bin_ops.bin_deposits(_bin_frames(spark, root)).out.select(
        "msg_id", "item_no", "device_id", "gw_time", "auth_type", "auth_content", "records")


def bin_deposit_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bin deposits in long form, one row per compartment record."""
    return bin_ops.bin_deposit_lines(bin_ops.bin_deposits(_bin_frames(spark, root)).out)


def bin_faults(spark: SparkSession, root: str) -> DataFrame:
    """Bin fault reports: category and fault code per compartment."""
    return bin_ops.bin_faults(_bin_frames(spark, root)).out.select(
        "msg_id", "item_no", "device_id", "gw_time", "categories", "faults")


def bin_cleanings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaner check-ins at bins."""
    return bin_ops.bin_cleanings(_bin_frames(spark, root)).out.select(
        "msg_id", "item_no", "device_id", "gw_time", "auth_type", "auth_content")


def bin_tilt(spark: SparkSession, root: str) -> DataFrame:
    """Bin tilt reports: two angles and an overflow flag."""
    return bin_ops.bin_tilt(_bin_frames(spark, root)).out.select(
        "msg_id", "item_no", "device_id", "gw_time", "h_deg", "v_deg", "overflow")


def bag_card_swipes(spark: SparkSession, root: str) -> DataFrame:
    """Dispenser card swipes with the card id."""
    return bag_ops.bag_card_swipes(_bag_frames(spark, root)).out.select(
        "msg_id", "item_no", "device_id", "terminal", "gw_time", "user_id")


def bag_auth_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Card passwords and worker logins at dispensers."""
    return bag_ops.bag_auth_attempts(_bag_frames(spark, root)).out.select(
        "msg_id", "item_no", "terminal", "gw_time", "kind", "worker_id", "password")


def bag_dispenses(spark: SparkSession, root: str) -> DataFrame:
    """Dispense orders, one row per product slot."""
    return bag_ops.bag_dispenses(_bag_frames(spark, root)).out.select(
        "msg_id", "item_no", "terminal", "gw_time", "pid", "code", "x", "y", "bag_push")


def bag_refills(spark: SparkSession, root: str) -> DataFrame:
    """Lane refills with the refilled lane positions."""
    return bag_ops.bag_refills(_bag_frames(spark, root)).out.select(
        "msg_id", "item_no", "terminal", "gw_time", "lanes")


# --- events ----------------------------------------------------------------------

def events_staged(spark: SparkSession, root: str) -> Staged:
    """Decoded events of every routed payload, with the whole processor ledger."""
    routed = routed_staged(spark, root)
    ev = decode_events_op(routed.out)
    return Staged(ev.out, union_ledgers([routed.rejects, ev.rejects]))


def decode_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted event with its parameter count and JSON."""
    return events_staged(spark, root).out.select(
        "msg_id", "item_no", "device_id", "trash_type", "fn", "rw", "n_params", "params_json")


def process_uplinks(spark: SparkSession, root: str) -> DataFrame:
    """The processor's events with parameters, ready for dispatch, history and state."""
    ev = events_staged(spark, root).out
    return ev.filter(F.col("n_params") > 0).select(*PROCESS_COLUMNS)


def station_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event of the combined stations, decoded as bin or dispenser."""
    payloads = pl.payload_rows(pl.supported_commands(uplinks_from(spark, root)).out, pl.report_payloads(reports_from(spark, root)).out)
    return stations.station_events(payloads, registry_from(spark, root)).out
