"""Queries compared with reference SQL run by DuckDB over the same tables."""

import datetime as dt
import decimal
import os

import duckdb
import pytest

from wasteflow.plans import gateway, processor, reports, service, state

TABLES = ["uplinks", "report_batches", "reg_terminal", "reg_device", "reg_unit", "reg_interface_link", "reg_interface",
          "partner_catalog", "geo_areas"]

CASES = [
    ("device_registry", processor.device_registry, processor.DEVICE_REGISTRY_SQL),
    ("registered_messages", processor.registered_messages, processor.REGISTERED_MESSAGES_SQL),
    ("refresh_registry", processor.refresh_registry, processor.REFRESH_REGISTRY_SQL),
    ("read_uplinks", processor.read_uplinks, processor.READ_UPLINKS_SQL),
    ("supported_commands", processor.supported_commands, processor.SUPPORTED_COMMANDS_SQL),
    ("enrich_with_device", processor.enrich_with_device, processor.ENRICH_WITH_DEVICE_SQL),
    ("route_payloads", processor.route_payloads, processor.ROUTE_PAYLOADS_SQL),
    ("bin_frames", processor.bin_frames, processor.BIN_FRAMES_SQL),
    ("bin_status", processor.bin_status, processor.BIN_STATUS_SQL),
    ("bin_faults", processor.bin_faults, processor.BIN_FAULTS_SQL),
    ("bin_tilt", processor.bin_tilt, processor.BIN_TILT_SQL),
    ("bag_frames", processor.bag_frames, processor.BAG_FRAMES_SQL),
    ("bag_refills", processor.bag_refills, processor.BAG_REFILLS_SQL),
    ("bag_dispenses", processor.bag_dispenses, processor.BAG_DISPENSES_SQL),
    ("daily_fault_counts", reports.daily_fault_counts, reports.DAILY_FAULT_COUNTS_SQL),
    ("daily_deposit_weight", reports.daily_deposit_weight, reports.DAILY_DEPOSIT_WEIGHT_SQL),
    ("silent_devices", reports.silent_devices, reports.SILENT_DEVICES_SQL),
    ("jt808_acks", gateway.jt808_acks, gateway.JT808_ACKS_SQL),
    ("gb32960_acks", gateway.gb32960_acks, gateway.GB32960_ACKS_SQL),
    ("read_partners", service.read_partners, service.READ_PARTNERS_SQL),
    ("locate_positions", state.locate_positions, state.LOCATE_POSITIONS_SQL),
    ("device_daily_activity", reports.device_daily_activity, reports.DEVICE_DAILY_ACTIVITY_SQL),
    ("replayed_uplinks", reports.replayed_uplinks, reports.REPLAYED_UPLINKS_SQL),
    ("late_uplinks", reports.late_uplinks, reports.LATE_UPLINKS_SQL),
    ("serial_gaps", reports.serial_gaps, reports.SERIAL_GAPS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, sf, name, query, sql):
    root = os.path.join(data_dir, sf)
    cols, expected = _duck(root, sql)
    df = query(spark, root)
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    assert set(df.columns) == set(cols)
    assert got == expected
