"""Replies only for partners' devices, passwords kept out of tables, bad answers, late messages, repeated runs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import routed_rows
from wasteflow import schemas
from wasteflow.operators import bags, dispensers, rejects
from wasteflow.plans import jobs, service
from wasteflow.sources import sinks


def test_replies_go_only_to_devices_with_a_partner(spark, small_root):
    routed = {(r.msg_id, r.item_no) for r in service.route_to_partner(spark, small_root).collect()}
    replies = {(r.msg_id, r.item_no) for r in service.bag_replies(spark, small_root).collect()}
    assert replies and replies <= routed


@pytest.mark.parametrize("text, shown", [
    ("F15BB5010203200131", True), ("F15BB501020320023132", False), ("F15BB501020320033132", False), ("F15BB50102", False),
    ("7E0900F15BB57D02020320023132", False), ("F1FEFE0102", True), (None, True)])
def test_ledgers_hide_what_may_be_a_password(spark, text, shown):
    row = spark.createDataFrame([(text,)], "x string").select(rejects.without_passwords(F.col("x")).alias("x")).first()
    assert row.x == (text if shown else None)


def test_short_password_frame_leaves_no_bytes_in_the_ledger(spark):
    # a made-up password in a frame that is cut off
    row = bags.bag_frames(routed_rows(spark, ["F15BB501020A2002313233"], "trash-bag")).rejects.first()
    assert row.reason == "short" and row.detail_hex is None


def test_oversized_numbers_void_only_their_own_record(spark):
    # made-up partner answers
    body = '{"errcode":0,"name":"Anna","phone":"1234567","balance":"%s"}'
    rows = [(i, "cardinfo", body % b) for i, b in enumerate(["12.9999999", "-0.5", "99999999999999999999", "7", "x"])]
    got = {r.msg_id: r.balance_i24 for r in dispensers.masked_customers(
        spark.createDataFrame(rows, schemas.INPUTS["partner_answers"])).collect()}
    assert got == {0: 12, 1: 0, 3: 7}


def test_a_sink_of_empty_batches_reads_back_empty(spark, scratch):
    rows = spark.createDataFrame([], schemas.OUTBOX)
    sinks.write_batch(rows, scratch + "/empty", 0)
    assert sinks.read_batches(spark, scratch + "/empty", rows.schema).collect() == []


def test_runs_keep_earlier_history_and_go_on_from_the_last_state(spark, small_root, scratch):
    first, both = scratch + "/first", scratch + "/out"
    cut = dt.datetime(2026, 1, 15)
    for name in os.listdir(small_root):
        part = spark.read.parquet(os.path.join(small_root, name))
        if name in ("uplinks.parquet", "report_batches.parquet"):
            part.filter(F.col("gw_time") < cut).write.parquet(f"{first}/{name}")
            part.filter(F.col("gw_time") >= cut).write.parquet(f"{scratch}/second/{name}")
        elif name.startswith(("reg_", "device_work", "geo_areas")):
            for folder in (first, scratch + "/second"):
                part.write.parquet(f"{folder}/{name}")
    now = dt.datetime(2026, 2, 1)
    jobs.run_processor(spark, scratch + "/second", both, now=now, run="newer")  # the older half comes later
    jobs.run_processor(spark, first, both, now=now)
    before = sorted(map(tuple, jobs.current_state(spark, both, "work_state").collect()), key=str)
    for run in ("newer", "under another name"):
        jobs.run_processor(spark, scratch + "/second", both, now=dt.datetime(2026, 3, 1), run=run)
    assert sorted(map(tuple, jobs.current_state(spark, both, "work_state").collect()), key=str) == before
    jobs.run_processor(spark, small_root, scratch + "/whole", now=now)
    keys = lambda out: sorted((r.msg_id, r.item_no) for r in spark.read.parquet(out + "/history").select("msg_id", "item_no").collect())
    assert keys(both) == keys(scratch + "/whole")
    for name, columns in (("work_state", ["device_id", "data_json"]), ("position_state", ["device_id", "longitude", "gps_time"])):
        a, b = (sorted(map(tuple, jobs.current_state(spark, out, name).select(*columns).collect()), key=str) for out in (both, scratch + "/whole"))
        assert a == b and a
    secrets = F.array_compact(F.array(F.col("params")["password"], F.col("params")["workerPw"]))
    seen = spark.read.parquet(both + "/events").select(F.explode(secrets).alias("x")).distinct().collect()
    assert [r.x for r in seen] == ['"***"']
