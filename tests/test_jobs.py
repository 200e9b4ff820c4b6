"""The three jobs end to end give the same outbox as the stage functions."""

import os

from pyspark.sql import functions as F

from wasteflow.operators import payloads as pl
from wasteflow.plans import jobs, service
from wasteflow.plans.common import reports_from, uplinks_from


def test_jobs_write_the_outbox_the_stages_describe(spark, small_root, scratch):
    out = os.path.join(scratch, "jobs")
    jobs.run_gateway(spark, small_root, out)
    jobs.run_processor(spark, small_root, out)
    jobs.run_service(spark, small_root, out)
    cols = ["msg_id", "item_no", "kind", "req_no", "action", "payload"]
    got = sorted(tuple(r) for r in jobs.outbox(spark, out).select(*cols).collect())
    expected = sorted(tuple(r) for r in service.outbox_rows(spark, small_root)
                      .withColumn("req_no", F.col("req_no").cast("int")).select(*cols).collect())
    assert got == expected
    assert spark.read.parquet(os.path.join(out, "messages")).count() > 0
    assert spark.read.parquet(os.path.join(out, "history")).select("date").distinct().count() > 1


def test_outbox_batches_are_replay_safe(spark, scratch):
    from wasteflow.sources import sinks

    # made-up outbox rows for the test
    rows = spark.createDataFrame([(i, 0, "request", 0, "status", f"p{i}") for i in range(20)],
                                 "msg_id long, item_no int, kind string, req_no int, action string, payload string")
    path = os.path.join(scratch, "outbox")
    first = sorted(map(tuple, service.write_outbox_to(rows, path).collect()))
    again = service.write_outbox_to(rows, path)
    sinks.write_outbox(rows.filter("msg_id < 5"), os.path.join(scratch, "outbox2"), 7)
    sinks.write_outbox(rows.filter("msg_id < 5"), os.path.join(scratch, "outbox2"), 7)
    assert first == sorted(map(tuple, again.collect()))
    assert again.count() == 20
    assert sinks.read_batches(spark, os.path.join(scratch, "outbox2"), rows.schema).count() == 5


def test_processor_run_searches_messages_once(spark, small_root, scratch):
    jobs.run_processor(spark, small_root, scratch, run="one")
    found = pl.payload_rows(pl.supported_commands(uplinks_from(spark, small_root)).out, pl.report_payloads(reports_from(spark, small_root)).out)
    kept = spark.read.parquet(os.path.join(scratch, "payloads", "run=one"))
    assert kept.count() > 0 and sorted(map(tuple, kept.select(*found.columns).collect()), key=str) == sorted(map(tuple, found.collect()), key=str)
