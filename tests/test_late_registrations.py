"""Terminals registered late end up as if they had been registered from the start."""

import os

from wasteflow.operators.events import decode_events
from wasteflow.operators.payloads import payload_rows, report_payloads, route_payloads, supported_commands
from wasteflow.plans import jobs
from wasteflow.plans.common import registry_from, reports_from, uplinks_from


def test_only_events_of_new_terminals_are_added(spark, small_root, scratch):
    out = os.path.join(scratch, "late")
    jobs.run_processor(spark, small_root, out)
    stored, later = registry_from(spark, small_root), registry_from(spark, small_root, include_deleted=True)
    before = {(r.source, r.item): (r.stage, r.reason) for r in jobs.open_rejects(spark, out).collect()}
    history = jobs.history(spark, out).count()

    got = sorted((r.msg_id, r.item_no, r.device_id, r.params_json)
                 for r in jobs.process_late_registrations(spark, small_root, out, later).collect())
    payloads = payload_rows(supported_commands(uplinks_from(spark, small_root)).out, report_payloads(reports_from(spark, small_root)).out)
    routed = route_payloads(payloads.join(stored, "terminal", "left_anti"), later)
    events = decode_events(routed.out)
    assert got and got == sorted((r.msg_id, r.item_no, r.device_id, r.params_json) for r in events.out.filter("n_params > 0").collect())
    assert jobs.history(spark, out).count() == history + len(got)

    after = {(r.source, r.item): (r.stage, r.reason) for r in jobs.open_rejects(spark, out).collect()}
    taken = {(str(r.msg_id), r.item_no) for r in events.out.collect()}
    again = {(r.source, r.item): (r.stage, r.reason) for r in routed.rejects.unionByName(events.rejects).collect()}
    assert after == {k: v for k, v in before.items() if k not in taken} | again

    assert jobs.process_late_registrations(spark, small_root, out, later).isEmpty()
    assert jobs.history(spark, out).count() == history + len(got)
