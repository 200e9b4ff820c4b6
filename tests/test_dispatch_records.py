"""Dispatch records and the JSON text in them."""

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import routed_rows
from wasteflow.functions.jsontext import json_object
from wasteflow.operators.events import decode_events
from wasteflow.operators.partners import dispatch_records


def test_dispatch_records_need_no_masked_parameters(spark):
    routed = routed_rows(spark, ["F15BB5000106200231323334"], "trash-bag")  # a made-up card password, 1234
    records = dispatch_records(decode_events(routed).out, dt.datetime(2026, 1, 5))
    assert "params_json" not in records._jdf.queryExecution().optimizedPlan().toString()
    assert json.loads(records.first().data_json)["password"] == "1234"


def test_object_keys_are_escaped(spark):
    keys = ["plain", 'quo"te', "back\\slash", "new\nline", "\u0001", "größe", ""]
    text = spark.range(1).select(json_object(F.create_map(*[F.lit(x) for k in keys for x in (k, "1")]))).first()[0]
    assert json.loads(text) == dict.fromkeys(keys, 1)
