"""Building a frame reads each input once, however long the frame is."""

import re

from pyspark.sql import functions as F

from wasteflow.functions import binary as B


def _uses(frame, column):
    return len(re.findall(rf"\b{column}#", frame._jdf.queryExecution().analyzed().toString().split("\n")[0]))


def test_checksums_do_not_build_the_frame_again(spark):
    rows = spark.range(1).select(F.lit("13800000001").alias("terminal"), F.lit("0102ff7e").alias("body"), F.lit(7).alias("serial"))
    for frame in (B.jt808_frame(F.lit(1), "terminal", "serial", "body"), B.gb32960_frame(F.lit(1), F.lit(1), "terminal", "body")):
        assert _uses(rows.select(frame.alias("frame")), "terminal") == 1


def test_checksums_of_known_bytes(spark):
    r = spark.createDataFrame([("",), ("0F",), ("0102030405060708",), ("FFFF01",)], "h string").select(
        B.xor_hex("h").alias("xor"), B.sum_hex("h").alias("sum")).collect()
    assert [tuple(x) for x in r] == [(0, 0), (15, 15), (8, 36), (1, 255)]
