import datetime as dt

from pyspark.sql import functions as F

T0 = dt.datetime(2026, 1, 5, 8, 0, 0)


def routed_rows(spark, payloads, trash_type, terminal="13000000001"):
    """Routed payload rows built from hex strings, one event per payload."""
    rows = [(i + 1, 0, terminal, 100 + i, "ifA", trash_type, "trash-jt808", 0x8900,
             T0 + dt.timedelta(seconds=i), p, 0x0900) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "msg_id long, item_no int, terminal string, device_id long, owner string, "
                                     "trash_type string, protocol_type string, resp_cmd int, gw_time timestamp, "
                                     "payload_hex string, cmd int")
    return df


def by_msg(df, key="msg_id"):
    return {r[key]: r for r in df.collect()}


def col_list(df, c):
    return [r[c] for r in df.orderBy(*[x for x in ("msg_id", "item_no") if x in df.columns]).collect()]


__all__ = ["routed_rows", "by_msg", "col_list", "F", "T0"]
