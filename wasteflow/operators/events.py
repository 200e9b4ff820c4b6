"""One event table from every routed payload, whatever the device kind.

``decode_events`` frames bin and dispenser payloads, then evaluates all
decoders of a kind in a single ``CASE`` pass over its frames, giving each
event a parameter map (name -> JSON text).  Events without parameters
(unknown functions, read frames) are kept with an empty map; decoders
that run out of content reject the event.

New device kinds plug in through ``extra``: a mapping of trash type to a
function from the routed payloads of that type to its events, with the columns of
``EVENT_COLUMNS``, or to those and its rejects.  ``operators/stations.py`` is an example.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wasteflow.functions.jsontext import json_object
from wasteflow.functions.once import with_computed
from wasteflow.operators.bags import BAG_DECODERS, MASK, SECRET_PARAMS, bag_frames
from wasteflow.operators.bins import BIN_DECODERS, bin_frames
from wasteflow.operators.decoding import Decoder, content_col, matches, with_content_bytes
from wasteflow.operators.rejects import Staged, ledger_rows, union_ledgers

EVENT_COLUMNS = ["msg_id", "item_no", "terminal", "device_id", "owner", "trash_type", "protocol_type",
                 "resp_cmd", "cmd", "gw_time", "payload_hex", "fn", "rw", "params"]


def _empty_params() -> Column:
    return F.create_map().cast("map<string,string>")


_EXPR_CACHE: dict = {}


def _decoder_exprs(decoders: list[Decoder]):
    """The parameter and reason ``CASE`` expressions of a decoder list.

    They are built once per Spark context and reused: building them takes
    thousands of calls into the JVM, while the expressions themselves do
    not depend on any particular DataFrame.
    """
    from pyspark import SparkContext

    key = (id(SparkContext._active_spark_context), tuple(d.name for d in decoders))
    if key not in _EXPR_CACHE:
        _EXPR_CACHE[key] = _build_decoder_exprs(decoders)
    return _EXPR_CACHE[key]


def _build_decoder_exprs(decoders: list[Decoder]):
    c = content_col()
    params = None
    reason = None
    for d in decoders:
        p = d.params(d.fields(c))
        bad = F.when(~F.coalesce(d.valid(c), F.lit(False)), F.lit("short_content"))
        params = F.when(matches(d), p) if params is None else params.when(matches(d), p)
        reason = F.when(matches(d), bad) if reason is None else reason.when(matches(d), bad)
    params = params.otherwise(_empty_params())
    reason = reason.otherwise(F.lit(None).cast("string"))
    return params, reason


def _decode_all(frames: DataFrame, decoders: list[Decoder], rw: Column | None, stage: str,
                secret_fns: list[Decoder]) -> Staged:
    frames = with_content_bytes(frames)
    params, reason = _decoder_exprs(decoders)
    if rw is not None:
        frames = frames.withColumn("rw", rw)
    keep = [x for x in EVENT_COLUMNS if x in frames.columns and x != "params"]
    tagged = with_computed(frames, [*keep, "content_hex"], {"params": params, "reason": reason})
    secret = None
    for d in secret_fns:
        secret = matches(d) if secret is None else (secret | matches(d))
    detail = F.col("content_hex") if secret is None else F.when(~secret, F.col("content_hex"))
    # Rejects need no parameters, which are most of the work.
    checked = with_computed(frames, ["msg_id", "item_no", "fn", "rw", "content_hex"], {"reason": reason})
    rejects = ledger_rows(checked, stage, F.col("msg_id"), F.col("item_no"), detail)
    out = tagged.filter(F.col("reason").isNull()).drop("reason", "content_hex")
    return Staged(out, rejects)


def redact(params) -> Column:
    """Parameters with secret values replaced by the mask."""
    m = F.col(params) if isinstance(params, str) else params
    masked = F.lit('"' + MASK + '"')
    return F.transform_values(m, lambda k, v: F.when(k.isin(list(SECRET_PARAMS)), masked).otherwise(v))


def decode_bins(routed: DataFrame) -> Staged:
    """Events of the bins among routed payloads: ``EVENT_COLUMNS``."""
    frames = bin_frames(routed)
    events = _decode_all(frames.out, BIN_DECODERS, F.lit(None).cast("int"), "decode_events", [])
    return Staged(events.out, union_ledgers([frames.rejects, events.rejects]))


def decode_bags(routed: DataFrame) -> Staged:
    """Events of the dispensers among routed payloads: ``EVENT_COLUMNS``."""
    frames = bag_frames(routed)
    events = _decode_all(frames.out, BAG_DECODERS, None, "decode_events", [d for d in BAG_DECODERS if d.redacted])
    return Staged(events.out, union_ledgers([frames.rejects, events.rejects]))


def decode_events(routed: DataFrame,
                  extra: dict[str, Callable[[DataFrame], DataFrame | Staged]] | None = None) -> Staged:
    """Decode routed payloads into one event table with a parameter map.

    Output columns: ``EVENT_COLUMNS`` plus ``n_params`` and ``params_json``
    (sorted keys, passwords masked).  The ledger holds frame rejects
    (stages ``bin_frames``, ``bag_frames``) and decoder rejects
    (``decode_events``, reason ``short_content``).
    """
    stages = [decode_bins(routed), decode_bags(routed)]
    for trash_type, decode in (extra or {}).items():
        found = decode(routed.filter(F.col("trash_type") == trash_type))
        stages.append(found if isinstance(found, Staged) else Staged(found, None))
    events = reduce(DataFrame.unionByName, (stage.out.select(*EVENT_COLUMNS) for stage in stages))
    events = events.withColumns({"n_params": F.size("params"), "params_json": json_object(redact("params"))})
    return Staged(events, union_ledgers([stage.rejects for stage in stages if stage.rejects is not None]))
