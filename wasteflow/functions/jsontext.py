"""JSON text built and read with Catalyst expressions.

Parameters of decoded events travel as ``map<string,string>`` whose values
are JSON text (``-23.5``, ``[10,200]``, ``"C001"``), so a merge can replace
a key's value whole and still keep its JSON type: a list stays a list and
a quoted list stays a string.  Objects are written with sorted keys and
no spaces, so equal content always gives equal text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wasteflow.functions.once import let

# Characters that JSON strings hold only escaped.
_ESCAPED = r'[\x00-\x1F"\\]'


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def json_value(col) -> Column:
    """JSON text of any column value (string, number, array, struct, null)."""
    return let(F.to_json(F.array(_c(col))), lambda arr: arr.substr(F.lit(2), F.length(arr) - 2))


def _json_key(key: Column) -> Column:
    """JSON text of an object's key.  Few keys need a JSON writer, which costs more than the rest of the object."""
    return F.when(key.rlike(_ESCAPED), json_value(key)).otherwise(F.concat(F.lit('"'), key, F.lit('"')))


def json_number(col) -> Column:
    """JSON text of a number (``null`` when null).  A plain cast writes the
    same digits as a JSON writer (``10.0``, ``-23.5``, ``7``) at a fraction
    of the cost."""
    return F.coalesce(_c(col).cast("string"), F.lit("null"))


def json_object(params) -> Column:
    """JSON object text from a map of key -> JSON text, keys sorted, no spaces.

    A null map gives null; an empty map gives ``{}``.
    """
    m = _c(params)
    entries = F.array_sort(F.map_entries(m))
    body = F.array_join(
        F.transform(entries, lambda e: F.concat(_json_key(e["key"]), F.lit(":"), e["value"])),
        ",",
    )
    return F.when(m.isNull(), F.lit(None)).otherwise(F.concat(F.lit("{"), body, F.lit("}")))


def parse_object(text) -> Column:
    """Parse JSON text into a map of key -> JSON text of the value.

    Null, empty, malformed or non-object text gives an empty map, so a
    stored state that cannot be read counts as ``{}``.
    """
    v = F.try_parse_json(_c(text))
    m = F.try_variant_get(v, "$", "map<string,variant>")
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    as_text = F.transform_values(m, lambda k, x: F.to_json(x))
    empty = F.create_map().cast("map<string,string>")
    return F.when(v.isNotNull() & is_obj & m.isNotNull(), as_text).otherwise(empty)


def is_json_object(text) -> Column:
    """True when text parses as a JSON object."""
    v = F.try_parse_json(_c(text))
    return F.coalesce(v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def object_field(text, path: str, type_: str) -> Column:
    """Field of a JSON object read as ``type_``; null when missing or of another type."""
    return F.try_variant_get(F.try_parse_json(_c(text)), path, type_)
