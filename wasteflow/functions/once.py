"""Computing expensive columns once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, substituting each column's expression into the filter.  For the
decoders that expression is large and refers to the payload many times,
so a test such as ``reason IS NULL`` would copy the whole decoder into
the scan's filter (and into every branch of a union below it).

``with_computed`` evaluates a set of columns inside a one-element
``inline`` instead.  A filter on a generator's output cannot move below
the generator, so the columns are evaluated exactly once per row, and
filters on them stay where they are written.  Filters on the passed-through
columns still reach the scan.

``let`` does the same for a value inside an expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(df: DataFrame, keep: list[str], computed: dict[str, Column]) -> DataFrame:
    """``keep`` columns of ``df`` plus ``computed`` columns evaluated once per row."""
    row = F.struct(*[c.alias(n) for n, c in computed.items()])
    return df.select(*keep, F.inline(F.array(row)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it, also inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
