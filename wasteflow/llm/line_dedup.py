"""Removing groups of lines that an earlier document already has.

A group of lines that occurs twice is made of pairs of neighbouring lines that
each occur twice.  So every pair of neighbours gets a key, the first place of each
key is found, and the lines at all later places go.  Keys are SHA-256 hashes,
so equal keys mean equal lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wasteflow.llm.tables import numbered

_NO_ID = (1 << 63) - 1
_ALL = 1 << 30


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with its columns, where ``text`` lacks every repeated group of two or more lines but the first.

    The first occurrence is the one in the smallest doc_id, then the one nearest to the start; what overlaps it is no repeat.
    Groups of white space stay.  Of every line that goes, an earlier copy stays.  Documents without an id come last.  Different texts
    with the same id (or none) are documents of their own, in the order of their hashes; of rows with equal id and text, any one is
    the first.  A null text stays null; a document may become empty.
    """
    frame, names = numbered(docs)
    text = names["text"]
    own = frame.withColumns({"id": F.coalesce(F.col(names["doc_id"]).cast("long"), F.lit(_NO_ID)), "mark": _hash(text)})

    pairs = (own.select("id", "mark", F.posexplode(_neighbours(F.split(text, "\n", -1))).alias("at", "pair"))
             .filter(F.trim(F.col("pair"), F.lit(" \t\r\n")) != "")
             .select("id", "mark", "at", _hash("pair").alias("key")))
    repeated = (pairs.groupBy("key").agg(F.min(F.struct("id", "mark", "at")).alias("first"), F.count("*").alias("times"))
                .filter("times > 1").select("key", "first"))
    later = F.expr("id != first.id or mark != first.mark or at > first.at + 1")
    places = (pairs.join(repeated, "key").groupBy("id", "mark")
              .agg(F.collect_set("at").alias("places"), F.collect_set(F.when(later, F.col("at"))).alias("later")))

    # In a second row of equal id and text, every pair is a repeat.
    nth = F.count("*").over(Window.partitionBy("id", "mark").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    gone = F.when(F.col("nth") > 1, F.col("places")).otherwise(F.col("later"))
    result = own.join(places, ["id", "mark"], "left").withColumn("nth", nth).withColumn("gone", gone).withColumn(
        text, F.when(F.size("gone") > 0, _without(F.split(text, "\n", -1), F.col("gone"))).otherwise(F.col(text)))
    return result.select(*[F.col(n).alias(c) for c, n in names.items()])


def _hash(text: str) -> Column:
    return F.unhex(F.sha2(F.col(text), 256))


def _neighbours(lines: Column) -> Column:
    """Every line but the last, with the next one."""
    return F.filter(F.zip_with(lines, F.slice(lines, 2, _ALL), lambda a, b: F.concat(a, F.lit("\n"), b)), lambda pair: pair.isNotNull())


def _without(lines: Column, pairs: Column) -> Column:
    """The text of ``lines`` without the pairs that start at the places ``pairs``."""
    def of(lines):
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.concat(pairs, F.transform(pairs, lambda at: at + 1)))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # A one-element array binds the lines to a name, so the text is split once.
    return F.get(F.transform(F.array(lines), of), F.lit(0))
