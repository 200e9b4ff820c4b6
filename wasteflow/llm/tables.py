"""Small steps that several operators of this package share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wasteflow.sources.sinks import fresh_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared folder and read back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns c0, c1, ..., so that added columns never clash, and its names for them."""
    names = {c: f"c{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names
