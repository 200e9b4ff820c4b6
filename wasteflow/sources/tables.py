"""Loading the input tables with their fixed schemas.

Every table lives as ``<root>/<name>.parquet``.  Reading with an explicit
schema keeps types stable (no inference) and lets the same call open a
stream: ``readStream`` needs the schema up front.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wasteflow import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table as a batch DataFrame."""
    schema = schemas.INPUTS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, path: str, name: str, max_files: int | None = None) -> DataFrame:
    """An input table as a file stream over the parquet files under ``path``."""
    reader = spark.readStream.schema(schemas.INPUTS[name])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def read_uplinks(spark: SparkSession, source: str, streaming: bool = False,
                 max_files: int | None = None) -> DataFrame:
    """The gateway's uplink log: one row per received message (replays included)."""
    if streaming:
        return stream_table(spark, source, "uplinks", max_files)
    return spark.read.schema(schemas.UPLINKS).parquet(source)


def read_registry_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five registry tables, keyed by their names."""
    names = ["reg_terminal", "reg_device", "reg_unit", "reg_interface_link", "reg_interface"]
    return {n: table(spark, root, n) for n in names}
