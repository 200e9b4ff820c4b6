"""Shared steps of the jobs: loading inputs and building the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.functions.scan import key_rates
from wasteflow.operators.registry import device_registry
from wasteflow.sources.tables import read_registry_tables, table


def registry_from(spark: SparkSession, root: str, include_deleted: bool = False) -> DataFrame:
    """The device registry built from the five registry tables under ``root``."""
    t = read_registry_tables(spark, root)
    return device_registry(t["reg_terminal"], t["reg_device"], t["reg_unit"],
                           t["reg_interface_link"], t["reg_interface"], include_deleted=include_deleted)


def uplinks_from(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "uplinks")


def reports_from(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "report_batches")


def message_rates(uplinks: DataFrame, reports: DataFrame) -> DataFrame:
    """Messages and report items per terminal, with their first and last time."""
    items = reports.select("terminal", "gw_time", F.explode("items")).select("terminal", "gw_time")
    return key_rates(uplinks.select("terminal", "gw_time").unionByName(items), ["terminal"], "gw_time")


def latest_gw_time(df: DataFrame):
    """The greatest gateway time of a table (a one-value action), used as the
    default 'now' so that repeated runs over the same tables agree."""
    return df.agg(F.max("gw_time")).first()[0]
