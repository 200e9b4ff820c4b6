"""Reports for collection and refill rounds, each as a function of (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.operators import bags as bag_ops
from wasteflow.operators import bins as bin_ops
from wasteflow.operators import dispensers as dsp
from wasteflow.operators import payloads as pl
from wasteflow.operators import rounds
from wasteflow.operators.rejects import Staged
from wasteflow.operators.state import last_coordinates
from wasteflow.plans.common import registry_from, reports_from
from wasteflow.plans.processor import routed_staged
from wasteflow.plans.service import bag_events, terminal_rates
from wasteflow.plans.state import latest_bin_status
from wasteflow.sources import sinks
from wasteflow.sources.tables import table


def bin_fill_alerts(spark: SparkSession, root: str, threshold: int = 30) -> DataFrame:
    """Bins that need emptying by their latest status report."""
    return rounds.bin_fill_alerts(latest_bin_status(spark, root), threshold)


def nearest_free_bin(spark: SparkSession, root: str, threshold: int = 30) -> DataFrame:
    """For each nearly full bin, the nearest bin that still has room."""
    status = latest_bin_status(spark, root).filter(F.size("distances") > 0)
    places = last_coordinates(pl.report_positions(reports_from(spark, root)).out, registry_from(spark, root))
    bins = status.select("device_id", (F.array_min("distances") < threshold).alias("is_full")).join(places, "device_id", "left")
    return rounds.nearest_free_bin(sinks.written_once(bins, "bin-places"))


def _stock(spark: SparkSession, root: str) -> Staged:
    frames = bag_ops.bag_frames(routed_staged(spark, root).out).out
    return rounds.dispenser_stock(bag_ops.bag_refills(frames).out, bag_ops.bag_dispenses(frames).out,
                                  table(spark, root, "bag_outlets"), terminal_rates(spark, root))


def dispenser_stock(spark: SparkSession, root: str) -> DataFrame:
    """Bags left in each dispenser lane after every refill and dispense order."""
    return _stock(spark, root).out


def unknown_outlets(spark: SparkSession, root: str) -> DataFrame:
    """Refilled lanes and ordered slots that the table of outlets lacks."""
    return _stock(spark, root).rejects


def card_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each card holder's visits to a dispenser and the bags handed out."""
    return rounds.card_visits(bag_events(spark, root), dsp.answer_book(table(spark, root, "partner_answers")),
                              terminal_rates(spark, root))


def waste_collected(spark: SparkSession, root: str) -> DataFrame:
    """Weight taken out of each bin compartment at each emptying, with the cleaner who checked in."""
    frames = bin_ops.bin_frames(sinks.written_once(routed_staged(spark, root).out, "payloads")).out
    devices = registry_from(spark, root).select("terminal", "device_id")
    rates = terminal_rates(spark, root).join(devices, "terminal").select("device_id", "_n", "_t0", "_t1")
    return rounds.waste_collected(bin_ops.bin_deposit_lines(bin_ops.bin_deposits(frames).out), bin_ops.bin_cleanings(frames).out, rates)


def bin_fill_forecast(spark: SparkSession, root: str, threshold: int = 30) -> DataFrame:
    """When each bin compartment will be full."""
    frames = bin_ops.bin_frames(sinks.written_once(routed_staged(spark, root).out, "payloads")).out
    return rounds.bin_fill_forecast(bin_ops.bin_status(frames).out, bin_ops.bin_cleanings(frames).out, threshold)
