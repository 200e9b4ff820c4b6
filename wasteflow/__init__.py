"""wasteflow: Spark jobs for smart waste-bin and bag-dispenser telemetry.

Raw gateway logs (JT/T 808 and GB/T 32960) become typed event tables,
per-device state, partner request and downlink outboxes, and a ledger of
every rejected row.  Every job is a DataFrame transformation, usable in
batch and, where noted, in Structured Streaming.
"""

__version__ = "0.1.0"
