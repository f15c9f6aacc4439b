"""fleetpulse: bus GPS telemetry pipelines on Spark.

Raw feed polls become landed ten-poll CSV batches, typed staging pings, a
deduplicated and enriched silver table, and service metrics per day, line and
time-of-day period, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
