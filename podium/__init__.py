"""podium: layered athlete-results tables and a streaming enrichment job on Spark.

Batch: raw CSV landing lines become a bronze layer, cleaned and deduplicated
silver tables, and gold averages of height and weight per sport, medal, sex
and country.  Streaming: result messages are decoded, joined with usable
biographies and kept as running averages, written per micro-batch to
idempotent sinks.  Everything is DataFrame / Structured Streaming code.
"""

__version__ = "0.1.0"
