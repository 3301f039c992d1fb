"""millrace: industrial machine telemetry on Spark.

Decodes and flattens device messages into typed readings, puts out-of-order
events back in sequence within event-time windows, masks metrics against a
refreshing whitelist, matches readings to alarm rules and writes the results to
keyed tables, topics and wide tables under salted row keys. Every job is a
DataFrame plan, so the same code runs on a table or inside a micro-batch.
"""

__version__ = "0.1.0"
