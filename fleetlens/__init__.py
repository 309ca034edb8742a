"""fleetlens: sensor-fleet telemetry analytics on Apache Spark.

Device messages (accelerometers and temperature/humidity sensors) are parsed
into a typed readings table, named through a sensor registry, and turned into
panels, date-range reports, threshold alerts, intake-quality reports and
registry maintenance jobs.  Every job is a Spark DataFrame plan that handles
the whole fleet at once; the streaming package keeps the same results current
with Structured Streaming.
"""

__all__ = ["config", "schemas"]
