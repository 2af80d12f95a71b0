"""Spark-native analytics for vehicle telemetry.

The package turns raw device messages and landed telemetry into the tables a
fleet operations team reads: validated and routed messages, a keyed readings
table, dashboard figures, alerts, hourly and daily rollups, and live streams.

Layout:

* ``functions``  -- column expressions shared by batch and streaming code
  (time windows, JSON typing, alert rules, geometry).
* ``sources``    -- readers and writers for the stored tables and archives.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks, one per metric.
* ``plans``      -- jobs that read a folder of tables and run an operator with
  its default parameters; each takes ``(spark, source_dir)``.
* ``streaming``  -- Structured Streaming jobs with checkpointed sinks.
"""

__version__ = "0.1.0"
