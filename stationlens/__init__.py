"""Bike-share station snapshot analytics on Spark.

The package lands raw station and weather feeds, flattens them into typed
staging tables, validates and loads runs into a station dimension and
replay-safe fact tables, checks every run against six data-quality checks and
reports which stations need attention now and which stay constrained over
time.  Every step is a DataFrame-to-DataFrame function that handles any
number of runs at once, so the same code serves one snapshot or a year of
history.

Subpackages:

* ``functions`` – column expressions (health class, flag parsing, rounding,
  UTC calendar helpers).
* ``sources`` – table readers with explicit schemas, raw landing, JSON feed
  flattening and the staging CSV format.
* ``operators`` – validation, dimension maintenance, facts, the health mart,
  quality checks, reports, time-series and approximate analytics.
* ``plans`` – jobs that read a folder of tables and compose operators,
  including the warehouse load and the scheduled snapshot job.
* ``streaming`` – Structured Streaming versions of the status monitors and
  of raw landing.
"""

__version__ = "0.1.0"
