"""Air-traffic statistics analytics on Spark.

Loads the monthly statistics snapshot as text, types it into a flights fact
table and computes route, carrier, regional and network indicators, each
year's busiest routes with coordinates and their leading carriers' shares,
and publishes them as tables and JSON documents.
"""

__version__ = "0.1.0"
