"""Mobile app usage analytics over advertising bid-request logs, built on Spark DataFrames.

Sub-packages:

* ``functions`` - column expressions: event time from row keys, local calendar buckets, key codecs.
* ``sources``   - feed schemas and readers, cell import/dump, keyed report tables, serving sinks.
* ``operators`` - table operators: filters, reports, table maintenance, device identity clusters,
  forecasting and category prediction.
* ``plans``     - whole jobs that read tables, run operators and store their results.
* ``streaming`` - the same reports kept current with Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
