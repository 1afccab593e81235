"""changefeed: order change-event processing on Apache Spark.

Decode and validate JSON change events, keep an append-only event log, merge
the latest change per order into a state table with time-guarded inserts,
updates and deletes, compute watermarked event-time window metrics, rebuild
state from the log, and compact and check the resulting tables.  Everything
runs as DataFrame / Spark SQL / Structured Streaming plans.
"""

__version__ = "0.1.0"
