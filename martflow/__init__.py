"""martflow: a sales warehouse pipeline on Spark.

Landing CSV extracts become typed staging tables; staging tables become a
sales fact with calendar, shipment and exact-decimal tax and freight columns;
the fact is validated, fingerprinted and upserted into a target table with
lineage columns; every run is recorded in an audit log.  Around that chain
sit reports over the same tables (revenue, customers, vendors, statement
history) and Structured Streaming versions of the ingest and refresh steps.

Everything is expressed with the DataFrame API so Catalyst plans the joins,
aggregations and windows; nothing fact-sized passes through the driver.
"""

__version__ = "0.1.0"
