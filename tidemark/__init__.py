"""tidemark: validated reporting tables from raw retail facts and customer change feeds.

The library turns an order feed and a customer change feed into bronze, silver and
gold tables on Spark: data-quality rules that warn, drop or stop a run; a type 2
slowly changing customer dimension built from out-of-order inserts, updates and
deletes, in batch or incrementally with Structured Streaming; joins to the current
or point-in-time version of a customer; and per-tier aggregates with a check
against double counting.
"""

__version__ = "0.1.0"
