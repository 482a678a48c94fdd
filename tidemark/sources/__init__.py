"""Declared schemas, readers for the landed tables and the committed table store."""

from tidemark.sources.readers import named_table, source_table, stream_parquet
from tidemark.sources.schemas import CUSTOMERS_CDF, ORDERS_SOURCE, QUALITY_RULES
from tidemark.sources.store import TableStore

__all__ = [
    "CUSTOMERS_CDF",
    "ORDERS_SOURCE",
    "QUALITY_RULES",
    "TableStore",
    "named_table",
    "source_table",
    "stream_parquet",
]
