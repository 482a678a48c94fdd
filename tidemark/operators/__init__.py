"""Relational operators over DataFrames: quality rules, change sequencing (SCD2),
attribution joins and rollups. They take column names as arguments, so they work on
any table; only ``tidemark.plans`` knows the retail schema."""
