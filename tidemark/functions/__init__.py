"""Column expressions shared by the stages; all are built-in Spark expressions."""

from tidemark.functions.columns import holds, is_delete, line_total, money

__all__ = ["holds", "is_delete", "line_total", "money"]
