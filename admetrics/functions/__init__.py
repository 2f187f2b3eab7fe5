"""Scalar column helpers (native Spark expressions, no UDFs)."""

from admetrics.functions import scalars

__all__ = ["scalars"]
