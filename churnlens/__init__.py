"""Subscriber-retention analytics on Spark.

Loads and validates customer snapshots and CSV exports, applies a change feed to keep a
current-state table, and computes cancellation rates, uplift, risky segments, lost revenue
and dashboard tables as lazy DataFrame jobs.
"""

__all__ = ["schema"]
