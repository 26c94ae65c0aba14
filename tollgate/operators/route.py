"""Attach each request's policy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when counting it proves it has at most this many
# rows; larger sides are joined by shuffle.
BROADCAST_MAX_ROWS = 100_000


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only if it is small.

    The size is proven by counting the small side first (one cheap job on a
    small table); above ``max_rows`` the join falls back to a shuffle join, so
    a policy table that grows never floods executor memory.
    """
    if small.isStreaming:
        return large.join(small, on, how)
    if small.limit(max_rows + 1).count() <= max_rows:
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)


def attach_policy(requests: DataFrame, policies: DataFrame) -> DataFrame:
    """Left join of requests with valid policies; unmatched keys get null burst.

    Keys match exactly, byte for byte; a null key matches nothing.
    """
    return join_small(requests, policies.select("request_key", "burst", "period_ms"),
                      "request_key", "left")


def route_requests(requests: DataFrame, policies: DataFrame) -> DataFrame:
    """Requests whose key has a valid policy, with that policy's burst and period."""
    return join_small(requests, policies.select("request_key", "burst", "period_ms"),
                      "request_key", "inner")
