"""Readers for the request topic, the request log, policies and saved state."""

from tollgate.sources.tables import (
    distinct_records,
    read_policies,
    read_records,
    read_request_log,
    read_snapshot,
    table_path,
)

__all__ = [
    "distinct_records", "read_policies", "read_records", "read_request_log",
    "read_snapshot", "table_path",
]
