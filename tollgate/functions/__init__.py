"""Column expressions shared by batch and streaming jobs."""

from tollgate.functions.columns import (
    deadline_from_payload,
    epoch_millis,
    floor_div,
    floor_to,
    last_header,
    utf8,
)

__all__ = ["deadline_from_payload", "epoch_millis", "floor_div", "floor_to", "last_header", "utf8"]
