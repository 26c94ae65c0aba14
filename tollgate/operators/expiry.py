"""Expiry test: a request whose deadline plus grace passed before receipt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.schemas import DEFAULT_GRACE_MS


def is_expired(expires_at: Column, received: Column, grace_ms: int = DEFAULT_GRACE_MS) -> Column:
    """True when ``expires_at + grace < received``; never true for a null deadline.

    The grace is subtracted from the receipt time instead of added to the
    deadline, so a deadline near the largest long cannot overflow.  The
    comparison is strict: a request exactly ``grace_ms`` late is kept.
    """
    return F.coalesce(expires_at < received - F.lit(int(grace_ms)), F.lit(False))


def drop_expired(requests: DataFrame, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Requests that are not expired on receipt; a null deadline is kept."""
    return requests.where(~is_expired(F.col("expires_at_ms"), F.col("received_ms"), grace_ms))


def is_late(granted: Column, expires_at: Column, grace_ms: int = DEFAULT_GRACE_MS) -> Column:
    """True when a grant came after deadline plus grace, computed without overflow."""
    return F.coalesce(granted - F.lit(int(grace_ms)) > expires_at, F.lit(False))
