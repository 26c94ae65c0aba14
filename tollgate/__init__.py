"""tollgate: per-client quota throttling of request tables and streams on Spark.

Requests arrive keyed by a policy name (for example ``global`` or
``identify``) and a client id.  Each policy grants a client at most
``burst`` requests in any window of ``period_ms`` milliseconds; stale
requests are dropped before they use quota, and the rest wait in arrival
order until quota frees up.  The package turns that handler into Spark
jobs: batch jobs over stored request topics and logs, and Structured
Streaming jobs with checkpointed limiter state.
"""

from tollgate.session import build_session, work_root

__all__ = ["build_session", "work_root"]
