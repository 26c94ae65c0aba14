"""Reference SQL (DuckDB dialect) for the request-log queries of ``request_log``."""

# Valid policies, the de-duplicated log and each request decided.
LOG_DECIDED_CTE = r"""
WITH pol AS (SELECT DISTINCT request_key, burst, period_ms, note FROM quota_policies),
checked AS (
  SELECT p.*,
         CASE WHEN request_key IS NULL THEN 'missing_key'
              WHEN burst IS NULL OR burst < 1 THEN 'burst_not_positive'
              WHEN period_ms IS NULL OR period_ms < 1 THEN 'period_not_positive'
              WHEN (SELECT count(DISTINCT (q.burst, q.period_ms)) FROM pol q
                    WHERE q.request_key = p.request_key AND q.burst >= 1 AND q.period_ms >= 1) > 1
                THEN 'conflicting_key' END AS reason
  FROM pol p
),
valid AS (SELECT DISTINCT request_key, burst, period_ms FROM checked WHERE reason IS NULL),
log AS (
  SELECT * FROM request_log WHERE client_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_ms) = 1
),
routed AS (
  SELECT l.*, v.burst, v.period_ms,
         CASE WHEN v.burst IS NULL THEN 'unrouted'
              WHEN l.expires_at_ms IS NOT NULL AND l.expires_at_ms < l.received_ms - 5000 THEN 'expired'
              ELSE 'granted' END AS outcome
  FROM log l LEFT JOIN valid v ON l.request_key = v.request_key
),
snap AS (
  SELECT request_key, client_id, max(saved_at_ms) AS saved_at_ms,
         arg_max_null(grant_times, saved_at_ms) AS times, min(first_seen_ms) AS first_seen_ms
  FROM limiter_snapshot GROUP BY request_key, client_id
),
latest AS (
  SELECT s.request_key, s.client_id, s.saved_at_ms,
         list_slice(c.clean, greatest(len(c.clean) - v.burst + 1, 1), len(c.clean)) AS grant_times,
         s.first_seen_ms
  FROM snap s JOIN valid v ON s.request_key = v.request_key,
  LATERAL (SELECT list_sort(list_filter(coalesce(s.times, []::BIGINT[]), lambda t: t IS NOT NULL)) AS clean) c
)
"""

_PLAIN_GRANTS = r""",
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY request_key, client_id ORDER BY received_ms, request_id) - 1 AS i
  FROM routed WHERE outcome = 'granted'
),
granted AS (
  SELECT *, (i // burst) * period_ms + max(received_ms - (i // burst) * period_ms) OVER (
              PARTITION BY request_key, client_id, i % burst ORDER BY i
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS granted_ms
  FROM numbered
),
decided AS (
  SELECT request_id, request_key, client_id, source_cluster, received_ms, expires_at_ms, outcome,
         granted_ms, granted_ms - received_ms AS wait_ms
  FROM granted
  UNION ALL
  SELECT request_id, request_key, client_id, source_cluster, received_ms, expires_at_ms, outcome,
         NULL, NULL
  FROM routed WHERE outcome <> 'granted'
)
"""

# Prior grants of the latest snapshot enter each queue ahead of new requests.
_CARRIED_GRANTS = r""",
queue AS (
  SELECT l.request_key, l.client_id, 0 AS is_new, u.a AS received_ms, u.pos, NULL::BIGINT AS request_id
  FROM latest l, LATERAL (SELECT unnest(l.grant_times) AS a, generate_subscripts(l.grant_times, 1) AS pos) u
  UNION ALL
  SELECT request_key, client_id, 1, received_ms, NULL, request_id FROM routed WHERE outcome = 'granted'
),
numbered AS (
  SELECT q.*, v.burst, v.period_ms,
         row_number() OVER (PARTITION BY q.request_key, q.client_id
                            ORDER BY is_new, received_ms, pos, request_id) - 1 AS i,
         count(*) OVER (PARTITION BY q.request_key, q.client_id) AS n
  FROM queue q JOIN valid v ON q.request_key = v.request_key
),
sequenced AS (
  SELECT *, (i // burst) * period_ms + max(received_ms - (i // burst) * period_ms) OVER (
              PARTITION BY request_key, client_id, i % burst ORDER BY i
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS granted_ms
  FROM numbered
),
decided AS (
  SELECT r.request_id, r.request_key, r.client_id, r.source_cluster, r.received_ms, r.expires_at_ms,
         r.outcome, s.granted_ms, s.granted_ms - r.received_ms AS wait_ms
  FROM routed r JOIN sequenced s ON s.is_new = 1 AND s.request_id = r.request_id
  UNION ALL
  SELECT request_id, request_key, client_id, source_cluster, received_ms, expires_at_ms, outcome,
         NULL, NULL
  FROM routed WHERE outcome <> 'granted'
),
exported AS (
  SELECT s.request_key, s.client_id,
         (SELECT max(granted_ms) FROM sequenced WHERE is_new = 1) AS saved_at_ms,
         list(s.granted_ms ORDER BY s.i) FILTER (WHERE s.i >= s.n - s.burst) AS grant_times,
         least(min(s.received_ms) FILTER (WHERE s.is_new = 1), any_value(l.first_seen_ms)) AS first_seen_ms
  FROM sequenced s LEFT JOIN latest l ON s.request_key = l.request_key AND s.client_id = l.client_id
  GROUP BY s.request_key, s.client_id
  HAVING count(*) FILTER (WHERE s.is_new = 1) > 0
)
"""

_DECISION_SELECT = """
SELECT request_id, request_key, client_id, source_cluster, received_ms, expires_at_ms, outcome,
       granted_ms, wait_ms
FROM decided
"""

LOG_DECISIONS_SQL = LOG_DECIDED_CTE + _PLAIN_GRANTS + _DECISION_SELECT

LOG_VALIDATION_SQL = """
SELECT request_id, count(*) AS copies, NOT bool_or(client_id IS NULL) AS valid,
       CASE WHEN bool_or(client_id IS NULL) THEN 'missing_client' END AS reason
FROM request_log GROUP BY request_id
"""

LOG_SUMMARY_SQL = LOG_DECIDED_CTE + _PLAIN_GRANTS + """
SELECT request_key, count(*) AS requests,
       count(*) FILTER (WHERE outcome = 'expired') AS expired,
       count(*) FILTER (WHERE outcome = 'granted') AS granted,
       count(*) FILTER (WHERE outcome = 'granted' AND wait_ms > 0) AS delayed,
       coalesce(max(wait_ms), 0) AS max_wait_ms,
       coalesce(sum(wait_ms), 0)::BIGINT AS total_wait_ms,
       count(*) FILTER (WHERE outcome = 'granted' AND expires_at_ms IS NOT NULL
                        AND granted_ms - 5000 > expires_at_ms) AS late_grants
FROM decided WHERE outcome IN ('granted', 'expired') GROUP BY request_key
"""

SAVED_STATE_SQL = LOG_DECIDED_CTE + """
SELECT request_key, client_id, saved_at_ms, grant_times, first_seen_ms FROM latest
"""

CARRYOVER_DECISIONS_SQL = LOG_DECIDED_CTE + _CARRIED_GRANTS + _DECISION_SELECT

EXPORTED_STATE_SQL = LOG_DECIDED_CTE + _CARRIED_GRANTS + """
SELECT request_key, client_id, saved_at_ms, grant_times, first_seen_ms FROM exported
"""

MERGED_STATE_SQL = LOG_DECIDED_CTE + _CARRIED_GRANTS + """
SELECT coalesce(e.request_key, l.request_key) AS request_key,
       coalesce(e.client_id, l.client_id) AS client_id,
       CASE WHEN e.request_key IS NOT NULL THEN e.saved_at_ms ELSE l.saved_at_ms END AS saved_at_ms,
       CASE WHEN e.request_key IS NOT NULL THEN e.grant_times ELSE l.grant_times END AS grant_times,
       least(e.first_seen_ms, l.first_seen_ms) AS first_seen_ms
FROM exported e FULL OUTER JOIN latest l
  ON e.request_key = l.request_key AND e.client_id = l.client_id
"""

MERGED_REGISTRY_SQL = LOG_DECIDED_CTE + _PLAIN_GRANTS + """,
firsts AS (
  SELECT request_key, client_id, first_seen_ms FROM limiter_snapshot WHERE first_seen_ms IS NOT NULL
  UNION ALL
  SELECT request_key, client_id, received_ms FROM decided WHERE outcome = 'granted'
)
SELECT f.request_key, f.client_id, v.burst, v.period_ms, min(f.first_seen_ms) AS first_seen_ms
FROM firsts f JOIN valid v ON f.request_key = v.request_key
GROUP BY f.request_key, f.client_id, v.burst, v.period_ms
"""
